"""Word splitting shared by the text operators.

A word is a longest run of characters other than the six ASCII white-space characters.  That is
what Arrow's ASCII splitting and, on UTF-8 bytes, ``bytes.split()`` return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_bytes(text: str | Column = "text") -> Column:
    """The whole text as UTF-8 bytes; a null text becomes an empty one."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def word_count(text: str | Column = "text") -> Column:
    """Number of words in the text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_pieces(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of text, and whole texts always."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(total // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # workers live on, and the JVM beside them needs the memory


def carry(docs: DataFrame, id_col: str, text: str, keep: tuple[str, ...] | list[str]) -> tuple[DataFrame, list[str], str]:
    """Rows with ``id``, ``text`` and the columns to keep, under names that don't clash.

    The text is there once, even if it is to be kept.  Also returns the name of each column of ``keep``
    and, for a schema, the type of a ``row`` of them; both are empty if there are none.
    """
    names = ["text" if c == text else f"keep_{i}" for i, c in enumerate(keep)]
    others = [F.col(c).alias(name) for c, name in zip(keep, names, strict=True) if name != "text"]
    kind = docs.select(F.struct(*keep).alias("row")).schema["row"].dataType.simpleString() if keep else ""
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), *others), names, kind and f", row {kind}"


class Words(NamedTuple):
    """The words of some texts: text ``i`` has the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.StringArray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum, for each text, of one integer for each of its words."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def window_starts(self, size: int) -> np.ndarray:
        """Whether each word starts a run of ``size`` words of its own text."""
        return np.arange(len(self.codes)) + size <= np.repeat(self.bounds[1:], np.diff(self.bounds))


def split_words(texts: pa.StringArray) -> Words:
    """The words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    empty = pc.index(coded.dictionary, "").as_py()  # stands beside leading and trailing white space
    if empty >= 0:
        words = codes != empty
        bounds = np.concatenate(([0], np.cumsum(words)))[bounds]
        codes = codes[words]
    return Words(codes, bounds, coded.dictionary)


def hash_words(distinct: pa.StringArray) -> np.ndarray:
    """A 64-bit name for each word, the same everywhere."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a run of ``size`` words that starts where ``starts`` is true."""
    steps = np.zeros(len(starts) + size, np.int8)
    steps[: len(starts)] += starts
    steps[size:] -= starts
    return np.cumsum(steps, dtype=np.int32)[: len(starts)] > 0


def mix(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit name for each tuple of 64-bit values; equal tuples get equal names everywhere."""
    out = np.full(parts[0].shape, 0x9E3779B97F4A7C15, np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
        out *= np.uint64(0x94D049BB133111EB)
        out ^= out >> np.uint64(32)
    return out


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for every run of ``size`` consecutive entries."""
    n = len(names) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix(*(names[i : i + n] for i in range(size)))


def slices(total: int, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive [start, end) ranges of at most ``size`` that cover ``total``."""
    for start in range(0, total, size):
        yield start, min(total, start + size)
