"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import slices, text_bytes
from arenaloom.operators.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` words of the text with A-Z lower-cased, joined by one
    space, repeats included.  A shorter text is one shingle; a text without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start, end in slices(total, 100_000):  # a bounded piece of a very long text at a time
        runs = zip(*(words[start + i : end + i] for i in range(size)), strict=True)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8", end - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a long with the same 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text).alias("t"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def near_pairs(prints: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most ``max_bits`` apart.

    The 64 bits are cut into ``blocks`` blocks.  Two fingerprints that differ in ``max_bits`` bits
    agree in at least ``blocks - max_bits`` whole blocks, so they meet under one of the keys made of
    that many blocks (20 keys of 32 bits by default; unrelated fingerprints hardly ever meet).
    Of the fingerprints under one key, those within reach are linked by a spanning forest rather than
    by all their pairs: the same groups come out, and a large group of near copies stays linear.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        key, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        a, b = link_groups(key, value.view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = prints.select("fingerprint").distinct().select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return keyed.repartition("key").mapInArrow(run, "a bigint, b bigint").distinct()


def link_groups(key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Within each key's values, links that connect all values at most ``max_bits`` bits apart."""
    order = np.argsort(key, kind="stable")
    key, value = key[order], value[order]
    bounds = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    sizes = np.diff(bounds)
    pair = bounds[:-1][sizes == 2]
    close = np.bitwise_count(value[pair] ^ value[pair + 1]) <= max_bits
    left, right = [value[pair][close]], [value[pair + 1][close]]
    for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        rest = value[start : start + size]
        reached: list[np.ndarray] = []
        while len(rest):  # walk outward from one value; whatever is reached leaves the rest
            if not reached:
                reached, rest = [rest[:1]], rest[1:]
            for one in reached.pop():
                near = np.bitwise_count(rest ^ one) <= max_bits
                if near.any():
                    found = rest[near]
                    left.append(np.full(len(found), one))
                    right.append(found)
                    reached.append(found)
                    rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def near_duplicates(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in its group, itself included.  Texts that are null, empty or blank share the
    fingerprint zero and are grouped like any other; repeated rows are kept; null ids are never
    the smallest unless a group has no other.  An empty table gives an empty result.
    """
    prints = add_fingerprints(docs, text, id_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = connected_components(near_pairs(distinct, max_bits))
    placed = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
