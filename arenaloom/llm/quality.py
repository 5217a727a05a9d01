"""Keep documents whose rule statistics look like those of good documents.

Each text gets counts of words, symbols, repeated lines and repeated passages.  A few plain rules reject
texts that are too short or repeat themselves.  An isolation forest judges the others: random splits
part an unusual document from the rest after few steps.  How short a path is too short is set by
documents that people have labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import covered, split_words, text_pieces, window_names
from arenaloom.session import shared_dir

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
LEVELS = 8  # splits on a path of the forest, at most
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The COUNTS of each text; a null text counts as empty."""
    words = split_words(texts)
    out = {"n_words": np.diff(words.bounds)}
    out["word_chars"] = words.per_text(pc.utf8_length(words.distinct).to_numpy()[words.codes])
    out["n_symbols"] = words.per_text(pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy()[words.codes])

    # Lines that hold a word; those after the first of equal ones are repeats.
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lists.flatten().dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    filled = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy()
    keep = filled[codes]
    keys = np.unique(text_of[keep].astype(np.int64) * len(filled) + codes[keep])
    out["n_lines"] = np.bincount(text_of[keep], minlength=len(texts))
    out["n_dup_lines"] = out["n_lines"] - np.bincount(keys // max(1, len(filled)), minlength=len(texts))

    # Words in windows that their text has twice or more.
    repeated = np.zeros(len(words.codes), bool)
    starts = np.flatnonzero(words.window_starts(WINDOW))
    if len(starts):
        names = window_names(words.codes.astype(np.uint64), WINDOW)[starts]
        names ^= np.repeat(np.arange(len(texts)), np.diff(words.bounds))[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ordered = np.sort(names)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            repeated[starts] = twice[np.minimum(np.searchsorted(twice, names), len(twice) - 1)] == names
    out["n_repeat_words"] = words.per_text(covered(repeated, WINDOW))
    return out


def rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest sees of each document: shares that don't depend on its length.

    They are on a logarithmic scale, so that the forest's even cuts also part a small share from none.
    """
    chars, words, lines = (np.maximum(counts[c], 1) for c in ("word_chars", "n_words", "n_lines"))
    shares = [counts["n_symbols"] / chars, chars / words, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words]
    return np.log(np.column_stack(shares) + 0.001)


class Forest(NamedTuple):
    """Trees as tables of nodes; a node's children are ``child`` and ``child + 1``, a leaf is its own child."""

    feature: np.ndarray  # trees x nodes
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray  # of leaves: with the expected path among the rows that end there
    usual: float

    @staticmethod
    def plant(low: np.ndarray, high: np.ndarray, levels: int, trees: int = 100, seed: int = 0) -> Forest:
        """Random splits of the space from ``low`` to ``high``, ``levels`` of them on each path.

        The splits cut the space and not only the part where the good rows lie, so what is unlike all of
        them soon ends in an empty part.
        """
        rng = np.random.default_rng(seed)
        wide = np.flatnonzero(low < high)
        inner = (1 << levels) - 1 if len(wide) else 0
        shape, each = (trees, 2 * inner + 1), np.arange(trees)
        feature, child = np.zeros(shape, np.int64), np.tile(np.arange(shape[1]), (trees, 1))
        value = np.full(shape, np.inf)
        least, most = (np.tile(x, (*shape, 1)) for x in (low, high))
        for node in range(inner):
            column = rng.choice(wide, trees)
            cut = rng.uniform(least[each, node, column], most[each, node, column])
            feature[:, node], value[:, node], child[:, node] = column, cut, 2 * node + 1
            for part in (2 * node + 1, 2 * node + 2):
                least[:, part], most[:, part] = least[:, node], most[:, node]
            most[each, 2 * node + 1, column] = least[each, 2 * node + 2, column] = cut
        return Forest(feature, value, child, np.zeros(shape), 1.0)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many of ``rows`` come through each node."""
        found, each = np.zeros(self.feature.shape, np.int64), np.arange(len(rows))
        for tree, (feature, value, child) in enumerate(zip(self.feature, self.value, self.child, strict=True)):
            node = np.zeros(len(rows), np.int64)
            found[tree, 0] = len(rows)
            for _ in range(self.feature.shape[1].bit_length() - 1):
                node = child[node] + (rows[each, feature[node]] > value[node])
                found[tree] += np.bincount(node, minlength=found.shape[1])
        return found

    def settle(self, found: np.ndarray) -> Forest:
        """The forest of the rows counted in ``found``: a path ends where it has parted a row from all others."""
        nodes = np.arange(found.shape[1])
        level = np.floor(np.log2(nodes + 1))
        alone = found < 2
        value, child = np.where(alone, np.inf, self.value), np.where(alone, nodes, self.child)
        return Forest(self.feature, value, child, level + expected_path(found), max(float(expected_path(found[0, 0])), 1.0))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: the shorter its paths, the higher."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        levels = self.feature.shape[1].bit_length() - 1
        for feature, value, child, depth in zip(self.feature, self.value, self.child, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                node = child[node] + (rows[each, feature[node]] > value[node])
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def expected_path(n: np.ndarray) -> np.ndarray:
    """Average path length of a search among ``n`` rows in a random tree."""
    many = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def threshold(scored: DataFrame, cost: float = 10.0) -> float:
    """The score over which documents are rejected: a good one lost weighs as much as ``cost`` bad ones kept.

    ``scored`` has the ``anomaly`` of every labelled document and whether it is ``good``.  Halfway to the next score,
    so that rows like the last good one stay; infinite if nothing is worth rejecting.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What it gains to reject all down to a score, at best, in one range of scores; and the score after that one.
        first = after = None
        total, most, at = 0.0, -np.inf, None
        for batch in batches:
            if not batch.num_rows:
                continue
            scores, gain = batch["anomaly"].to_numpy(), total + np.cumsum(batch["gain"].to_numpy())
            first = scores[0] if first is None else first
            after = scores[0] if at is not None and after is None else after
            place = int(gain.argmax())
            if gain[place] > most:
                most, at, after = gain[place], scores[place], scores[place + 1] if place + 1 < len(scores) else None
            total = gain[-1]
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"first": first, "total": total, "most": most, "at": at, "after": after}], found)

    found = pa.schema([(c, pa.float64()) for c in ("first", "total", "most", "at", "after")])
    gains = scored.groupBy("anomaly").agg(F.sum(F.when(F.col("good"), -cost).otherwise(1.0)).alias("gain"))
    ranges = gains.repartitionByRange(F.desc("anomaly")).sortWithinPartitions(F.desc("anomaly"))
    parts = ranges.mapInArrow(best, "first double, total double, most double, at double, after double").collect()
    parts.sort(key=lambda part: -part["first"])
    before, most, cut = 0.0, 0.0, np.inf
    for i, part in enumerate(parts):
        if before + part["most"] > most:
            later = [part["after"], *(p["first"] for p in parts[i + 1 :]), part["at"]]
            most, cut = before + part["most"], (part["at"] + next(x for x in later if x is not None)) / 2
        before += part["total"]
    return float(cut)


def _forest(labelled: DataFrame) -> Forest | None:
    """The forest of all good rows in the space of all labelled ones; None without a good one."""

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = rates({c: batch[c].to_numpy() for c in COUNTS})
                yield pa.RecordBatch.from_arrays([pa.array(range(rows.shape[1])), pa.array(rows.min(axis=0)), pa.array(rows.max(axis=0))], ["rate", "low", "high"])

    n = labelled.where("good").count()
    if not n:
        return None
    ends = labelled.mapInArrow(extent, "rate bigint, low double, high double").groupBy("rate").agg(F.min("low"), F.max("high"))
    _, low, high = (np.array(x) for x in zip(*sorted(map(tuple, ends.collect())), strict=True))
    planted = Forest.plant(low, high, levels=min(LEVELS, max(1, (n - 1).bit_length())))

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(planted.count(rates({c: batch[c].to_numpy() for c in COUNTS})) for batch in batches)
        nodes = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.ravel(found)[nodes])], ["node", "rows"])

    found = np.zeros(planted.feature.shape, np.int64)
    nodes = labelled.where("good").mapInArrow(passed, "node bigint, rows bigint").groupBy("node").agg(F.sum("rows").alias("rows")).toPandas()
    found.flat[nodes["node"].to_numpy()] = nodes["rows"].to_numpy()
    return planted.settle(found)


def judge(
    docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", quality: str = "quality",
    min_words: int = 20, max_repeated: int = 30,
) -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``base_failed``: it has under ``min_words`` words, or over ``max_repeated`` percent of them are in
    repeated passages.  ``kept``: it has not failed, and ``anomaly`` isn't over the threshold.

    ``labels`` has 1 for good and 0 for bad documents.  Of those that haven't failed, the forest counts all good
    ones, and the threshold is set on all.  Without good labelled rows only the base rules count.  A null text counts as empty; repeated rows and null
    ids are judged like others; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            found = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    schema = f"id {kind}, {counts}"
    counted = docs.select(F.col(id_col).alias("id"), text).mapInArrow(count, schema).checkpoint()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))

    known = labels.select(F.col(id_col).alias("id"), F.col(quality).alias("good")).dropna()
    labelled = counted.where(~failed).join(known, "id").select(*COUNTS, (F.col("good") == 1).alias("good")).checkpoint()
    forest = _forest(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(forest)  # fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = rates({c: batch[c].to_numpy() for c in COUNTS})
            yield batch.append_column("anomaly", pa.array(shared.value.score(seen) if forest else np.zeros(len(seen))))

    most = threshold(labelled.mapInArrow(score, f"{counts}, good boolean, anomaly double")) if forest else np.inf
    scored = counted.mapInArrow(score, f"{schema}, anomaly double")
    return scored.withColumnRenamed("id", id_col).withColumns({"base_failed": failed, "kept": ~failed & (F.col("anomaly") <= most)})
