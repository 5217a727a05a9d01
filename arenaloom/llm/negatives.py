"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are exact integer inner products.  They come from float32 matrix products modulo several small
primes (a residue number system): each product stays below 2^24, where float32 is exact, and the Chinese
remainder theorem puts the signed score together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaloom.session import shared_dir

EXACT = 1 << 24  # float32 holds every integer up to here


def moduli(size: int, bound: int) -> list[int]:
    """The fewest large primes whose product exceeds 2 * ``bound`` and that keep sums of ``size`` products exact."""
    top = min(2 * isqrt(EXACT // size), 4096)
    odd = np.arange(3, top, 2)
    primes = [int(p) for p in odd if all(p % d for d in range(3, isqrt(int(p)) + 1, 2))]
    found, product = [], 1
    while product <= 2 * bound:
        if not primes or product > 1 << 40:
            raise ValueError("the vectors' components are too large for exact scores")
        found.append(primes.pop())
        product *= found[-1]
    return found


def _reduce(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2."""
    return values - prime * np.rint(values / prime)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, as float32."""
    return [_reduce(vectors.astype(np.float64), p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all vectors of both sides, given by their residues."""
    digits: list[np.ndarray] = []
    total, place = 0.0, 1
    for a, b, prime in zip(left, right, primes, strict=True):
        digit = _reduce(a @ b.T, np.float32(prime))
        for known, p in zip(digits, primes, strict=False):
            inverse = (pow(p, -1, prime) + prime // 2) % prime - prime // 2
            digit = _reduce(_reduce(digit - known, np.float32(prime)) * np.float32(inverse), np.float32(prime))
        digits.append(digit)
        total = total + digit.astype(np.float64) * place
        place *= prime
    return total


class _Anchors:
    """Some anchors, and the best rows seen so far in each of their windows of scores."""

    def __init__(self, parts: list[pa.RecordBatch], size: int, primes: list[int], k: int, same_label: bool):
        table = pa.Table.from_batches(parts)
        self.ids, self.labels = (table[c].to_numpy() for c in ("id", "label"))
        self.size, self.primes, self.same_label = size, primes, same_label
        self.residues = residues(_matrix(table["vector"].combine_chunks(), size), primes)
        windows = table["windows"].combine_chunks()
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(windows.offsets.to_numpy()))
        self.slot = np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner)
        self.low, self.high = (windows.flatten().field(i).to_numpy() for i in (0, 1))
        self.scores = np.full((len(self.owner), k), -np.inf)
        self.found = np.zeros((len(self.owner), k), np.int64)

    def update(self, rows: pa.RecordBatch) -> None:
        """Take the best of what is known and ``rows``, which come in ascending order of id."""
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        right = residues(_matrix(rows.column("vector"), self.size), self.primes)
        step = max(1, 1_000_000 // len(ids))
        for start in range(0, len(self.ids), step):
            some = slice(start, start + step)
            scores = exact_scores([r[some] for r in self.residues], right, self.primes)
            usable = (self.labels[some, None] == labels) == self.same_label
            scores[~usable | (self.ids[some, None] == ids)] = -np.inf
            first, end = np.searchsorted(self.owner, [start, start + len(scores)])
            for w in range(first, end):
                self._keep(w, scores[self.owner[w] - start], ids)

    def _keep(self, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        known = self.scores[window]
        # A later row with the score of a known one has a greater id, so it must score higher to get in.
        near = np.flatnonzero((scores > known[-1]) & (scores >= self.low[window]) & (scores <= self.high[window]))
        if len(near):
            both = np.concatenate((known, scores[near]))
            best = np.argsort(-both, kind="stable")[: len(known)]
            self.found[window] = np.concatenate((self.found[window], ids[near]))[best]
            self.scores[window] = both[best]

    def result(self) -> pa.RecordBatch:
        window, rank = np.nonzero(self.scores > -np.inf)
        columns = [
            self.ids[self.owner[window]], self.slot[window], self.found[window, rank], self.scores[window, rank].astype(np.int64)
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "id", "score"])


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _best_rows(
    rows: DataFrame, anchors: DataFrame, size: int, primes: list[int], k: int, same_label: bool, shares: int, blocks: int
) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: anchor, slot (the window), rank, id and score.

    A task holds one block of anchors and reads one share of the rows, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        held = group = None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("share", "block", "is_row")), strict=True)
            start = 0
            for (share, block, is_row), run_ in groupby(keys):
                piece = batch.slice(start, sum(1 for _ in run_))
                start += len(piece)
                if (share, block) != group:
                    if held:
                        yield held.result()
                    parts, held, group = [], None, (share, block)
                if not is_row:
                    parts.append(piece)
                elif parts:
                    held = held or _Anchors(parts, size, primes, k, same_label)
                    held.update(piece)
        if held:
            yield held.result()

    number = F.xxhash64("id")
    columns = ["id", "label", "vector", "windows"]
    asked = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.pmod(number, F.lit(blocks)).cast("int").alias("block"),
        F.lit(False).alias("is_row"),
        *columns,
    )
    read = rows.select(
        F.pmod(number, F.lit(shares)).cast("int").alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(True).alias("is_row"),
        *columns[:3],
        F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"),
    )
    order = ["share", "block", "is_row", "id"]
    met = asked.union(read).repartition("share", "block").sortWithinPartitions(*order)
    found = met.mapInArrow(run, "anchor bigint, slot bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    shares: int = 24,
    anchor_block: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such vectors.
    Anchors are the rows for which the condition ``anchor`` holds.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Its negatives for a positive are the ``negatives``
    best rows of other labels that score between ``window`` percent of that positive.  Of equal scores the
    smaller id comes first.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; an anchor without positives, or a positive without negatives, has no row.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Of rows that
    repeat an id, the one with the least label and vector counts.  Shorter vectors are filled with zeros.  An
    empty table gives an empty result.  Ids are integers.

    Every anchor meets every row: ``shares`` parts of the rows times blocks of ``anchor_block`` anchors are
    the tasks, so both their number and the work grow with the anchors while a task's memory doesn't.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    one = usable.groupBy(F.col(id_col).cast("bigint").alias("id"), anchor.alias("asks")).agg(
        F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"))).alias("r")
    )
    rows = one.select("id", "asks", F.xxhash64("r.label").alias("label"), "r.vector").checkpoint()
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, bound, asked = rows.agg(F.max(F.size("vector")), F.max(norm), F.count_if("asks")).first()
    size = max(size or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    anchors = rows.where("asks")
    # No score exceeds the greatest squared length (Cauchy-Schwarz).
    fixed = size, moduli(size, int(bound or 0) + 1)
    deal = shares, max(1, -(-(asked or 0) // anchor_block))

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _best_rows(rows, anchors.withColumn("windows", everything), *fixed, positives, True, *deal)
    best = best.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.lit(share) * F.col("positive_score") for share in window)
    bounds = F.struct(
        "rank",
        ((low + F.pmod(-low, F.lit(100))) / 100).alias("low"),  # rounded up, and below rounded down
        ((high - F.pmod(high, F.lit(100))) / 100).alias("high"),
    )
    windows = best.groupBy("anchor").agg(F.array_sort(F.collect_list(bounds)).alias("w")).select(
        F.col("anchor").alias("id"), F.transform("w", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows")
    )
    found = _best_rows(rows, anchors.join(windows, "id"), *fixed, negatives, False, *deal)
    chosen = found.select(
        "anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    places = best.withColumnRenamed("rank", "place")
    return chosen.join(places, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
