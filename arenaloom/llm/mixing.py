"""Mix sources to target weights by repeating or leaving out whole documents.

Each source's target divided by its size is the number of copies that each of its documents should
have on average.  Pivotal rounding turns these fractions into whole copies: of two undecided
documents, words move from one to the other until one of them has no fraction left.  The direction is
drawn so that every document keeps its expected number of copies, and the words of the pair stay the
same.  The one document of a source that is left with a fraction gives that part of its words, so every
source meets its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import word_count
from arenaloom.session import shared_dir

WEIGHTS = (5, 2, 1)
# Each step of the reduction tree rounds within this many cells of a source; the last leaves one document.
CELLS = (4096, 64, 1)


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words that the mix should take from each source.

    The sources, by code point and null last, have the repeating ``weights`` and split ``share`` of all
    words.  A target stops at ``most`` times its source's size, and the excess is split again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), order, {}
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if rate * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: rate * weight[s] for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def mix(docs: DataFrame, text: str = "text", id_col: str = "doc_id", source: str = "source", seed: int = 0, **targets) -> DataFrame:
    """Number of copies of each document in a mix of all sources (``targets``: see ``source_targets``).

    Returns one row per row of ``docs``: the id, ``source``, ``size`` in words, ``source_size``,
    ``target`` (of its source), ``copies`` and ``extra_words``, the number of words from the start of the text
    that the mix takes once more (0 but for one document of a source).  The result depends only on the rows and ``seed``.  A null
    source is a source of its own; a text without words has size 0 and no fraction to round; repeated
    rows are rounded each for itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")).checkpoint()
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).collect())  # one row per source
    goal = source_targets(sizes, **targets)
    kind = docs.schema[id_col].dataType.simpleString()
    plan = spark.createDataFrame([(s, sizes[s], float(goal[s])) for s in sizes], "source string, source_size bigint, target double")
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(average)
    wanted = sized.withColumnRenamed("source", "own").join(plan, F.col("own").eqNullSafe(F.col("source"))).select(
        "id", "source", "size", "source_size", "target", whole.alias("whole"),
        F.when(F.col("size") > 0, average - whole).otherwise(0.0).alias("part"),
    )
    undecided = (F.col("part") > 0) & (F.col("part") < 1)
    done, rest = wanted.where(~undecided), wanted.where(undecided)
    schema = f"id {kind}, source string, size bigint, source_size bigint, target double, whole bigint, part double"
    for step, cells in enumerate(CELLS):
        draw = F.xxhash64("id", "size", F.lit(seed), F.lit(step))
        keyed = rest.withColumns({"cell": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells)), "draw": draw})
        ordered = keyed.repartition("source", "cell").sortWithinPartitions("source", "cell", F.desc("size"), "draw", "id")
        rounded = ordered.mapInArrow(_round_pairs, schema).checkpoint()
        done, rest = done.unionByName(rounded.where(~undecided)), rounded.where(undecided)
    done = done.unionByName(rest)  # one document of each source at most
    decided = F.when(undecided, 0.0).otherwise(F.col("part"))
    return done.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("whole") + decided).cast("bigint").alias("copies"),
        F.when(undecided, F.round(F.col("part") * F.col("size"))).otherwise(0).cast("bigint").alias("extra_words"),
    )


def _round_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round the fractions of sorted rows; one row of each (source, cell) keeps a fraction at most."""
    names = ["id", "source", "size", "source_size", "target", "whole", "part"]
    key, held = None, None  # the row that still has a fraction
    for batch in batches:
        done = []
        cells, draws = batch["cell"].to_pylist(), batch["draw"].to_pylist()
        rows = zip(*(batch[c].to_pylist() for c in names), strict=True)
        for row, cell, draw in zip(map(list, rows), cells, draws, strict=True):
            if held is None or key != (row[1], cell):
                if held:
                    done.append(held)
                key, held = (row[1], cell), row
                continue
            size, part, other_size, other = held[2], held[6], row[2], row[6]
            # Words that can move to the held row, and from it, before one of the two is whole.
            gain = min((1 - part) * size, other * other_size)
            loss = min(part * size, (1 - other) * other_size)
            move = gain if draw % (1 << 53) * (gain + loss) < loss * (1 << 53) else -loss
            held[6], row[6] = _settled(part + move / size), _settled(other - move / other_size)
            if 0 < row[6] < 1:
                held, row = row, held
            done.append(row)
            if not 0 < held[6] < 1:
                done.append(held)
                held = None
        if done:
            columns = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, batch[n].type) for n, c in zip(names, columns, strict=True)], names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v], batch[n].type) for n, v in zip(names, held, strict=True)], names)


def _settled(part: float) -> float:
    """The fraction, or the whole number that it equals but for rounding."""
    return float(round(part)) if abs(part - round(part)) < 1e-9 else part
