"""Deal documents to shards so that bytes, words and rows are balanced together.

Documents with equal texts form a group that stays in one shard, unless the group is larger than a
shard and must be split.  Groups are placed by vector bin packing: the largest first, each in the shard
whose free capacity has the highest dot product with the group's bytes, words and rows.  There may be
billions of groups, so small ones are first joined to a fixed number of bundles by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaloom.llm.words import word_count
from arenaloom.session import shared_dir

BUNDLES = 1 << 14
# A group over this part of a shard, in bytes, words or rows, is placed by itself.  One that no shard can hold is
# split into pieces of about a tenth of this part.
LARGE = 1 / 8
# Equal bytes matter most when the last small bundles are placed, then words and rows.
WEIGHTS = (16, 1, 1)


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item, a row of amounts; no item or total is limited, so all find a place."""
    need = items / np.maximum(items.sum(axis=0) / shards, 1)
    free = np.ones((shards, items.shape[1]))
    out = np.empty(len(items), np.int64)
    for i in np.argsort(-need.max(axis=1), kind="stable"):
        out[i] = best = (free @ (need[i] * WEIGHTS)).argmax()
        free[best] -= need[i]
    return out


def assign_shards(docs: DataFrame, shards: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Give every row of ``docs`` a shard from 0 and a slot in it, without gaps from 0.

    Returns the id, ``size`` (UTF-8 bytes of the text, plus 8), ``text_crc32``, ``shard`` and ``slot``.
    A null text counts as empty; repeated rows are a group like any equal texts; an empty table gives
    an empty result.  The sizes of shards differ by about a small group at most, unless single groups nearly fill one.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    amounts = ["size", "words", "rows"]
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + 8).cast("bigint").alias("size"), word_count(text).alias("words"),
        F.lit(1).cast("bigint").alias("rows"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("group"),
        F.spark_partition_id().alias("part"),
    ).checkpoint()  # a slot depends on the order of the rows, which must not change from here on
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts]).first()

    # Of groups over a given part of all bytes, words or rows there are only so many: 3 * shards / LARGE.
    of_shard = F.greatest(*[F.col(c) * (shards / max(1, totals[c])) for c in amounts])
    large = rows.groupBy("group").agg(*[F.sum(c).alias(c) for c in amounts]).where(of_shard > LARGE)
    split = large.select("group", F.when(of_shard > 1, F.ceil(of_shard * (10 / LARGE))).otherwise(1).alias("pieces")).orderBy("group").collect()
    first, numbered = BUNDLES, []
    for group, pieces in split:
        numbered.append((group, pieces, first))
        first += pieces
    pieces = F.broadcast(spark.createDataFrame(numbered, "group bigint, pieces bigint, first bigint"))
    piece = F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))
    bundled = rows.join(pieces, "group", "left").withColumn("bundle", F.coalesce(piece, F.pmod("group", F.lit(BUNDLES))))

    found = bundled.groupBy("bundle").agg(*[F.sum(c).alias(c) for c in amounts]).orderBy("bundle").collect()
    sizes = np.array([r[1:] for r in found], float).reshape(-1, len(amounts))
    chosen = zip([r.bundle for r in found], place(sizes, shards).tolist(), strict=True)
    placed = bundled.join(F.broadcast(spark.createDataFrame(list(chosen), "bundle bigint, shard int")), "bundle")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch["shard"].to_numpy()
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            rank = np.empty(len(shard), np.int64)
            rank[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            yield batch.append_column("rank", pa.array(rank))

    kind = docs.schema[id_col].dataType.simpleString()
    columns = placed.select("id", "size", "text_crc32", "part", "shard")
    ranked = columns.mapInArrow(number, f"id {kind}, size bigint, text_crc32 bigint, part int, shard int, rank bigint")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()  # one row per shard and partition
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ranked.join(offsets, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("rank")).alias("slot")
    )
