"""Ranks within groups that may be too large for one task.

``dense_rank().over(Window.partitionBy(group).orderBy(value))`` sorts each group inside a
single task.  When a group holds a large share of all rows (a game with most of the
teams), that task holds the whole group.  ``dense_rank_within`` gives the same ranks
from a global range-partitioned sort of the distinct (group, value) pairs: each range
partition numbers its rows in order, and per partition and group the number of rows in
earlier partitions is added (a table of at most partitions x groups rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_within(
    df: DataFrame, group: str, value: str, name: str = "rank", descending: bool = True, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name``: the dense rank of ``value`` within ``group`` (1 = largest when
    ``descending``).  ``group`` and ``value`` must not be NULL.

    The numbered distinct pairs are checkpointed (reliably, to the shared checkpoint
    folder) because partition ids and row ids must stay fixed between their two uses.
    """
    from arenaloom.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc(), F.col(value).desc() if descending else F.col(value).asc()]
    numbered = (
        df.select(group, value)
        .distinct()
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(group, value, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_row"))
        .checkpoint()
    )
    per_part = numbered.groupBy("_pid", group).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranks = numbered.join(per_part, ["_pid", group]).select(
        group, value, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias(name)
    )
    return df.join(ranks, [group, value])
