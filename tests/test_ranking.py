"""The distributed dense rank equals Spark's window dense rank, ties and small groups included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arenaloom.operators.ranking import dense_rank_within


@pytest.mark.parametrize("partitions", [1, 3, 16])
@pytest.mark.parametrize("descending", [True, False])
def test_matches_window_dense_rank(spark, partitions, descending):
    rng = random.Random(3)
    # one big group, two small ones, many ties, and a group of one row
    rows = [(i, "big", rng.randint(0, 40)) for i in range(900)]
    rows += [(1000 + i, "small", rng.choice([5, 5, 7])) for i in range(12)]
    rows += [(2000, "single", 1)]
    df = spark.createDataFrame(rows, "id int, grp string, v int")
    order = F.desc("v") if descending else F.asc("v")
    want = {r.id: r.rank for r in df.withColumn("rank", F.dense_rank().over(Window.partitionBy("grp").orderBy(order))).collect()}
    got = {r.id: r.rank for r in dense_rank_within(df, "grp", "v", "rank", descending, partitions).collect()}
    assert got == want
