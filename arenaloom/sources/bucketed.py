"""Parquet tables that are updated in place: rows lie in folders by a hash of their key.

An update reads and rewrites only the folders of the keys it touches (Spark's dynamic partition overwrite), so
it costs as much as these, not as the table, and all other files stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.session import path_exists

BUCKET = "bucket"


class BucketedTable:
    """The table at ``path`` with the columns ``schema``, in ``buckets`` folders by a hash of ``keys``.

    Choose ``buckets`` so that one holds some hundred megabytes; it can't change later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self.schema = f"{schema}, {BUCKET} int"
        if not path_exists(spark, path):
            self.replace(spark.createDataFrame([], self.schema))

    def bucket(self, *keys: str) -> Column:
        """The folder of a row; ``keys`` are the columns with its key, if they have other names."""
        return F.pmod(F.xxhash64(*(keys or self.keys)), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some folders, with their ``bucket``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(list(buckets)))

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows``, which have their ``bucket``, in place of all rows in the same folders."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
