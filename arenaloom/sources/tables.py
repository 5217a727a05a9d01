"""Warehouse table I/O: shaping rows to a declared table, writing and reading it back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.schemas import TABLES


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Shape staged rows to a declared warehouse table.

    Columns come out in the declared order and types; a column the rows lack is NULL,
    or its declared default (FALSE for the boolean flags); extra columns are dropped.
    """
    return df.select(*table_columns(table, {c: F.col(c) for c in df.columns}))


def table_columns(table: str, have: Mapping[str, Column]) -> list[Column]:
    """The columns of a declared table, made from the values in ``have``."""
    t = TABLES[table]
    cols = []
    for name, dtype, _nullable in t.columns:
        c = have.get(name, F.lit(None))
        if name in t.defaults:
            c = F.coalesce(c, F.lit(t.defaults[name]))
        cols.append(c.cast(dtype).alias(name))
    return cols


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A declared table with no rows (what a table not yet written reads as)."""
    return spark.createDataFrame([], TABLES[table].schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet.  ``mode='append'`` with no rows leaves the table unchanged."""
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a written table; with ``table`` given, shaped to its declared schema."""
    df = spark.read.parquet(path)
    return conform_table(df, table) if table else df


def publish_dataset(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the dataset at ``path``, in place of an earlier one, and read it back.

    The earlier dataset goes as a whole, with the folders of values that no longer occur.  ``split_by``
    columns become folders, so readers that filter by them skip the rest; rows are rebalanced by them, which gives
    few files for a small folder and several writers to a large one.
    """
    out = df.hint("rebalance", *split_by) if split_by else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append",
    batch_size: int = 500, partitions: int | None = None,
) -> None:
    """Write a table to a relational database over JDBC, ``batch_size`` rows per statement.

    Each task writes its partition on its own connection; ``partitions`` caps how many
    connections write at once (the database, not Spark, is usually the limit).
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})


def read_table_jdbc(
    spark: SparkSession, url: str, db_table: str, table: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a table back over JDBC; with ``table`` given, shaped to its declared schema."""
    df = spark.read.jdbc(url, db_table, properties=properties or {})
    return conform_table(df, table) if table else df
