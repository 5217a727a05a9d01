"""Merging loads into warehouse tables.

Parquet tables are immutable, so every merge is a join that returns the new table:

* ``keep_first``     - first row per key in source order (grouped ``min_by``);
* ``fold_last_non_null`` - each column keeps its last non-NULL value (grouped ``max_by``);
* ``insert_if_absent``   - add new keys only;
* ``patch``          - full outer join, incoming non-NULL values win, ids kept;
* ``overwrite``      - incoming rows replace stored rows of the same key, NULLs included;
* ``replace_scope``  - drop every stored row of a refreshed scope, then add the new set.

Grouped aggregates are used instead of ``row_number`` windows: Spark combines them
map-side before the shuffle, so a key that holds a large share of all rows is reduced
to one row per input partition instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.functions.keys import natural_key_id


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str] = "src_seq") -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value(s)."""
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
    return agg.select(*keys, "_row.*").select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str = "src_seq") -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value."""
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_by)).alias("_row"))
    return agg.select(*keys, "_row.*").select(*df.columns)


def fold_last_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None, order_by: str = "src_seq"
) -> DataFrame:
    """Collapse repeated keys: each column takes the value of the highest ``order_by`` row
    where it is not NULL ('' counts as a value); NULL when all are NULL."""
    columns = [c for c in df.columns if c not in keys and c != order_by] if columns is None else list(columns)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def assign_ids(df: DataFrame, keys: Sequence[str], id_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Add ``id_col``: the stored id of a known natural key, else the md5-derived key id."""
    new_id = natural_key_id(*keys)
    if stored is None:
        return df.withColumn(id_col, new_id)
    known = stored.select(*keys, F.col(id_col).alias("_stored_id"))
    return (
        df.join(known, list(keys), "left")
        .withColumn(id_col, F.coalesce(F.col("_stored_id"), new_id))
        .drop("_stored_id")
    )


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus incoming rows whose key the target lacks."""
    new = incoming.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def patch(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    id_col: str,
    attributes: Sequence[str],
    defaults: dict | None = None,
) -> DataFrame:
    """Merge ``incoming`` into ``target`` by natural key, patching with non-NULL values.

    Keys in both: each attribute takes the incoming value when not NULL, else the stored
    one, and the stored id is kept.  New keys are inserted with the md5 key id and
    ``defaults`` for NULL attributes.  Target-only rows are unchanged.
    """
    defaults = defaults or {}
    t = target.select(*keys, id_col, *[F.col(a).alias(f"_t_{a}") for a in attributes]).withColumn("_in_t", F.lit(True))
    i = incoming.select(*keys, *[F.col(a).alias(f"_i_{a}") for a in attributes]).withColumn("_in_i", F.lit(True))
    j = t.join(i, list(keys), "full_outer")
    cols = {}
    for a in attributes:
        merged = F.coalesce(F.col(f"_i_{a}"), F.col(f"_t_{a}"))
        if a in defaults:
            merged = F.when(F.col("_in_t").isNull(), F.coalesce(merged, F.lit(defaults[a]))).otherwise(merged)
        cols[a] = merged
    cols[id_col] = F.coalesce(F.col(id_col), natural_key_id(*keys))
    out = j.withColumns(cols)
    return out.select(*target.columns)


def overwrite(target: DataFrame, incoming: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Incoming rows replace stored rows with the same key, NULLs included.

    Columns listed in ``keep`` (row ids) keep the stored value for existing keys.
    """
    inc = incoming
    if keep:
        stored = target.select(*keys, *[F.col(k).alias(f"_s_{k}") for k in keep])
        inc = inc.join(stored, list(keys), "left").withColumns(
            {k: F.coalesce(F.col(f"_s_{k}"), F.col(k)) for k in keep}
        )
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(inc.select(*target.columns))


def replace_scope(target: DataFrame, incoming: DataFrame, in_scope: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Remove every target row whose ``scope_keys`` appear in ``in_scope``, then add ``incoming``."""
    kept = target.join(in_scope.select(*scope_keys).distinct(), list(scope_keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
