"""Histories and differences: versions of a record, periods of membership, changes between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The end of a period that is still open.
OPEN_END = "9999-12-31"


def content_versions(records: DataFrame, keys: Sequence[str], at: str, content: str, tie: str) -> DataFrame:
    """Fold each key's records into versions: ``keys``, ``version``, ``valid_from``, ``valid_to`` and ``content``.

    Records are ordered by ``at``; of records of one instant only the one with the lowest ``tie`` counts.  A
    record starts a version if its ``content`` (a struct; NULL equals NULL) differs from the record before it.
    ``valid_to`` is the next version's start, NULL for the current one.

    Unchanged records are dropped within each day first, so that a key with very many records comes
    together with no more than its changes and one record a day.
    """
    by_day = Window.partitionBy(*keys, F.to_date(at))
    by_key = Window.partitionBy(*keys).orderBy(at)
    first = F.lag(at).over(by_day.orderBy(at, tie))
    kept = records.withColumn("_before", first).where(~F.col("_before").eqNullSafe(F.col(at))).drop("_before")
    for window in (by_day.orderBy(at), by_key):
        before = F.lag(content).over(window)
        kept = kept.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col(content))).drop("_before")
    return kept.select(
        *keys,
        F.row_number().over(by_key).alias("version"),
        F.col(at).alias("valid_from"),
        F.lead(at).over(by_key).alias("valid_to"),
        content,
    )


def join_periods(periods: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Unite each key's periods that overlap or follow each other without a gap; ``end`` is exclusive.

    Periods of one start are reduced to the longest first, so repeated rows change nothing and a key brings
    together one row for each start.
    """
    longest = periods.groupBy(*keys, start).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col(start) > reached, F.lit(True)).cast("int")
    numbered = longest.withColumn("_new", new).withColumn("_period", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_period").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_period")


def members_by_day(periods: DataFrame, days: DataFrame, key: str, start: str, end: str, newcomer_days: int) -> DataFrame:
    """How many periods of each key cover a day, how many began lately, and how long they have lasted.

    ``days`` has the columns ``key`` and ``day``.  Returns each distinct pair of them with ``members``,
    ``newcomers`` (begun fewer than ``newcomer_days`` days earlier) and ``mean_days`` (NULL without members).

    Periods and days aren't paired: each period adds to running totals at its start and takes away at its end.
    The totals are summed by key and day first, so a busy key has at most one row a day.
    """
    settled = F.date_add(start, newcomer_days)
    since = F.unix_date(start)
    steps = F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("members"), since.alias("since"), F.lit(0).alias("settled")),
        F.struct(F.col(end).alias("day"), F.lit(-1).alias("members"), (-since).alias("since"), F.lit(0).alias("settled")),
        F.struct(F.least(settled, end).alias("day"), F.lit(0).alias("members"), F.lit(0).alias("since"), F.lit(1).alias("settled")),
        F.struct(F.col(end).alias("day"), F.lit(0).alias("members"), F.lit(0).alias("since"), F.lit(-1).alias("settled")),
    )
    asked = days.select(key, "day", *[F.lit(0).alias(c) for c in ("members", "since", "settled")], F.lit(True).alias("asked"))
    changes = periods.select(key, F.inline(steps)).withColumn("asked", F.lit(False)).unionByName(asked)
    totals = ["members", "since", "settled"]
    daily = changes.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in totals], F.max("asked").alias("asked"))
    until_now = Window.partitionBy(key).orderBy("day")
    running = daily.select(key, "day", "asked", *[F.sum(c).over(until_now).alias(c) for c in totals]).where("asked")
    lasted = F.col("members") * F.unix_date("day") - F.col("since")
    return running.select(
        key, "day", "members", (F.col("members") - F.col("settled")).alias("newcomers"),
        F.when(F.col("members") > 0, lasted / F.col("members")).alias("mean_days"),
    )


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Rows that differ between two states of a table: ``keys``, ``change`` and ``changed_columns``.

    ``keys`` identify a row and are never NULL.  ``change`` is 'added', 'removed' or 'changed';
    ``changed_columns`` names the unequal columns in ascending order and is empty unless changed.  NULL equals NULL
    but not ''.  Columns in ``ignore`` aren't compared.
    """
    compared = sorted(set(after.columns) - {*keys, *ignore})
    old, new = (df.select(*keys, F.struct(*compared).alias(name)) for df, name in ((before, "old"), (after, "new")))

    def same(column: str) -> Column:
        return F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))

    unequal = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in compared]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, list(keys), "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)
    return both.select(*keys, "change", F.when(F.col("change") == "changed", unequal).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
