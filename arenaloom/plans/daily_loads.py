"""Daily loads: fold each day's landed records into the stored teams, players and tournaments.

A full load gives every attribute the last value that isn't NULL in source order.  Days land in another order than
that, so beside each table a folder of folds keeps, for every row, the attributes' values with the ``src_seq``
they came from.  Folds merge: a day's records are folded by themselves and then into the stored ones, and the table
is the same as after a full load, in whatever order days land and however often.

Tables and folds are ``BucketedTable``s, so a day costs as much as the folders its keys lie in, and files of a
table without an added or changed row stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arenaloom.functions.keys import natural_key_id
from arenaloom.operators import normalize as N
from arenaloom.operators.filters import attach_game, eligible_tournaments
from arenaloom.plans import loads as L
from arenaloom.plans.warehouse import stream_dir
from arenaloom.schemas import TABLES
from arenaloom.session import path_exists
from arenaloom.sources.bucketed import BUCKET, BucketedTable
from arenaloom.sources.raw import Landing
from arenaloom.sources.tables import table_columns

REPORT = "records bigint, added bigint, changed bigint, stored bigint, bounds map<string,struct<low:double,high:double>>"


def weighed_tournaments(records: DataFrame, games: DataFrame) -> DataFrame:
    """Eligible tournaments as rows, with what their weight is made from in place of the weight."""
    eligible = eligible_tournaments(records, games)
    weighed = F.struct("tier", N.prize_value("prizepool").alias("prize")).alias("weighed")
    return N.tournament_rows(eligible.select("*", weighed), "weighed")


class Feed(NamedTuple):
    """How the records of one landed table become rows of a warehouse table."""

    table: str
    raw: str
    keys: Sequence[str]
    id_col: str
    attributes: Sequence[str]
    rows: Callable[[DataFrame, DataFrame], DataFrame]


FEEDS = [
    Feed("teams", "raw_teams", ["team_name", "game_id"], "team_id", L.TEAM_ATTRS, N.normalize_teams),
    Feed("players", "raw_players", ["player_nickname", "game_id"], "player_id", L.PLAYER_ATTRS, N.normalize_players),
    Feed(
        "tournaments", "raw_tournaments", ["tournament_name", "game_id", "start_date"], "tournament_id",
        [*L.TOURNAMENT_ATTRS[:-1], "weighed"], weighed_tournaments,
    ),
]


def landing_days(records: DataFrame, games: DataFrame) -> dict[_dt.date, int]:
    """The UTC days on which records of known games landed, in order, and how many did."""
    days = attach_game(records, games).groupBy(F.to_date("fetched_at").alias("day")).count().collect()
    return dict(sorted((r.day, r["count"]) for r in days))


class DailyTable:
    """One warehouse table kept current day by day under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed, games: DataFrame, buckets: int = 16):
        self.spark, self.feed, self.games = spark, feed, games
        types = {name: kind for name, kind, _ in TABLES[feed.table].columns} | {"weighed": "struct<tier:string,prize:double>"}
        row = ", ".join(f"{name}: {kind}" for name, kind, _ in TABLES[feed.table].columns)
        keys = ", ".join(f"{k} {types[k]}" for k in feed.keys)
        folds = ", ".join(f"{a} struct<src_seq: bigint, value: {types[a]}>" for a in feed.attributes)
        state = f"{keys}, {folds}, row struct<{row}>, added_on date, changed_on date"
        self.folds = BucketedTable(spark, f"{folder}/{feed.table}_folds", state, feed.keys, buckets)
        self.table = BucketedTable(spark, f"{folder}/{feed.table}", row.replace(":", ""), feed.keys, buckets)
        self.days = f"{folder}/{feed.table}_days"
        self.reports = f"{folder}/reports/{feed.table}"

    def read(self) -> DataFrame:
        """The table as of the last landed day."""
        return self.table.read().drop(BUCKET)

    def report(self) -> DataFrame:
        """One row per landed day: records, and rows added, changed and stored."""
        return self.spark.read.schema(f"{REPORT}, landing_day date").parquet(self.reports)

    def _fold_days(self, records: DataFrame) -> dict[_dt.date, list[int]]:
        """Fold each day's records by themselves, in one pass.  Returns the folders that each day touches."""
        day = F.to_date("fetched_at").alias("landing_day")
        rows = self.feed.rows(records.withColumn("src_seq", F.struct("src_seq", day)), self.games)
        latest = [
            F.max(F.when(F.col(a).isNotNull(), F.struct("src_seq.src_seq", F.col(a).alias("value")))).alias(a) for a in self.feed.attributes
        ]
        folded = rows.groupBy(F.col("src_seq.landing_day").alias("landing_day"), *self.feed.keys).agg(*latest)
        folded = folded.withColumn(BUCKET, self.folds.bucket())
        folded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").parquet(self.days)
        self.day_schema = folded.schema
        touched = self._folded().groupBy("landing_day").agg(F.collect_set(BUCKET).alias("buckets")).collect()
        return {r.landing_day: r.buckets for r in touched}

    def _folded(self) -> DataFrame:
        return self.spark.read.schema(self.day_schema).parquet(self.days)

    def _prizes(self, records: DataFrame) -> dict[tuple[_dt.date, str], tuple]:
        """The least and the greatest prize of each day and game; only tournaments have any."""
        if self.feed.table != "tournaments":
            return {}
        prize = N.prize_value("prizepool")
        eligible = eligible_tournaments(records, self.games)
        found = eligible.groupBy(F.to_date("fetched_at"), "game_id").agg(F.min(prize), F.max(prize)).collect()
        return {(day, game): (low, high) for day, game, low, high in found}

    def _merge(self, day: _dt.date, touched: Sequence[int], bounds: dict[str, tuple]) -> tuple[int, int]:
        """Merge one day's folds into the stored ones, and write what changed to the table.  Returns rows added and changed."""
        keys, attributes = self.feed.keys, self.feed.attributes
        new = self._folded().where(F.col("landing_day") == F.lit(day)).drop("landing_day")
        both = self.folds.read(touched).unionByName(new, allowMissingColumns=True).repartition(BUCKET)
        merged = both.groupBy(BUCKET, *keys).agg(
            *[F.max(a).alias(a) for a in attributes], *[F.max(c).alias(c) for c in ("row", "added_on", "changed_on")]
        )
        today, now = F.lit(day), self._row(bounds)
        dated = merged.withColumn("now", now).select(
            *keys, *attributes, F.col("now").alias("row"), F.coalesce("added_on", today).alias("added_on"),
            F.when(F.col("row").eqNullSafe(F.col("now")), F.col("changed_on")).otherwise(today).alias("changed_on"), BUCKET,
        )
        fresh = F.col("changed_on") == today
        seen = Observation()
        self.folds.replace(dated.observe(
            seen,
            F.count_if(fresh & (F.col("added_on") == today)).alias("added"),
            F.count_if(fresh).alias("fresh"),
            F.collect_set(F.when(fresh, F.col(BUCKET))).alias("buckets"),
        ))
        found = seen.get
        if found["fresh"]:
            self.table.replace(self.folds.read(found["buckets"]).select("row.*", BUCKET))
        return found["added"], found["fresh"] - found["added"]

    def _row(self, bounds: dict[str, tuple]) -> Column:
        """The table's row from the folds' values."""
        values = {a: F.col(f"{a}.value") for a in self.feed.attributes} | {self.feed.id_col: natural_key_id(*self.feed.keys)}
        if "weighed" in values:
            low, high = (_by_game({game: pair[i] or 0.0 for game, pair in bounds.items()}) for i in (0, 1))
            weighed = values.pop("weighed")
            values["tournament_weight"] = N.weight_expr(weighed["tier"], weighed["prize"], low, high)
        return F.struct(*table_columns(self.feed.table, {k: F.col(k) for k in self.feed.keys} | values))

    def land_days(self, raw: DataFrame, order: Callable = sorted) -> None:
        """Land every day that hasn't landed yet, or that has more records now than when it did.

        The table is written after each day.  A record is read once, when its day is folded.
        """
        done = {r.landing_day: r for r in self.report().collect()} if path_exists(self.spark, self.reports) else {}
        last = done[max(done)] if done else None
        bounds = {game: tuple(b) for game, b in last.bounds.items()} if last else {}
        stored = last.stored if last else 0
        days = {day: n for day, n in landing_days(raw, self.games).items() if day not in done or done[day].records != n}
        if not days:
            return
        records = raw.where(F.to_date("fetched_at").isin(list(days)))
        touched, prizes = self._fold_days(records), self._prizes(records)
        for day in order(days):
            widened = bounds | {game: _widen(bounds.get(game), *prizes[on, game]) for on, game in prizes if on == day}
            # Other prize bounds give all tournaments of the game another weight.
            buckets = touched.get(day, []) if widened == bounds else range(self.folds.buckets)
            bounds = widened
            added, changed = self._merge(day, buckets, bounds) if buckets else (0, 0)
            stored += added - (done[day].added if day in done else 0)
            row = self.spark.createDataFrame([(days[day], added, changed, stored, bounds)], REPORT)
            row.coalesce(1).write.mode("overwrite").parquet(f"{self.reports}/landing_day={day}")


def _widen(bounds: tuple | None, low: float | None, high: float | None) -> tuple:
    """Prize bounds that also cover ``low`` and ``high``; None stands for no prize yet."""
    old_low, old_high = bounds or (None, None)
    return min((x for x in (old_low, low) if x is not None), default=None), max((x for x in (old_high, high) if x is not None), default=None)


def _by_game(values: dict[str, float]) -> Column:
    """A value for each game; the games are those of the settings."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), F.col("game_id")) if pairs else F.lit(None).cast("double")


def land_tables(spark: SparkSession, root: str, folder: str) -> dict[str, DailyTable]:
    """Bring teams, players and tournaments under ``folder`` up to date with the records landed under ``root``."""
    landing = Landing(spark, root)
    tables = {feed.table: DailyTable(spark, folder, feed, landing.game_config) for feed in FEEDS}
    with ThreadPoolExecutor(len(tables)) as pool:  # the tables don't depend on each other
        list(pool.map(lambda t: t.land_days(getattr(landing, t.feed.raw)), tables.values()))
    return tables


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the days that haven't landed yet, and report what each day added to and changed in each table."""
    tables = land_tables(spark, root, f"{stream_dir(spark, root)}/daily")
    found = None
    for name, table in tables.items():
        rows = table.report().select(F.lit(name).alias("table_name"), "landing_day", "records", "added", "changed", "stored")
        found = rows if found is None else found.unionByName(rows)
    return found
