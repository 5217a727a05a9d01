"""Matches that wait for their teams or tournament, and load once these land.

A match can land before the records that its names refer to.  It is then rejected, but stays in a queue and is
judged again after each later day.  To do so without resolving every match every day, teams and tournaments are
read with the days since when they are known.  Each match is resolved once a run, to all that it meant from its
landing on; what is accepted at the end of any day follows from that by comparing dates.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions.keys import natural_key_id
from arenaloom.operators import resolve as R
from arenaloom.operators.filters import eligible_tournaments
from arenaloom.operators.merge import keep_last
from arenaloom.operators.normalize import normalize_squad, normalize_teams, tournament_rows
from arenaloom.plans.warehouse import stream_dir
from arenaloom.schemas import TABLES
from arenaloom.session import path_exists
from arenaloom.sources.bucketed import BUCKET, BucketedTable
from arenaloom.sources.raw import Landing
from arenaloom.sources.tables import publish_dataset, table_columns

QUEUE = "src_seq bigint, match2id string, game_id string, landing_day date, first_reason string, accepted_day date, last_reason string"
DAYS = "landing_day date, records bigint"
PROBE = ["game_id", "label", "series_day"]
SERIES = ", ".join(f"{name} {kind}" for name, kind, _ in TABLES["match_series"].columns)
WAITING = ["unknown_team", "unknown_tournament"]


def landing_day() -> Column:
    """The UTC day on which a record landed."""
    return F.to_date("fetched_at")


def team_days(raw_teams: DataFrame, raw_squad: DataFrame, games: DataFrame) -> DataFrame:
    """The first day on which each team is known, from team or squad records."""
    named = [
        normalize_teams(raw_teams.withColumn("src_seq", landing_day()), games),
        normalize_squad(raw_squad.withColumn("src_seq", landing_day()), games).where("team_name IS NOT NULL"),
    ]
    both = named[0].select("game_id", "team_name", "src_seq").unionByName(named[1].select("game_id", "team_name", "src_seq"))
    return both.groupBy("game_id", "team_name").agg(F.min("src_seq").alias("since"))


def tournament_periods(raw_tournaments: DataFrame, games: DataFrame, as_of: _dt.date = settings.AS_OF_DAY) -> DataFrame:
    """Tournaments with the days on which each end date was the stored one: from ``since`` to before ``until``."""
    keys = ["tournament_name", "game_id", "start_date"]
    dated = raw_tournaments.withColumn("src_seq", F.struct("src_seq", landing_day().alias("day")))
    rows = tournament_rows(eligible_tournaments(dated, games, as_of))
    last = F.max(F.when(F.col("end_date").isNotNull(), F.struct("src_seq.src_seq", "end_date")))
    daily = rows.groupBy(*keys, F.col("src_seq.day").alias("since")).agg(last.alias("last"))
    order = Window.partitionBy(*keys).orderBy("since")
    return daily.select(
        natural_key_id(*keys).alias("tournament_id"), *keys, "since",
        F.max("last").over(order)["end_date"].alias("end_date"), F.lead("since").over(order).alias("until"),
    )


def _holds(since: Column, until: Column, day: Column) -> Column:
    return (since <= day) & (until.isNull() | (day < until))


def resolve_over_time(prepared: DataFrame, teams: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches with ``cups``, the tournaments they meant and when, and the days since when their teams are known."""
    hits = R.tournament_hits(prepared, tournaments, "since", "until")
    days = hits.select(*PROBE, F.explode(F.array("since", "until")).alias("day")).where("day IS NOT NULL").distinct()
    holds = _holds(F.col("since"), F.col("until"), F.col("day"))
    best = hits.join(days, PROBE).groupBy(*PROBE, "day").agg(F.min_by("tournament_id", F.when(holds, F.col("fit"))).alias("id"))
    order = Window.partitionBy(*PROBE).orderBy("day")
    turns = best.withColumn("before", F.lag("id").over(order)).where("NOT id <=> before")
    periods = turns.select(*PROBE, F.struct(F.col("day").alias("since"), F.lead("day").over(order).alias("until"), "id").alias("cup"))
    cups = periods.where("cup.id IS NOT NULL").groupBy(*PROBE).agg(F.collect_list("cup").alias("cups"))
    found = prepared.join(cups, PROBE, "left")
    for n in ("1", "2"):
        side = teams.select("game_id", F.col("team_name").alias(f"name_{n}"), F.col("since").alias(f"since_{n}"))
        found = found.join(side, ["game_id", f"name_{n}"], "left")
    return found


def _ids_on(day: Column) -> list[Column]:
    """Tournament and teams that a match of ``resolve_over_time`` resolves to at the end of ``day``."""
    cup = F.get(F.filter("cups", lambda c: _holds(c["since"], c["until"], day)), 0)["id"]
    return [cup, *(F.when(F.col(f"since_{n}") <= day, natural_key_id(f"name_{n}", "game_id")) for n in ("1", "2"))]


def queued_matches(resolved: DataFrame) -> DataFrame:
    """Matches rejected on the day they landed for an unknown team or tournament, and what became of them."""
    landed, any_id = F.col("landing_day"), F.lit(0)
    teams_since = F.greatest("since_1", "since_2")
    # Each period's first day with both teams known, if that comes before the period ends.
    starts = F.transform("cups", lambda c: F.struct(F.greatest(c["since"], teams_since).alias("day"), c["until"].alias("until")))
    later = F.filter(starts, lambda s: (s["day"] > landed) & (s["until"].isNull() | (s["day"] < s["until"])))
    possible = F.col("since_1").isNotNull() & F.col("since_2").isNotNull() & R.reject_reason(any_id, any_id, any_id).isNull()
    end = F.to_date(F.lit("9999-12-31"))
    return resolved.select(
        "src_seq", "match2id", "game_id", "landing_day",
        R.reject_reason(*_ids_on(landed)).alias("first_reason"),
        F.when(possible, F.array_min(later)["day"]).alias("accepted_day"),
        R.reject_reason(*_ids_on(end)).alias("last_reason"),
    ).where(F.col("first_reason").isin(WAITING))


def accepted_periods(resolved: DataFrame) -> DataFrame:
    """The series row of each match for every period, ``since`` to before ``until``, in which it is accepted."""
    known = resolved.where("since_1 IS NOT NULL AND since_2 IS NOT NULL").select("*", F.explode("cups").alias("cup"))
    since = F.greatest("landing_day", "cup.since", "since_1", "since_2")
    ids = {"tournament_id": F.col("cup.id")} | {f"team{n}_id": natural_key_id(f"name_{n}", "game_id") for n in (1, 2)}
    judged = R.judge_matches(known.withColumns(ids | {"since": since, "until": F.col("cup.until")}), "since", "until")
    return judged.where("reject_reason IS NULL AND (until IS NULL OR since < until)")


def series_changes(accepted: DataFrame) -> DataFrame:
    """What each day changes in ``match_series``: a match id's row from ``landing_day`` on, not ``stored`` if it goes.

    Of an id's accepted rows, that of the higher game_order counts, then the lowest src_seq, as in ``accepted_series``.
    """
    first = F.struct((-F.col("game_order")).alias("order"), "src_seq")
    days = accepted.select("match2id", F.explode(F.array("since", "until")).alias("landing_day")).where("landing_day IS NOT NULL")
    holds = _holds(F.col("since"), F.col("until"), F.col("landing_day"))
    row = F.min_by(F.struct(*R.SERIES_COLUMNS[1:]), F.when(holds, first)).alias("row")
    rows = accepted.join(days.distinct(), "match2id").groupBy("match2id", "landing_day").agg(row)
    before = F.lag("row").over(Window.partitionBy("match2id").orderBy("landing_day"))
    changed = rows.withColumn("before", before).where("NOT row <=> before")
    series = table_columns("match_series", {c: F.col(f"row.{c}") for c in R.SERIES_COLUMNS[1:]} | {"series_lp_matchid": F.col("match2id")})
    return changed.select(*series, F.col("row").isNotNull().alias("stored"), "landing_day")


class MatchQueue:
    """Queue and series under ``folder``, kept current with what lands.

    Matches are parsed once, on the first run after they land.  A run resolves the parsed matches against the
    histories of names.  For each new day it writes what the day changes in ``match_series``, so that the table can be
    read as of any day, and then the table as of the last one.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder = spark, folder
        self.table = BucketedTable(spark, f"{folder}/match_series", SERIES, ["series_lp_matchid"], buckets)

    def series(self) -> DataFrame:
        """``match_series`` as of the last landed day."""
        return self.table.read().where("series_lp_matchid IS NOT NULL").drop(BUCKET)

    def changes(self) -> DataFrame:
        """What each landed day changed in ``match_series``."""
        path = f"{self.folder}/match_series_days"
        found = self.spark.read.schema(f"{SERIES}, stored boolean, landing_day date").parquet(path)
        return found.where("series_lp_matchid IS NOT NULL")

    def series_on(self, day: _dt.date) -> DataFrame:
        """``match_series`` as it was at the end of ``day``."""
        return self._latest(self.changes().where(F.col("landing_day") <= F.lit(day)))

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = keep_last(changes, ["series_lp_matchid"], "landing_day")
        return latest.where("stored").drop("stored", "landing_day")

    def queue(self) -> DataFrame:
        """Every match that was ever queued."""
        return self.spark.read.schema(QUEUE).parquet(f"{self.folder}/queue")

    def _new_days(self, tables: list[DataFrame]) -> tuple[DataFrame, list[_dt.date]]:
        """Records by landing day, and the days from the first one on that has other records than it had before."""
        days = [t.groupBy(landing_day().alias("landing_day")).count() for t in tables]
        counts = reduce(DataFrame.unionByName, days).groupBy("landing_day").agg(F.sum("count").alias("records")).where("landing_day IS NOT NULL")
        path = f"{self.folder}/days"
        done = dict(map(tuple, self.spark.read.schema(DAYS).parquet(path).collect())) if path_exists(self.spark, path) else {}
        now = dict(map(tuple, counts.collect()))
        new = [day for day in now if now[day] != done.get(day)]
        return self.spark.createDataFrame(list(now.items()), DAYS), sorted(d for d in now if new and d >= min(new))

    def land(self, landing: Landing, as_of: _dt.datetime = settings.AS_OF_INSTANT) -> None:
        """Take in the days that have landed since the last run."""
        games, matches = landing.game_config, landing.raw_matches
        counts, days = self._new_days([matches, landing.raw_teams, landing.raw_squad, landing.raw_tournaments])
        if not days:
            return
        new = R.prepare_matches(matches.where(landing_day() >= F.lit(days[0])), games, as_of).withColumn("landing_day", landing_day())
        parsed = self._write_days(new, "parsed")

        teams = team_days(landing.raw_teams, landing.raw_squad, games)
        resolved = resolve_over_time(parsed, teams, tournament_periods(landing.raw_tournaments, games, as_of.date()))
        resolved = resolved.checkpoint()
        publish_dataset(queued_matches(resolved), f"{self.folder}/queue")
        self._write_series(accepted_periods(resolved), days)
        publish_dataset(counts, f"{self.folder}/days")

    def _write_days(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` in place of those of the same landing days, and read all days back."""
        path = f"{self.folder}/{name}"
        # Without the rebalance, every task would write a file for each day.
        out = rows.hint("rebalance", "landing_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy("landing_day").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _write_series(self, accepted: DataFrame, days: list[_dt.date]) -> None:
        """Write what each day changes in ``match_series``, then the table as it is at the end of the last one."""
        # A row without an id keeps a folder from staying as it was when its last series goes.
        marks = self.spark.createDataFrame([(day,) for day in days], "landing_day date")
        changes = series_changes(accepted).where(F.col("landing_day") >= F.lit(days[0]))
        self._write_days(changes.unionByName(marks, allowMissingColumns=True), "match_series_days")
        rows = self._latest(self.changes()).withColumn(BUCKET, self.table.bucket())
        marks = self.spark.range(self.table.buckets).select(F.col("id").cast("int").alias(BUCKET))
        self.table.replace(rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", BUCKET))


def retry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Matches that waited for an unknown team or tournament: why, and since when they are loaded."""
    queue = MatchQueue(spark, f"{stream_dir(spark, root)}/queued_matches")
    queue.land(Landing(spark, root))
    return queue.queue()
