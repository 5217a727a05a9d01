"""Jobs that look back: squads replayed from extracts, match versions, tenures, refresh changes, published series.

Each job takes ``(spark, root)``.  Jobs that write a dataset put it in a folder of its own for each root and
return it as read back; running them again replaces it.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions import entities as E
from arenaloom.functions.dates import parse_instant
from arenaloom.functions.keys import natural_key_id
from arenaloom.functions.text import strip
from arenaloom.operators import history as H
from arenaloom.operators.components import connected_components
from arenaloom.operators.filters import attach_game
from arenaloom.operators.normalize import squad_members
from arenaloom.operators.resolve import opponent_columns
from arenaloom.plans import page_loads as PL
from arenaloom.plans.reports import team_appearances
from arenaloom.plans.warehouse import open_warehouse, published_dir, refresh_warehouse, shared_dir
from arenaloom.sources.raw import Landing
from arenaloom.sources.tables import publish_dataset

log = logging.getLogger(__name__)

# What identifies a stored row of each table whose changes are reported, and columns that aren't compared.
COMPARED_TABLES = {
    "teams": (["team_id"], []),
    "players": (["player_id"], []),
    "tournaments": (["tournament_id"], []),
    "team_rosters": (["team_id", "player_id", "join_date"], ["roster_id"]),
    "match_series": (["series_lp_matchid"], []),
}


def refresh_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Teams and their squads from landed response pages, written as a dataset of their own.

    Squad extracts that broke off replace no squad; they are written beside it and can be read with
    ``skipped_squad_extracts``.
    """
    landing = Landing(spark, root)
    skipped = skipped_squad_extracts(spark, root).count()
    if skipped:
        log.warning("%d incomplete squad extracts passed over, see skipped_squad_extracts", skipped)
    teams = PL.teams_and_squads(landing.landed_pages, landing.game_config)
    return publish_dataset(teams, published_dir(spark, root, "page_teams"))


def skipped_squad_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Squad extracts that replaced no squad because they broke off, with the pages and records they got."""
    landing = Landing(spark, root)
    skipped = PL.passed_over(landing.landed_pages, landing.game_config)
    return publish_dataset(skipped, published_dir(spark, root, "skipped_squad_extracts"))


def match_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed version of each match, with the time during which it was the current one."""
    landing = Landing(spark, root)
    known = attach_game(landing.raw_matches, landing.game_config).withColumn("match2id", strip("match2id"))
    content = F.struct(
        parse_instant("date").alias("series_ts"),
        "name_1",
        "name_2",
        F.col("team1_series_score").alias("team1_score"),
        F.col("team2_series_score").alias("team2_score"),
        "best_of",
        E.winner_side("winner").alias("winner_side"),
        E.is_forfeit("walkover").alias("is_forfeit"),
    )
    records = opponent_columns(known.where("match2id != ''")).select(
        "game_id", "match2id", "fetched_at", "src_seq", content.alias("content")
    )
    found = H.content_versions(records, ["game_id", "match2id"], "fetched_at", "content", tie="src_seq")
    return found.select("game_id", "match2id", "version", "valid_from", "valid_to", "content.*")


def squad_periods(raw_squad: DataFrame, games: DataFrame) -> DataFrame:
    """Memberships of players (no staff) as team_id, nickname, join_date and leave_date (exclusive).

    Members without a leave date are still there if their status is active, and are left out otherwise.
    """
    left = F.coalesce("leave_date", F.when(F.col("status") == "active", F.to_date(F.lit(H.OPEN_END))))
    rows = squad_members(raw_squad, games).where("NOT is_staff AND team_name IS NOT NULL AND nickname IS NOT NULL").select(
        natural_key_id("team_name", "game_id").alias("team_id"), "nickname", "join_date", left.alias("leave_date")
    )
    return H.join_periods(rows.where("leave_date > join_date"), ["team_id", "nickname"], "join_date", "leave_date")


def lineup_tenure(spark: SparkSession, root: str, newcomer_days: int = 90) -> DataFrame:
    """Players in each team's squad on the day of every series it played, how many are new, and their mean tenure."""
    landing = Landing(spark, root)
    played = team_appearances(open_warehouse(spark, root).match_series, F.to_date("series_date").alias("day"))
    periods = squad_periods(landing.raw_squad, landing.game_config)
    found = H.members_by_day(periods, played.select("team_id", "day").distinct(), "team_id", "join_date", "leave_date", newcomer_days)
    return played.join(found, ["team_id", "day"]).select(
        "series_lp_matchid", "side", "team_id", F.col("members").alias("players"), "newcomers", "mean_days"
    )


def refresh_changes(spark: SparkSession, root: str, since: _dt.datetime = settings.CHANGES_SINCE) -> DataFrame:
    """Stored rows that records fetched from ``since`` on added, removed or changed, and in which columns."""
    before = refresh_warehouse(spark, root, landed_before=since)
    after = open_warehouse(spark, root)
    found = None
    for table, (keys, ignored) in COMPARED_TABLES.items():
        changes = H.table_changes(before.table(table), after.table(table), keys, ignored).select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *keys).alias("row_key"), "change", "changed_columns"
        )
        found = changes if found is None else found.unionByName(changes)
    return found


def wide_series(series: DataFrame, games: DataFrame, tournaments: DataFrame, teams: DataFrame) -> DataFrame:
    """Series with the names behind their ids, and the year they were played in."""
    cup = tournaments.select(
        "tournament_id", "tournament_name", F.col("start_date").alias("tournament_start"), "tournament_weight", "prize_pool"
    )
    sides = [
        teams.select(F.col("team_id").alias(f"team{n}_id"), F.col("team_name").alias(f"team{n}_name"), F.col("region").alias(f"team{n}_region"))
        for n in (1, 2)
    ]
    won = F.col("series_winner_team_id")
    winner = F.when(won == F.col("team1_id"), F.col("team1_name")).when(won == F.col("team2_id"), F.col("team2_name"))
    wide = series.join(games, "game_id", "left").join(cup, "tournament_id", "left")
    return wide.join(sides[0], "team1_id", "left").join(sides[1], "team2_id", "left").select(
        "series_lp_matchid", "game_id", F.coalesce("game_name", "game_id").alias("game_name"), F.year("series_date").alias("year"),
        "series_date", "tournament_name", "tournament_start", "tournament_weight", "prize_pool",
        "team1_name", "team1_region", "team2_name", "team2_region", "team1_series_score", "team2_series_score",
        winner.alias("winner_name"), "best_of", "is_forfeit",
    )


def series_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All series as one wide dataset for analysis, in folders by game and year; publishing again replaces it."""
    wh = open_warehouse(spark, root)
    wide = wide_series(wh.match_series, wh.games, wh.tournaments, wh.teams)
    return publish_dataset(wide, published_dir(spark, root, "series"), split_by=["game_id", "year"])


def pools(series: DataFrame) -> DataFrame:
    """The group of teams that each team is linked to by series, directly or through others.

    A pool is named by its smallest team id; ``pool_series`` counts the series between its teams.
    """
    played = series.groupBy("game_id", "team1_id", "team2_id").agg(F.count("*").alias("series")).checkpoint()
    linked = connected_components(played, "team1_id", "team2_id")
    teams = team_appearances(played.withColumn("series_lp_matchid", F.lit(None)), F.col("game_id")).select("team_id", "game_id").distinct()
    placed = teams.join(linked.withColumnRenamed("node", "team_id"), "team_id", "left").select(
        "team_id", "game_id", F.coalesce("component", "team_id").alias("pool_id")
    )
    counts = played.groupBy(F.col("team1_id").alias("team_id")).agg(F.sum("series").alias("series"))
    sizes = placed.join(counts, "team_id", "left").groupBy("pool_id").agg(
        F.count("*").alias("pool_teams"), F.sum("series").alias("pool_series")
    )
    return placed.join(sizes, "pool_id").select("team_id", "game_id", "pool_id", "pool_teams", "pool_series")


def rating_pools(spark: SparkSession, root: str) -> DataFrame:
    """Groups of teams linked by series: ratings can be compared only within one."""
    shared_dir(spark)
    return pools(open_warehouse(spark, root).match_series)
