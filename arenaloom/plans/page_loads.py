"""Teams and squads straight from landed response pages.

Extracts (paged fetches) are replayed in the order in which they ended.  Every extract may add or patch teams;
a squad is replaced only by a complete one, so a fetch that broke off never empties it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.functions.keys import natural_key_id
from arenaloom.functions.text import clean_name, empty_to_null
from arenaloom.operators.filters import attach_game
from arenaloom.operators.merge import fold_last_non_null
from arenaloom.operators.normalize import normalize_teams
from arenaloom.sources.pages import assemble_extract

TEAM_KEY = ["team_name", "game_id"]


def ended_extracts(pages: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The extracts of known games and their kept records, both with ``at``: the order in which they ended."""
    summary, records = assemble_extract(pages)
    ended = pages.groupBy("extract_id").agg(F.struct(F.max("fetched_at").alias("ended_at"), "extract_id").alias("at"))
    extracts = attach_game(summary, games).select("extract_id", "endpoint", "wiki", "game_id", "complete", "pages_kept", "records_kept")
    return extracts.join(ended, "extract_id"), records.join(ended, "extract_id")


def teams_from_records(records: DataFrame, games: DataFrame) -> DataFrame:
    """Teams named by the 'team' extracts, complete or not, with the last region that isn't NULL."""
    rows = records.where("endpoint = 'team'").select(
        F.struct("at", "src_seq").alias("src_seq"), "wiki", "pagename", "name", "status", "region",
        F.lit(None).cast("map<string,string>").alias("locations"),
    )
    return fold_last_non_null(normalize_teams(rows, games), TEAM_KEY, ["region"])


def squads_from_records(extracts: DataFrame, records: DataFrame) -> DataFrame:
    """Teams named by complete squad extracts; players only from the latest complete extract of their game."""
    complete = extracts.where("endpoint = 'squadplayer' AND complete")
    latest = complete.groupBy("game_id").agg(F.max("at").alias("latest"))
    source = complete.join(latest, "game_id").select("extract_id", "game_id", (F.col("at") == F.col("latest")).alias("current"))
    rows = records.where("status = 'active'").select("extract_id", F.nullif(clean_name("pagename"), F.lit("")).alias("team_name"), "id")
    named = rows.where("team_name IS NOT NULL").join(source, "extract_id")
    return named.groupBy(*TEAM_KEY).agg(F.array_sort(F.collect_set(F.when(F.col("current"), empty_to_null("id")))).alias("players"))


def teams_and_squads(pages: DataFrame, games: DataFrame) -> DataFrame:
    """One row per team of the landed pages: team_id, team_name, game_id, region and players (distinct handles)."""
    extracts, records = ended_extracts(pages, games)
    teams = teams_from_records(records, games).join(squads_from_records(extracts, records), TEAM_KEY, "full_outer")
    none = F.array().cast("array<string>")
    return teams.select(natural_key_id(*TEAM_KEY).alias("team_id"), *TEAM_KEY, "region", F.coalesce("players", none).alias("players"))


def passed_over(pages: DataFrame, games: DataFrame) -> DataFrame:
    """The incomplete squad extracts, which replace no squad: which they are and how far they got."""
    extracts, _ = ended_extracts(pages, games)
    left_out = extracts.where("endpoint = 'squadplayer' AND NOT complete")
    return left_out.select("extract_id", "wiki", "game_id", F.col("at.ended_at").alias("ended_at"), "pages_kept", "records_kept")
