"""Record selection: which landed records take part in a load.

The conditions a fetch would send to the data service are expressed here as Column
predicates over the landed tables, so Parquet can skip row groups where it is able.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions.dates import parse_day, parse_instant

def instant_literal(ts: _dt.datetime):
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


GAME_COLUMNS = ("game_id", "game_order", "game_name", "tournaments_after", "matches_after")


def attach_game(records: DataFrame, games: DataFrame) -> DataFrame:
    """Tag records with their configured game and its cutoffs; unknown or NULL wikis drop.

    ``games`` is the game settings table (a handful of configured games), so it is
    broadcast: its size is bounded by configuration, not by the data.
    """
    g = games.where(F.col("wiki").isNotNull()).select("wiki", *GAME_COLUMNS)
    return records.join(F.broadcast(g), "wiki", "inner")


def active_teams(raw_teams: DataFrame) -> DataFrame:
    """Team records whose status is exactly 'active'."""
    return raw_teams.where(F.col("status") == "active")


def active_players(raw_players: DataFrame) -> DataFrame:
    """Player records with status exactly 'Active' and type 'Player' or 'player'."""
    return raw_players.where((F.col("status") == "Active") & F.col("type").isin("Player", "player"))


def eligible_tournaments(
    raw_tournaments: DataFrame, games: DataFrame, as_of: _dt.date = settings.AS_OF_DAY
) -> DataFrame:
    """Tournaments that count for a load as of a day.

    Tier type other than 'Points' (NULL passes), both dates valid, started on or before
    ``as_of``, and started after the game's cutoff where one is set.  Adds ``start_date``,
    ``end_date`` and the game columns.
    """
    t = attach_game(raw_tournaments, games).withColumns(
        {"start_date": parse_day("startdate"), "end_date": parse_day("enddate")}
    )
    return t.where(
        ~F.col("tiertype").eqNullSafe("Points")
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.lit(as_of))
        & (F.col("tournaments_after").isNull() | (F.col("start_date") > F.col("tournaments_after")))
    )


def current_squad_entries(raw_squad: DataFrame) -> DataFrame:
    """Squad records of a current membership: status exactly 'active' and no real leave date."""
    return raw_squad.where(
        (F.col("status") == "active")
        & (F.col("leavedate").isNull() | F.col("leavedate").isin(settings.OPEN_LEAVE_DATES))
    )


def finished_matches(
    raw_matches: DataFrame, games: DataFrame, as_of: _dt.datetime = settings.AS_OF_INSTANT
) -> DataFrame:
    """Finished matches of known games played before ``as_of`` and after the game's cutoff.

    Adds ``series_ts`` (UTC), ``series_day`` and the game columns; unparseable dates drop.
    """
    m = attach_game(raw_matches.where(F.col("finished") == 1), games)
    # As the output of explode the time is parsed once; a plain column would be parsed again in each condition on it.
    m = m.select("*", F.explode(F.array(parse_instant("date"))).alias("series_ts"))
    return m.where(
        (F.col("series_ts") < instant_literal(as_of))
        & (F.col("matches_after").isNull() | (F.col("series_ts") > F.col("matches_after")))
    ).withColumn("series_day", F.to_date("series_ts"))


def playing_squad(raw_squad: DataFrame) -> DataFrame:
    """Active squad rows without management roles (NULL roles are kept)."""
    return raw_squad.where(
        (F.col("status") == "active")
        & ~F.coalesce(F.col("role").isin(settings.LOOKUP_EXCLUDED_ROLES), F.lit(False))
    )


def squad_lookup(raw_squad: DataFrame, team_page: str) -> DataFrame:
    """A team's active squad by exact team page, leaving out management roles."""
    return playing_squad(raw_squad.where(F.col("pagename") == team_page))
