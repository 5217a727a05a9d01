"""Mapping selected raw records to warehouse rows, before repeats are folded."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions import entities as E
from arenaloom.functions.dates import parse_day
from arenaloom.functions.text import WHITESPACE_CLASS, clean_name, empty_to_null, first_non_empty, strip
from arenaloom.operators.filters import (
    active_players,
    active_teams,
    attach_game,
    current_squad_entries,
    eligible_tournaments,
)


def normalize_teams(raw_teams: DataFrame, games: DataFrame) -> DataFrame:
    """Active team records of known games as team rows (name, game, region, location)."""
    t = attach_game(active_teams(raw_teams), games)
    return (
        t.select(
            "src_seq",
            first_non_empty("name", "pagename").alias("team_name"),
            "game_id",
            "region",
            E.team_location("locations", "region").alias("location"),
            F.coalesce(F.col("status") == "disbanded", F.lit(False)).alias("is_disbanded"),
        )
        .where(F.col("team_name").isNotNull())
    )


def normalize_players(raw_players: DataFrame, games: DataFrame) -> DataFrame:
    """Active player records of known games with a handle, as player rows."""
    p = attach_game(active_players(raw_players), games)
    return p.select(
        "src_seq",
        empty_to_null("id").alias("player_nickname"),
        "game_id",
        parse_day("birthdate").alias("birth_date"),
        "nationality",
        "status",
        E.player_role("extradata").alias("curr_role"),
        "type",
    ).where(F.col("player_nickname").isNotNull())


# A finite decimal number with optional sign, fraction and exponent, surrounded by whitespace.
PRIZE_PATTERN = (
    rf"^{WHITESPACE_CLASS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"
)


def prize_value(prizepool: Column | str) -> Column:
    """Parsed prize pool as a double; NULL for 'TBA', '', NaN, infinity and other text."""
    c = F.col(prizepool) if isinstance(prizepool, str) else prizepool
    v = F.when(c.rlike(PRIZE_PATTERN), strip(c).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def prize_bounds(eligible: DataFrame) -> DataFrame:
    """Per game, min and max of the parseable prize pools of eligible rows (both 0 when none).

    A grouped aggregate with map-side partial aggregation: one small row per game.
    """
    return eligible.groupBy("game_id").agg(
        F.coalesce(F.min(prize_value("prizepool")), F.lit(0.0)).alias("min_prize"),
        F.coalesce(F.max(prize_value("prizepool")), F.lit(0.0)).alias("max_prize"),
    )


def tier_score(tier: Column | str) -> Column:
    c = F.col(tier) if isinstance(tier, str) else tier
    lookup = F.create_map(*[x for k, v in settings.TIER_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, strip(c)), F.lit(settings.DEFAULT_TIER_SCORE))


def weight_expr(tier: Column, prize: Column, min_prize: Column, max_prize: Column) -> Column:
    """70% tier score plus 30% min-max scaled prize, rounded half-even on the exact double.

    ``format_number`` rounds the double's exact binary value half-even, which is what a
    round-to-2-places of the double gives (7.015 -> 7.01, 70.025 -> 70.03).
    """
    p = (
        F.when(prize.isNull(), F.lit(0.0))
        .when(max_prize > min_prize, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (prize - min_prize) / (max_prize - min_prize))))
        .when((max_prize == min_prize) & (prize > 0), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    w = tier_score(tier).cast("double") * F.lit(settings.TIER_FACTOR) + (p * F.lit(100.0)) * F.lit(settings.PRIZE_FACTOR)
    return F.regexp_replace(F.format_number(w, 2), ",", "").cast("decimal(5,2)")


def tournament_weights(eligible: DataFrame) -> DataFrame:
    """Eligible rows with ``tournament_weight`` from their game's prize bounds.

    The bounds are one row per game and join back by game id; Spark broadcasts them
    when their measured size is under the broadcast threshold.
    """
    b = prize_bounds(eligible)
    return eligible.join(b, "game_id", "left").withColumn(
        "tournament_weight",
        weight_expr(F.col("tier"), prize_value("prizepool"), F.col("min_prize"), F.col("max_prize")),
    )


def normalize_tournaments(
    raw_tournaments: DataFrame, games: DataFrame, as_of: _dt.date = settings.AS_OF_DAY
) -> DataFrame:
    """Eligible tournaments as tournament rows with their weight, before folding.

    Bounds cover every eligible row, nameless rows and repeats included.
    """
    return tournament_rows(tournament_weights(eligible_tournaments(raw_tournaments, games, as_of)), "tournament_weight")


def tournament_rows(eligible: DataFrame, *carried: str) -> DataFrame:
    """Eligible tournaments with a name as tournament rows, and the columns ``carried``."""
    return eligible.select(
        "src_seq",
        first_non_empty("name", "pagename").alias("tournament_name"),
        "game_id",
        "tier",
        "start_date",
        "end_date",
        "type",
        E.tournament_region("locations").alias("region"),
        E.tournament_location("locations").alias("location"),
        F.when(
            prize_value("prizepool").isNotNull(),
            F.coalesce(
                strip("prizepool").try_cast("decimal(20,4)"),
                prize_value("prizepool").try_cast("decimal(20,4)"),
            ),
        ).alias("prize_pool"),
        *carried,
    ).where(F.col("tournament_name").isNotNull())


def squad_team_name(newteam: Column | str, pagename: Column | str) -> Column:
    """Team name of a squad record: first non-empty of newteam, pagename, cleaned.

    A whitespace-only newteam is chosen and cleans to ''.
    """
    return clean_name(first_non_empty(newteam, pagename))


def squad_members(raw_squad: DataFrame, games: DataFrame) -> DataFrame:
    """Squad records of known games, past members included, with team, player, role and flags."""
    s = attach_game(raw_squad, games)
    role_out = E.squad_role("role", "extradata")
    return s.select(
        "src_seq",
        "game_id",
        F.nullif(squad_team_name("newteam", "pagename"), F.lit("")).alias("team_name"),
        empty_to_null("id").alias("nickname"),
        role_out.alias("role_out"),
        E.is_staff(role_out, "type").alias("is_staff"),
        E.is_substitute("type").alias("is_substitute"),
        parse_day("joindate").alias("join_date"),
        parse_day("leavedate").alias("leave_date"),
        F.lower("status").alias("status"),
        # The player's stored type: lower-cased squad type, or 'Player' when empty.
        F.coalesce(F.nullif(F.lower("type"), F.lit("")), F.lit("Player")).alias("player_type"),
        "nationality",
    )


def normalize_squad(raw_squad: DataFrame, games: DataFrame) -> DataFrame:
    """Current squad records of known games with team, player, role, flags and stage.

    stage: 'none' without a team, 'team' with a team but no handle, 'player' when the
    member is staff or has no valid join date, 'roster' otherwise.
    """
    s = squad_members(current_squad_entries(raw_squad), games)
    stage = (
        F.when(F.col("team_name").isNull(), "none")
        .when(F.col("nickname").isNull(), "team")
        .when(F.col("is_staff") | F.col("join_date").isNull(), "player")
        .otherwise("roster")
    )
    return s.withColumn("stage", stage)
