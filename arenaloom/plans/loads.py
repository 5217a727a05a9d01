"""End-to-end loads: landed records -> warehouse tables.

Each load is one lazy plan: select, normalise, fold repeats, merge into the stored
table.  Loads never read the clock (``as_of`` is an argument) and never write; the
warehouse refresh decides where results go.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions.keys import natural_key_id
from arenaloom.functions.text import empty_to_null
from arenaloom.operators import merge as M
from arenaloom.operators.normalize import (
    normalize_players,
    normalize_squad,
    normalize_teams,
    normalize_tournaments,
)
from arenaloom.operators.resolve import SERIES_COLUMNS, normalize_matches
from arenaloom.sources.tables import conform_table, empty_table, table_columns

TEAM_ATTRS = ["region", "location", "is_disbanded"]
PLAYER_ATTRS = ["birth_date", "nationality", "status", "curr_role", "type"]
TOURNAMENT_ATTRS = ["tier", "end_date", "type", "region", "location", "prize_pool", "tournament_weight"]
ROSTER_ATTRS = ["player_nickname", "leave_date", "is_substitute", "role_during_tenure", "status"]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _stored(df: DataFrame | None, like: DataFrame, table: str) -> DataFrame:
    return empty_table(_spark(like), table) if df is None else conform_table(df, table)


# ---------------------------------------------------------------- games


def configured_games(game_config: DataFrame) -> DataFrame:
    """Game rows from the settings: games with a non-empty name, lowest game_order per id."""
    g = game_config.where(empty_to_null("game_name").isNotNull()).select("game_id", "game_name", "game_order")
    return M.keep_first(g, ["game_id"], "game_order").select("game_id", "game_name")


def seed_games(game_config: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the game dimension: add configured games the table lacks; existing rows never change."""
    target = _stored(stored, game_config, "games")
    return M.insert_if_absent(target, configured_games(game_config), ["game_id"])


def ensure_loaded_games(games: DataFrame, game_config: DataFrame) -> DataFrame:
    """Loads create any game with a wiki that the table lacks, named by its id when nameless."""
    g = game_config.where(F.col("wiki").isNotNull()).select(
        "game_id", F.coalesce(empty_to_null("game_name"), F.col("game_id")).alias("game_name"), "game_order"
    )
    g = M.keep_first(g, ["game_id"], "game_order").select("game_id", "game_name")
    return M.insert_if_absent(conform_table(games, "games"), g, ["game_id"])


# ---------------------------------------------------------------- teams, players, tournaments


def fold_teams(rows: DataFrame) -> DataFrame:
    """Normalised team rows folded per (team_name, game_id) to their last non-NULL values."""
    return M.fold_last_non_null(rows, ["team_name", "game_id"], TEAM_ATTRS)


def load_teams(raw_teams: DataFrame, game_config: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Active team records -> ``teams``: cleaned names and locations, repeats folded, patched in."""
    incoming = fold_teams(normalize_teams(raw_teams, game_config))
    return M.patch(_stored(stored, raw_teams, "teams"), incoming, ["team_name", "game_id"], "team_id", TEAM_ATTRS,
                   defaults={"is_disbanded": False})


def fold_players(rows: DataFrame) -> DataFrame:
    return M.fold_last_non_null(rows, ["player_nickname", "game_id"], PLAYER_ATTRS)


def load_players(raw_players: DataFrame, game_config: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Active player records -> ``players``: parsed birth dates and roles, repeats folded, patched in."""
    incoming = fold_players(normalize_players(raw_players, game_config))
    return M.patch(_stored(stored, raw_players, "players"), incoming, ["player_nickname", "game_id"], "player_id",
                   PLAYER_ATTRS)


def fold_tournaments(rows: DataFrame) -> DataFrame:
    return M.fold_last_non_null(rows, ["tournament_name", "game_id", "start_date"], TOURNAMENT_ATTRS)


def load_tournaments(
    raw_tournaments: DataFrame,
    game_config: DataFrame,
    stored: DataFrame | None = None,
    as_of: _dt.date = settings.AS_OF_DAY,
) -> DataFrame:
    """Eligible tournaments -> weighted ``tournaments``, repeats folded, patched in.

    Stored rows missing from this run keep their old weight.
    """
    incoming = fold_tournaments(normalize_tournaments(raw_tournaments, game_config, as_of))
    return M.patch(
        _stored(stored, raw_tournaments, "tournaments"),
        incoming,
        ["tournament_name", "game_id", "start_date"],
        "tournament_id",
        TOURNAMENT_ATTRS,
    )


# ---------------------------------------------------------------- rosters


def squad_team_upserts(squad: DataFrame) -> DataFrame:
    """Teams named by normalised squad rows, as upserts with is_disbanded false."""
    return (
        squad.where(F.col("team_name").isNotNull())
        .select("team_name", "game_id")
        .distinct()
        .withColumns({"region": F.lit(None).cast("string"), "location": F.lit(None).cast("string"),
                      "is_disbanded": F.lit(False)})
    )


def squad_player_upserts(squad: DataFrame) -> DataFrame:
    """Players named by squad rows with a team (staff included), folded per handle and game.

    status 'active'; curr_role and type from the latest row; nationality last non-NULL.
    """
    rows = squad.where(F.col("team_name").isNotNull() & F.col("nickname").isNotNull()).select(
        "src_seq",
        F.col("nickname").alias("player_nickname"),
        "game_id",
        F.lit(None).cast("date").alias("birth_date"),
        "nationality",
        F.lit("active").alias("status"),
        F.col("role_out").alias("curr_role"),
        F.col("player_type").alias("type"),
    )
    return fold_players(rows)


def roster_rows(squad: DataFrame, latest: bool = False) -> DataFrame:
    """``team_rosters`` rows, and their game_id, of squad rows at stage 'roster'.

    The first row (lowest src_seq) wins per (team_id, player_id, join_date), or the last one with ``latest``.
    Ids are made from the names, as in the team and player loads.
    """
    r = squad.where(F.col("stage") == "roster").select(
        "src_seq",
        "game_id",
        natural_key_id("team_name", "game_id").alias("team_id"),
        natural_key_id("nickname", "game_id").alias("player_id"),
        F.col("nickname").alias("player_nickname"),
        "join_date",
        "leave_date",
        "is_substitute",
        F.col("role_out").alias("role_during_tenure"),
        "status",
    )
    one = (M.keep_last if latest else M.keep_first)(r, ["team_id", "player_id", "join_date"])
    one = one.withColumn("roster_id", natural_key_id("team_id", "player_id", "join_date"))
    return one.select("game_id", *table_columns("team_rosters", {c: F.col(c) for c in one.columns}))


def refreshed_games(game_config: DataFrame) -> DataFrame:
    """Games whose squad extract is taken as complete: every configured game with a wiki."""
    return game_config.where(F.col("wiki").isNotNull()).select("game_id").distinct()


def complete_squads(extracts: DataFrame, game_config: DataFrame) -> DataFrame:
    """Games whose rosters may be replaced: the squad extract of their wiki that ended last isn't incomplete.

    ``extracts`` has one row per paged fetch, with ``endpoint``, ``wiki``, ``complete`` and ``at``, the order in
    which they ended.
    """
    latest = extracts.where("endpoint = 'squadplayer'").groupBy("wiki").agg(F.max_by("complete", "at").alias("complete"))
    failed = latest.where("not complete").select("wiki")
    return refreshed_games(game_config.join(failed, "wiki", "left_anti"))


def load_rosters(
    raw_squad: DataFrame,
    game_config: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    stored_rosters: DataFrame | None = None,
    complete_games: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current squad records -> (teams, players, team_rosters).

    Every named team is upserted with is_disbanded false; every member with a handle,
    staff included, is upserted as an active player; non-staff members with a valid join
    date become roster rows.  Roster rows of ``complete_games`` (default: every game with
    a wiki) are replaced by the new set; other games keep theirs, overwritten by new rows of the same key.
    """
    squad = normalize_squad(raw_squad, game_config)
    new_teams = M.patch(conform_table(teams, "teams"), squad_team_upserts(squad), ["team_name", "game_id"],
                        "team_id", TEAM_ATTRS, defaults={"is_disbanded": False})
    new_players = M.patch(conform_table(players, "players"), squad_player_upserts(squad),
                          ["player_nickname", "game_id"], "player_id", PLAYER_ATTRS)
    rows = roster_rows(squad).drop("game_id")
    if stored_rosters is None:
        return new_teams, new_players, rows
    target = _stored(stored_rosters, raw_squad, "team_rosters")
    scope = complete_games if complete_games is not None else refreshed_games(game_config)
    # Roster rows belong to a game through their team.
    target_games = target.join(new_teams.select("team_id", "game_id"), "team_id", "left")
    kept = target_games.join(scope.select("game_id"), "game_id", "left_anti").select(*target.columns)
    kept = kept.join(rows.select("roster_id"), "roster_id", "left_anti").select(*target.columns)
    return new_teams, new_players, kept.unionByName(rows)


# ---------------------------------------------------------------- match series


def accepted_series(normalized: DataFrame) -> DataFrame:
    """One accepted row per match id: lowest src_seq within a game, higher game_order across games."""
    ok = normalized.where(F.col("reject_reason").isNull()).withColumn("_neg_order", -F.col("game_order"))
    first = M.keep_first(ok, ["match2id"], ["_neg_order", "src_seq"])
    return first.withColumnRenamed("match2id", "series_lp_matchid").select(*SERIES_COLUMNS)


def load_match_series(
    raw_matches: DataFrame,
    game_config: DataFrame,
    teams: DataFrame,
    tournaments: DataFrame,
    stored: DataFrame | None = None,
    as_of: _dt.datetime = settings.AS_OF_INSTANT,
) -> tuple[DataFrame, DataFrame]:
    """Finished match records -> (match_series, rejected rows with their reject_reason).

    A stored series whose id reappears is overwritten in all columns, NULLs included.
    """
    nm = normalize_matches(raw_matches, game_config, teams, tournaments, as_of)
    return series_from_normalized(nm, stored), rejected_matches(nm)


def rejected_matches(normalized: DataFrame) -> DataFrame:
    """The quarantine: rows that failed a check, with their reject_reason."""
    return normalized.where(F.col("reject_reason").isNotNull()).select("src_seq", "match2id", "game_id", "reject_reason")


def series_from_normalized(normalized: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """match_series from normalised match rows, merged over ``stored`` by match id."""
    incoming = conform_table(accepted_series(normalized), "match_series")
    target = _stored(stored, normalized, "match_series")
    return M.overwrite(target, incoming, ["series_lp_matchid"])


# ---------------------------------------------------------------- maps, player lines, placements


MAP_RECORD_COLUMNS = [
    "map_id", "match2id", "wiki", "map_name", "map_order", "team1_score", "team2_score", "winner",
    "team1_side_first_half", "team2_side_first_half", "finished_at", "player_lines",
]


def latest_map_copies(maps: DataFrame) -> DataFrame:
    """One copy per map id: the latest ``finished_at``; copies landing at the same instant
    are ordered by a hash of their content, so the choice is the same on every run and in
    every job that picks from the same copies (maps and their per-player lines agree)."""
    order = F.struct("finished_at", F.xxhash64(*MAP_RECORD_COLUMNS))
    return M.keep_last(maps.withColumn("_copy_order", order), ["map_id"], "_copy_order").drop("_copy_order")


def load_played_maps(raw_maps: DataFrame, series: DataFrame) -> DataFrame:
    """Map records of stored series -> ``played_maps``.

    Maps need a name; for a repeated map id the row with the latest ``finished_at`` wins
    (``latest_map_copies``).
    The map winner '1' / '2' becomes the series' team1 / team2 id.
    """
    s = series.select(F.col("series_lp_matchid").alias("match2id"), "team1_id", "team2_id")
    m = latest_map_copies(raw_maps.where(F.col("map_name").isNotNull()).join(s, "match2id", "inner")).drop(
        "player_lines"
    )
    return conform_table(
        m.select(
            F.col("map_id").alias("map_lp_gameid"),
            F.col("match2id").alias("series_lp_matchid"),
            "map_name",
            F.col("map_order").alias("map_order_in_series"),
            "team1_score",
            "team2_score",
            F.when(F.col("winner") == "1", F.col("team1_id")).when(F.col("winner") == "2", F.col("team2_id"))
            .alias("map_winner_team_id"),
            "team1_side_first_half",
            "team2_side_first_half",
        ),
        "played_maps",
    )


def load_player_map_stats(raw_maps: DataFrame, played_maps: DataFrame, series: DataFrame, players: DataFrame) -> DataFrame:
    """Per-player lines of played maps -> ``player_map_stats``.

    Lines come from the winning copy of each map (same rule as ``load_played_maps``).
    A line's team is the series' team1 ('t1') or team2 ('t2'); its player is the stored
    player with that handle in the series' game.  Lines without a known player or team
    are left out (both are foreign keys).
    """
    pm = played_maps.select(F.col("map_lp_gameid").alias("map_id"), F.col("series_lp_matchid").alias("match2id"))
    winners = latest_map_copies(
        raw_maps.where(F.col("map_name").isNotNull()).join(pm, ["map_id", "match2id"], "left_semi")
    )
    lines = winners.select("map_id", "match2id", F.posexplode("player_lines").alias("line_no", "l")).select(
        "map_id", "match2id", "line_no", "l.*"
    )
    s = series.select(F.col("series_lp_matchid").alias("match2id"), "game_id", "team1_id", "team2_id")
    p = players.select(F.col("player_nickname").alias("player"), "game_id", "player_id")
    lines = lines.where(F.col("player").isNotNull()).join(s, "match2id").join(p, ["player", "game_id"])
    team_id = F.when(F.col("team") == "t1", F.col("team1_id")).when(F.col("team") == "t2", F.col("team2_id"))
    out = lines.withColumn("team_id", team_id).where(F.col("team_id").isNotNull())
    return conform_table(
        out.select(
            natural_key_id("map_id", "line_no").alias("player_map_stat_id"),
            F.col("map_id").alias("map_lp_gameid"),
            "player_id",
            "team_id",
            "kills",
            "deaths",
            "assists",
            "adr_acs",
            F.col("headshot_pct").alias("headshot_percentage"),
            F.col("agent").alias("agent_played"),
            F.col("rating").alias("rating_1"),
        ),
        "player_map_stats",
    )


def load_tournament_placements(
    raw_placements: DataFrame, game_config: DataFrame, tournaments: DataFrame, teams: DataFrame
) -> DataFrame:
    """Placement records -> ``tournament_placements`` with parsed place ranges.

    The tournament is found by cleaned name, game and start date; the team by exact name
    in the game.  'n' gives n..n, 'a-b' gives a..b, anything else drops.  Prize money is
    a plain decimal ('$' or ',' make it NULL).  The first row per (tournament, team) wins.
    """
    from arenaloom.functions.dates import parse_day
    from arenaloom.functions.text import clean_name, first_non_empty
    from arenaloom.operators.filters import attach_game

    p = attach_game(raw_placements, game_config).select(
        "src_seq",
        "game_id",
        clean_name(first_non_empty("tournament")).alias("tournament_name"),
        parse_day("startdate").alias("start_date"),
        F.col("opponentname").alias("team_name"),
        "placement",
        "prizemoney",
        "currency",
    )
    t = tournaments.select("tournament_name", "game_id", "start_date", "tournament_id")
    tm = teams.select("team_name", "game_id", "team_id")
    p = p.join(t, ["tournament_name", "game_id", "start_date"]).join(tm, ["team_name", "game_id"])
    single = F.regexp_extract("placement", r"^([0-9]+)\z", 1)
    lo = F.regexp_extract("placement", r"^([0-9]+)-([0-9]+)\z", 1)
    hi = F.regexp_extract("placement", r"^([0-9]+)-([0-9]+)\z", 2)
    p = p.withColumns(
        {
            "numeric_placement_lower": F.when(single != "", single).when(lo != "", lo).try_cast("int"),
            "numeric_placement_upper": F.when(single != "", single).when(hi != "", hi).try_cast("int"),
        }
    ).where(F.col("numeric_placement_lower").isNotNull() & F.col("numeric_placement_upper").isNotNull())
    p = p.select(
        "src_seq",
        "tournament_id",
        "team_id",
        F.col("placement").alias("placement_string"),
        "numeric_placement_lower",
        "numeric_placement_upper",
        F.when(~F.col("prizemoney").rlike(r"[$,]"), F.col("prizemoney").try_cast("decimal(20,4)")).alias("earnings"),
        empty_to_null("currency").alias("earnings_currency"),
    )
    first = M.keep_first(p, ["tournament_id", "team_id"])
    return conform_table(first.withColumn("placement_id", natural_key_id("tournament_id", "team_id")),
                         "tournament_placements")
