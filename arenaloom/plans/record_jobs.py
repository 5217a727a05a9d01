"""Jobs over the landed tables of one root: selection, cleaning and normalisation views.

Every job takes ``(spark, root)`` — ``root`` is a folder holding the landed tables — and
returns a lazy DataFrame.  These jobs read only the landed tables; jobs that need the
loaded warehouse live in ``warehouse_jobs``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions import entities as E
from arenaloom.functions import opponents as O
from arenaloom.functions.dates import parse_day, parse_instant
from arenaloom.functions.keys import natural_key_id
from arenaloom.operators import filters as FL
from arenaloom.operators import merge as M
from arenaloom.operators import normalize as N
from arenaloom.operators import resolve as R
from arenaloom.plans import analytics as AN
from arenaloom.plans import loads as L
from arenaloom.sources import pages as PG
from arenaloom.sources.raw import Landing


def _raw(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# ---------------------------------------------------------------- selections


def attach_game(spark: SparkSession, root: str) -> DataFrame:
    """Raw match records tagged with their configured game and its cutoffs."""
    r = _raw(spark, root)
    return FL.attach_game(r.raw_matches, r.game_config).select(
        "src_seq", "game_id", "game_order", "tournaments_after", "matches_after"
    )


def active_teams(spark: SparkSession, root: str) -> DataFrame:
    return FL.active_teams(_raw(spark, root).raw_teams).select("src_seq", "wiki", "pagename", "name", "region", "status")


def active_players(spark: SparkSession, root: str) -> DataFrame:
    return FL.active_players(_raw(spark, root).raw_players).select(
        "src_seq", "wiki", "id", "nationality", "birthdate", "status", "type"
    )


def eligible_tournaments(spark: SparkSession, root: str, as_of: _dt.date = settings.AS_OF_DAY) -> DataFrame:
    r = _raw(spark, root)
    return FL.eligible_tournaments(r.raw_tournaments, r.game_config, as_of).select(
        "src_seq", "game_id", "start_date", "end_date"
    )


def current_squad_entries(spark: SparkSession, root: str) -> DataFrame:
    return FL.current_squad_entries(_raw(spark, root).raw_squad).select("src_seq", "wiki", "pagename", "id", "joindate")


def finished_matches(spark: SparkSession, root: str, as_of: _dt.datetime = settings.AS_OF_INSTANT) -> DataFrame:
    r = _raw(spark, root)
    return FL.finished_matches(r.raw_matches, r.game_config, as_of).select("src_seq", "game_id", "match2id", "series_ts")


def busiest_team_page(raw_squad: DataFrame) -> DataFrame:
    """The team page with the most active squad rows (ties: smallest page), as a one-row frame."""
    counts = raw_squad.where(F.col("status") == "active").groupBy("pagename").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("pagename", F.struct(-F.col("n"), F.col("pagename"))).alias("pagename"))


def entity_lookup(spark: SparkSession, root: str, team_page: str | None = None) -> DataFrame:
    """A team's active squad without management roles; by default the busiest team page."""
    squad = _raw(spark, root).raw_squad
    if team_page is None:
        page_rows = squad.join(busiest_team_page(squad), "pagename", "left_semi")
    else:
        page_rows = squad.where(F.col("pagename") == team_page)
    rows = FL.playing_squad(page_rows)
    return rows.select("src_seq", "id", "role", "type", "joindate")


# ---------------------------------------------------------------- cleaning views


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_squad.select("src_seq", N.squad_team_name("newteam", "pagename").alias("team_name"))


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_tournaments.select(
        "src_seq", parse_day("startdate").alias("start_date"), parse_day("enddate").alias("end_date")
    )


def clean_timestamps(spark: SparkSession, root: str) -> DataFrame:
    ts = parse_instant("date")
    return _raw(spark, root).raw_matches.select("src_seq", ts.alias("series_ts"), F.to_date(ts).alias("series_day"))


def team_locations(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_teams.select("src_seq", E.team_location("locations", "region").alias("location"))


def tournament_locations(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_tournaments.select(
        "src_seq",
        E.tournament_region("locations").alias("region"),
        E.tournament_location("locations").alias("location"),
    )


def member_roles(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_squad.select("src_seq", E.squad_role("role", "extradata").alias("role_out"))


def classify_squad_members(spark: SparkSession, root: str) -> DataFrame:
    role_out = E.squad_role("role", "extradata")
    return _raw(spark, root).raw_squad.select(
        "src_seq", E.is_staff(role_out, "type").alias("is_staff"), E.is_substitute("type").alias("is_substitute")
    )


def player_page_names(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_squad.select("src_seq", E.link_page_name("link").alias("page_name"))


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).raw_matches.select(
        "src_seq", E.winner_side("winner").alias("winner_side"), E.is_forfeit("walkover").alias("is_forfeit")
    )


def tournament_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    return R.label_candidates(_raw(spark, root).raw_matches).select(
        "label", F.col("rank").cast("int").alias("rank"), "candidate"
    )


def match_opponents(spark: SparkSession, root: str) -> DataFrame:
    m = R.opponent_columns(_raw(spark, root).raw_matches)
    ok = F.col("opp_is_list") & (F.col("opp_count") >= 2) & F.col("opp1_is_object") & F.col("opp2_is_object")
    return m.select("src_seq", ok.alias("opponents_ok"), "name_1", "name_2", "score_1", "score_2")


def opponent_labels(spark: SparkSession, root: str) -> DataFrame:
    m = _raw(spark, root).raw_matches.withColumn("_v", O.parse_json("match2opponents"))
    e1, e2 = O.label_entries(F.col("_v"))
    return m.select("src_seq", O.display_label(e1).alias("label_1"), O.display_label(e2).alias("label_2"))


def coerce_match_numbers(spark: SparkSession, root: str) -> DataFrame:
    m = R.opponent_columns(_raw(spark, root).raw_matches)
    return m.select(
        "src_seq",
        F.col("team1_series_score").alias("team1_score"),
        F.col("team2_series_score").alias("team2_score"),
        "best_of",
        F.col("best_of").isNotNull().alias("bestof_ok"),
    )


# ---------------------------------------------------------------- normalisation


def normalize_teams(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.normalize_teams(r.raw_teams, r.game_config)


def normalize_players(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.normalize_players(r.raw_players, r.game_config)


def normalize_tournaments(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.normalize_tournaments(r.raw_tournaments, r.game_config)


def normalize_squad(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.normalize_squad(r.raw_squad, r.game_config).select(
        "src_seq", "game_id", "team_name", "nickname", "role_out", "is_staff", "is_substitute",
        "join_date", "leave_date", "status", "stage",
    )


def prize_bounds(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.prize_bounds(FL.eligible_tournaments(r.raw_tournaments, r.game_config))


def tournament_weights(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return N.tournament_weights(FL.eligible_tournaments(r.raw_tournaments, r.game_config)).select(
        "src_seq", "game_id", "tournament_weight"
    )


def fold_last_non_null(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return L.fold_teams(N.normalize_teams(r.raw_teams, r.game_config)).select(
        "team_name", "game_id", "region", "location", "is_disbanded"
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    keys = ["tournament_name", "game_id", "start_date"]
    distinct = N.normalize_tournaments(r.raw_tournaments, r.game_config).select(*keys).distinct()
    return M.assign_ids(distinct, keys, "tournament_id")


def seed_games(spark: SparkSession, root: str) -> DataFrame:
    return L.seed_games(_raw(spark, root).game_config)


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Configured games added to a games table that already holds (cs2, 'CS old name') and (lol, 'League')."""
    target = spark.createDataFrame([("cs2", "CS old name"), ("lol", "League")], "game_id string, game_name string")
    return M.insert_if_absent(target, L.configured_games(_raw(spark, root).game_config), ["game_id"])


def infer_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The team and player upserts implied by current squad records."""
    r = _raw(spark, root)
    squad = N.normalize_squad(r.raw_squad, r.game_config)
    teams = L.squad_team_upserts(squad).select(
        F.lit("team").alias("kind"), F.col("team_name").alias("name"), "game_id", "is_disbanded",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("curr_role"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("nationality"),
    )
    players = L.squad_player_upserts(squad).select(
        F.lit("player").alias("kind"), F.col("player_nickname").alias("name"), "game_id",
        F.lit(None).cast("boolean").alias("is_disbanded"), "status", "curr_role", "type", "nationality",
    )
    return teams.unionByName(players)


def resolve_roster_keys(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    s = N.normalize_squad(r.raw_squad, r.game_config).where(F.col("stage") == "roster")
    return s.select(
        "src_seq",
        natural_key_id("team_name", "game_id").alias("team_id"),
        natural_key_id("nickname", "game_id").alias("player_id"),
        "join_date",
    )


# ---------------------------------------------------------------- ordering and top-k


def ordered_extract(spark: SparkSession, root: str, offset: int = 1000, limit: int = 1000) -> DataFrame:
    """One page of tournaments in fetch order (end date text descending, NULL last).

    ``orderBy().offset().limit()`` plans as a bounded top-k; positions are numbered over
    the page only.
    """
    order = [F.desc_nulls_last("enddate"), F.asc("src_seq")]
    page = _raw(spark, root).raw_tournaments.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"), "src_seq", "pagename", "enddate"
    )


def limit_per_game(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The first ``n`` matches of each game in source order.

    ``row_number() <= n`` per game is planned with a partial per-partition top-n before
    the shuffle, so a game with most of the rows still moves only ``n`` rows per partition.
    """
    r = _raw(spark, root)
    m = FL.attach_game(r.raw_matches.select("src_seq", "wiki", "match2id"), r.game_config)
    w = Window.partitionBy("game_id").orderBy("src_seq")
    return m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select("game_id", "src_seq", "match2id")


def latest_top_tier_tournaments(spark: SparkSession, root: str, today: _dt.date = settings.AS_OF_DAY,
                                k: int = 3) -> DataFrame:
    t = _raw(spark, root).raw_tournaments.withColumn("end_date", parse_day("enddate"))
    order = [F.desc("end_date"), F.asc("pagename"), F.asc("src_seq")]
    top = t.where((F.col("tier") == "1") & (F.col("end_date") < F.lit(today))).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pagename", "name", "end_date")


def latest_finished_matches(spark: SparkSession, root: str, now: _dt.datetime = settings.AS_OF_INSTANT,
                            k: int = 3) -> DataFrame:
    m = _raw(spark, root).raw_matches.withColumn("series_ts", parse_instant("date"))
    order = [F.desc("series_ts"), F.asc("match2id"), F.asc("src_seq")]
    top = m.where((F.col("finished") == 1) & (F.col("series_ts") < FL.instant_literal(now))).orderBy(*order).limit(k)
    top = top.withColumn("_v", O.parse_json("match2opponents"))
    e1, e2 = O.label_entries(F.col("_v"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "match2id", "series_ts",
        O.display_label(e1).alias("label_1"), O.display_label(e2).alias("label_2"),
    )


# ---------------------------------------------------------------- landed pages and maps


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    return PG.scan_pages(_raw(spark, root).landed_pages).drop("record_json")


def assemble_extract(spark: SparkSession, root: str) -> DataFrame:
    summary, _records = PG.assemble_extract(_raw(spark, root).landed_pages)
    return summary


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return AN.late_arrivals(FL.attach_game(r.raw_matches, r.game_config))


def map_pool_stats(spark: SparkSession, root: str) -> DataFrame:
    return AN.map_pool_stats(_raw(spark, root).raw_maps)


def player_map_totals(spark: SparkSession, root: str) -> DataFrame:
    return AN.player_map_totals(_raw(spark, root).raw_maps)
