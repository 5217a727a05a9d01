"""Jobs over the loaded warehouse of one landing root.

Each job takes ``(spark, root)``.  The warehouse is refreshed once per root (and per
library version) into the shared checkpoint folder and read back from its written
tables, so reports start from short plans over Parquet instead of re-running the load.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.functions.keys import natural_key_id
from arenaloom.operators import filters as FL
from arenaloom.operators import integrity as I
from arenaloom.operators import merge as M
from arenaloom.operators import normalize as N
from arenaloom.operators import resolve as R
from arenaloom.plans import analytics as AN
from arenaloom.plans import loads as L
from arenaloom.plans import reports as RP
from arenaloom.plans import winner_model as WM
from arenaloom.plans.warehouse import Warehouse, open_warehouse, shared_dir, table_counts
from arenaloom.sources.raw import Landing
from arenaloom.sources.tables import conform_table as shape_to_table

# Landing instants that split a landing into an earlier load and a later one.
LATER_LOAD_FROM = _dt.datetime(2025, 5, 17)
LATER_SERIES_FROM = _dt.datetime(2024, 1, 1)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return open_warehouse(spark, root)


def _before(df: DataFrame, ts: _dt.datetime) -> DataFrame:
    return df.where(F.col("fetched_at") < FL.instant_literal(ts))


def _from(df: DataFrame, ts: _dt.datetime) -> DataFrame:
    return df.where(F.col("fetched_at") >= FL.instant_literal(ts))


# ---------------------------------------------------------------- loads


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole load and report the rows written per table."""
    return table_counts(_wh(spark, root))


def load_teams(spark: SparkSession, root: str) -> DataFrame:
    return shape_to_table(_wh(spark, root).table("teams_loaded"), "teams")


def load_players(spark: SparkSession, root: str) -> DataFrame:
    return shape_to_table(_wh(spark, root).table("players_loaded"), "players")


def load_tournaments(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).tournaments


def load_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).team_rosters


def load_match_series(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).match_series


def load_played_maps(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).played_maps


def load_player_map_stats(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).player_map_stats


def load_tournament_placements(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).tournament_placements.drop("placement_id")


# ---------------------------------------------------------------- match validation and resolution


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches, parsed once by the refresh (time, label, opponents)."""
    return _wh(spark, root).prepared_matches


def normalized_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every finished match with its resolution or reject reason, as written by the refresh."""
    return _wh(spark, root).normalized_matches


def normalize_matches(spark: SparkSession, root: str) -> DataFrame:
    return normalized_matches(spark, root).drop("game_order", "fetched_at")


def resolve_tournament(spark: SparkSession, root: str) -> DataFrame:
    m = R.resolve_tournament(_finished(spark, root), _wh(spark, root).tournaments)
    return m.select("src_seq", "tournament_id", "matched_by", F.col("candidate_rank").cast("int"))


def tournament_interval_join(spark: SparkSession, root: str) -> DataFrame:
    return R.tournament_interval_join(_finished(spark, root), _wh(spark, root).tournaments)


def tournament_nearest_join(spark: SparkSession, root: str) -> DataFrame:
    return R.tournament_nearest_join(_finished(spark, root), _wh(spark, root).tournaments)


def resolve_opponents(spark: SparkSession, root: str) -> DataFrame:
    m = R.resolve_opponents(_finished(spark, root), _wh(spark, root).teams)
    return m.select("src_seq", "team1_id", "team2_id")


def _per_game_winners(nm: DataFrame) -> DataFrame:
    ok = nm.where(F.col("reject_reason").isNull()).select("game_id", "match2id", "src_seq")
    return M.keep_first(ok, ["game_id", "match2id"])


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return _per_game_winners(normalized_matches(spark, root))


def match_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches per game and outcome; of a match's accepted rows all but one are duplicates."""
    per_match = normalized_matches(spark, root).groupBy("game_id", "match2id", "reject_reason").count()
    accepted = F.col("reject_reason").isNull()
    outcomes = F.array(
        F.struct(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"), F.when(accepted, 1).otherwise(F.col("count")).alias("n")),
        F.struct(F.lit("duplicate").alias("outcome"), F.when(accepted, F.col("count") - 1).otherwise(0).alias("n")),
    )
    return per_match.select("game_id", F.inline(outcomes)).where("n > 0").groupBy("game_id", "outcome").agg(F.sum("n").alias("rows"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and game, and in total: rows fetched, filtered, rejected, folded, written.

    fetched = filtered + rejected + folded + written for every row.
    """
    r = Landing(spark, root)
    gc = r.game_config

    def counts(
        endpoint: str, fetched: DataFrame, kept: DataFrame, accepted: DataFrame, keys: list[str], stored: DataFrame | None = None
    ) -> DataFrame:
        """``stored``: the written rows, where a key of one game can give way to another game's."""
        f = fetched.groupBy("game_id").agg(F.count(F.lit(1)).alias("fetched"))
        k = kept.groupBy("game_id").agg(F.count(F.lit(1)).alias("kept"))
        a = accepted.groupBy("game_id").agg(F.count(F.lit(1)).alias("accepted"))
        w = (stored or accepted.select("game_id", *keys).distinct()).groupBy("game_id").agg(F.count(F.lit(1)).alias("written"))
        z = F.lit(0)
        return (
            f.join(k, "game_id", "left").join(a, "game_id", "left").join(w, "game_id", "left")
            .select(
                F.lit(endpoint).alias("endpoint"),
                "game_id",
                F.col("fetched").cast("bigint"),
                (F.col("fetched") - F.coalesce("kept", z)).cast("bigint").alias("filtered"),
                (F.coalesce("kept", z) - F.coalesce("accepted", z)).cast("bigint").alias("rejected"),
                (F.coalesce("accepted", z) - F.coalesce("written", z)).cast("bigint").alias("folded"),
                F.coalesce("written", z).cast("bigint").alias("written"),
            )
        )

    def known(df: DataFrame) -> DataFrame:
        return FL.attach_game(df, gc)

    teams = counts("team", known(r.raw_teams), known(FL.active_teams(r.raw_teams)),
                   N.normalize_teams(r.raw_teams, gc), ["team_name"])
    players = counts("player", known(r.raw_players), known(FL.active_players(r.raw_players)),
                     N.normalize_players(r.raw_players, gc), ["player_nickname"])
    tours = counts("tournament", known(r.raw_tournaments), FL.eligible_tournaments(r.raw_tournaments, gc),
                   N.normalize_tournaments(r.raw_tournaments, gc), ["tournament_name", "start_date"])
    squad = N.normalize_squad(r.raw_squad, gc)
    roster = squad.where(F.col("stage") == "roster").select(
        "game_id", natural_key_id("team_name", "game_id").alias("team_id"),
        natural_key_id("nickname", "game_id").alias("player_id"), "join_date",
    )
    squads = counts("squadplayer", known(r.raw_squad), squad, roster, ["team_id", "player_id", "join_date"])
    nm = normalized_matches(spark, root)
    matches = counts("match", known(r.raw_matches), nm, nm.where(F.col("reject_reason").isNull()), ["match2id"],
                     stored=_wh(spark, root).match_series.select("game_id"))
    per_game = teams.unionByName(players).unionByName(tours).unionByName(squads).unionByName(matches)
    metrics = ["fetched", "filtered", "rejected", "folded", "written"]
    # One rollup over the per-game rows (a handful per endpoint) gives both the per-game
    # rows and the endpoint totals, so the counting plans run once.  game_id is never
    # NULL in per_game (records of unknown wikis are not counted), so a NULL game_id
    # marks a total; the grand total row is dropped.
    return (
        per_game.rollup("endpoint", "game_id")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
        .where(F.col("endpoint").isNotNull())
    )


# ---------------------------------------------------------------- reports


def team_appearances(spark: SparkSession, root: str) -> DataFrame:
    return RP.team_appearances(_wh(spark, root).match_series)


def team_match_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return RP.team_match_counts(wh.teams, wh.match_series)


def tournament_match_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return RP.tournament_match_counts(wh.tournaments, wh.match_series)


def unknown_roles(spark: SparkSession, root: str) -> DataFrame:
    return RP.unknown_roles(_wh(spark, root).players)


def teams_without_roster(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return RP.teams_without_roster(wh.teams, wh.team_rosters)


def tournaments_without_matches(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return RP.tournaments_without_matches(wh.tournaments, wh.match_series)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return AN.head_to_head(_wh(spark, root).match_series)


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return AN.team_season_records(_wh(spark, root).match_series)


def weighted_team_points(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return AN.weighted_team_points(wh.match_series, wh.tournaments)


def twin_team_names(spark: SparkSession, root: str) -> DataFrame:
    return AN.twin_team_names(_wh(spark, root).teams)


def player_team_history(spark: SparkSession, root: str) -> DataFrame:
    return AN.player_team_history(_wh(spark, root).team_rosters)


def placement_earnings(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return AN.placement_earnings(wh.tournament_placements, wh.tournaments)


def roster_churn(spark: SparkSession, root: str) -> DataFrame:
    return AN.roster_churn(_wh(spark, root).team_rosters)


def team_form_30d(spark: SparkSession, root: str) -> DataFrame:
    return AN.team_form_30d(_wh(spark, root).match_series)


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return AN.team_elo_ratings(_wh(spark, root).match_series)


def series_winner_model(spark: SparkSession, root: str) -> DataFrame:
    """Winner predictions for every decided series, fitted on the earliest 80% by date."""
    wh = _wh(spark, root)
    return WM.series_winner_model(wh.match_series, wh.tournaments)


def series_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' Elo ratings just before each decided series."""
    return AN.pre_series_ratings(_wh(spark, root).match_series)


def team_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Each team's Elo rating before and after every decided series it played."""
    return AN.team_rating_history(_wh(spark, root).match_series)


def winner_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Series, accuracy and the always-team1 accuracy of the winner model, per split."""
    return WM.held_out_accuracy(series_winner_model(spark, root))


def approx_distinct_opponents(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_distinct_opponents(_wh(spark, root).match_series)


def prize_pool_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AN.prize_pool_quantiles(_wh(spark, root).tournaments)


# ---------------------------------------------------------------- merges


def upsert_teams(spark: SparkSession, root: str, split: _dt.datetime = LATER_LOAD_FROM) -> DataFrame:
    """An earlier team load patched with a later one (non-NULL incoming values win)."""
    r = Landing(spark, root)
    target = L.load_teams(_before(r.raw_teams, split), r.game_config)
    incoming = L.fold_teams(N.normalize_teams(_from(r.raw_teams, split), r.game_config))
    return M.patch(target, incoming, ["team_name", "game_id"], "team_id", L.TEAM_ATTRS,
                   defaults={"is_disbanded": False})


def upsert_players(spark: SparkSession, root: str, split: _dt.datetime = LATER_LOAD_FROM) -> DataFrame:
    r = Landing(spark, root)
    target = L.load_players(_before(r.raw_players, split), r.game_config)
    incoming = L.fold_players(N.normalize_players(_from(r.raw_players, split), r.game_config))
    return M.patch(target, incoming, ["player_nickname", "game_id"], "player_id", L.PLAYER_ATTRS)


def upsert_tournaments(spark: SparkSession, root: str, split: _dt.datetime = LATER_LOAD_FROM) -> DataFrame:
    """An earlier tournament load patched with a later one; the later run's weights come
    from its own prize bounds, stored rows it lacks keep their weight."""
    r = Landing(spark, root)
    target = L.load_tournaments(_before(r.raw_tournaments, split), r.game_config)
    incoming = L.fold_tournaments(N.normalize_tournaments(_from(r.raw_tournaments, split), r.game_config))
    return M.patch(target, incoming, ["tournament_name", "game_id", "start_date"], "tournament_id",
                   L.TOURNAMENT_ATTRS)


def upsert_rosters(spark: SparkSession, root: str, split: _dt.datetime = LATER_LOAD_FROM) -> DataFrame:
    """Roster rows merged by key: incoming attributes overwrite (NULLs included), ids kept.

    Incoming rows are built like a roster load from the later records, the latest
    record winning per key.
    """
    r = Landing(spark, root)
    target, incoming = (N.normalize_squad(part(r.raw_squad, split), r.game_config) for part in (_before, _from))
    return M.overwrite(L.roster_rows(target).drop("game_id"), L.roster_rows(incoming, latest=True).drop("game_id"),
                       ["team_id", "player_id", "join_date"], keep=["roster_id"])


def replace_game_rosters(spark: SparkSession, root: str, split: _dt.datetime = LATER_LOAD_FROM) -> DataFrame:
    """Roster rows of the refreshed game (cs2) replaced by a later load; other games kept."""
    r = Landing(spark, root)
    refreshed = F.col("wiki") == "counterstrike"
    kept = r.raw_squad.where(F.col("wiki") == "valorant")
    rows = [L.roster_rows(N.normalize_squad(x, r.game_config)) for x in (kept, _from(r.raw_squad.where(refreshed), split))]
    return rows[0].unionByName(rows[1]).drop("game_id", "roster_id")


def upsert_match_series(spark: SparkSession, root: str, split: _dt.datetime = LATER_SERIES_FROM) -> DataFrame:
    """Series loaded from earlier records overwritten by series loaded from later ones."""
    nm = normalized_matches(spark, root)
    target = L.series_from_normalized(_before(nm, split))
    incoming = L.series_from_normalized(_from(nm, split))
    return M.overwrite(target, incoming, ["series_lp_matchid"])


# ---------------------------------------------------------------- deletes and integrity


def cascade_delete(spark: SparkSession, root: str, tier: str = "4") -> DataFrame:
    """Rows per table before and after removing the tournaments of one tier with their cascades."""
    tables = _wh(spark, root).tables()
    gone = tables["tournaments"].where(F.col("tier") == tier).select("tournament_id")
    after = I.cascade_delete(tables, "tournaments", gone)
    return I.row_counts_before_after(tables, after)


def prune_rosterless_teams(spark: SparkSession, root: str, on_blocked: str = "fail") -> DataFrame:
    tables = _wh(spark, root).tables()
    after, _cands, _blocking = I.prune_rosterless_teams(tables, on_blocked)
    return after["teams"]


def prune_non_players(spark: SparkSession, root: str) -> DataFrame:
    after = I.prune_non_players(_wh(spark, root).tables())
    return after["players"].select("player_id", "player_nickname", "game_id", "curr_role")


def purge_entities(spark: SparkSession, root: str, game_id: str = "cs2", n: int = 100) -> DataFrame:
    """Remove the first ``n`` series-less teams and first ``n`` players (by name) of a game."""
    tables = _wh(spark, root).tables()
    s = tables["match_series"]
    sides = s.select(F.col("team1_id").alias("team_id")).unionByName(s.select(F.col("team2_id").alias("team_id")))
    teams = tables["teams"].where(F.col("game_id") == game_id).join(sides, "team_id", "left_anti")
    team_names = teams.select("team_name").orderBy("team_name").limit(n)
    players = tables["players"].where(F.col("game_id") == game_id)
    nicknames = players.select("player_nickname").orderBy("player_nickname").limit(n)
    _after, counts = I.purge_entities(tables, game_id, team_names, nicknames)
    return counts


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return I.audit_constraints(_wh(spark, root).tables())


def conform_table(spark: SparkSession, root: str) -> DataFrame:
    """Team upserts implied by squad records, shaped to the declared ``teams`` table."""
    r = Landing(spark, root)
    staged = L.squad_team_upserts(N.normalize_squad(r.raw_squad, r.game_config)).drop("is_disbanded")
    return shape_to_table(staged.withColumn("team_id", natural_key_id("team_name", "game_id")), "teams")


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the teams table to a new folder, append nothing to it, and read it back."""
    teams = _wh(spark, root).teams
    path = f"{shared_dir(spark)}/arenaloom-write-check/{uuid.uuid4().hex}/teams"
    teams.write.mode("overwrite").parquet(path)
    teams.limit(0).write.mode("append").parquet(path)
    return spark.read.parquet(path)
