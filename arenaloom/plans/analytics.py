"""Analytics over the warehouse and the landed map records.

Design notes for large inputs:

* per-key aggregates (head-to-head, seasons, totals) are plain ``groupBy`` aggregates,
  combined map-side before the shuffle, so a team with a large share of all series
  costs one partial row per input partition;
* the 30-day form is a difference of running totals over one global range-partitioned
  sort, so however busy a team is, its series are spread over many tasks;
* the rating job walks time in chunks: each chunk is one grouped pandas step per game
  over that chunk's series only, with the ratings carried between chunks as a table.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaloom.functions.dates import epoch_micros, parse_instant
from arenaloom.operators.ranking import dense_rank_within
from arenaloom.operators.running import prior_window_totals
from arenaloom.plans.reports import team_appearances

# ---------------------------------------------------------------- series outcomes


def head_to_head(series: DataFrame) -> DataFrame:
    """Per unordered pair of distinct teams that met: meetings and wins of each side."""
    s = series.where(F.col("team1_id") != F.col("team2_id"))
    a = F.least("team1_id", "team2_id")
    b = F.greatest("team1_id", "team2_id")
    return (
        s.select(a.alias("team_a"), b.alias("team_b"), "series_winner_team_id")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("series"),
            F.count_if(F.col("series_winner_team_id") == F.col("team_a")).alias("wins_a"),
            F.count_if(F.col("series_winner_team_id") == F.col("team_b")).alias("wins_b"),
        )
    )


def _appearances_with_series(series: DataFrame) -> DataFrame:
    return team_appearances(series).join(
        series.select("series_lp_matchid", "series_date", "series_winner_team_id", "is_forfeit", "game_id",
                      "tournament_id"),
        "series_lp_matchid",
    )


def team_season_records(series: DataFrame) -> DataFrame:
    """Per team and UTC calendar year: series played, won, lost, forfeited and the win rate."""
    ap = _appearances_with_series(series)
    won = F.col("series_winner_team_id") == F.col("team_id")
    lost = F.col("series_winner_team_id").isNotNull() & (F.col("series_winner_team_id") != F.col("team_id"))
    out = ap.groupBy("team_id", F.year("series_date").alias("season")).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(lost).alias("lost"),
        F.count_if(F.coalesce(F.col("is_forfeit"), F.lit(False))).alias("forfeits"),
    )
    return out.withColumn(
        "win_rate",
        F.when((F.col("won") + F.col("lost")) > 0, F.col("won") / (F.col("won") + F.col("lost"))),
    )


def weighted_team_points(series: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Teams ranked per game by the summed weight of the tournaments whose series they won.

    The dense rank per game comes from a range-partitioned sort of the distinct point
    totals, so a game with most of the teams is not ranked in one task.
    """
    won = series.where(F.col("series_winner_team_id").isNotNull()).select(
        F.col("series_winner_team_id").alias("team_id"), "game_id", "tournament_id"
    )
    w = tournaments.select("tournament_id", "tournament_weight")
    pts = (
        won.join(w, "tournament_id", "left")
        .groupBy("team_id", "game_id")
        .agg(
            F.count(F.lit(1)).alias("series_won"),
            F.coalesce(F.sum("tournament_weight"), F.lit(0)).cast("decimal(20,2)").alias("points"),
        )
    )
    return dense_rank_within(pts, "game_id", "points", "rank").select(
        "team_id", "game_id", "series_won", "points", "rank"
    )


def approx_distinct_opponents(series: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct opponents per team.

    A sketch of 2 ** ``lg_buckets`` buckets (under 1% standard error) that stays small for few opponents.
    """
    s = series.where(F.col("team1_id") != F.col("team2_id"))
    pairs = s.select(F.col("team1_id").alias("team_id"), F.col("team2_id").alias("opp")).unionByName(
        s.select(F.col("team2_id").alias("team_id"), F.col("team1_id").alias("opp"))
    )
    teams = team_appearances(series).select("team_id").distinct()
    est = pairs.groupBy("team_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("opp", lg_buckets)).alias("opponents"))
    return teams.join(est, "team_id", "left").select(
        "team_id", F.coalesce("opponents", F.lit(0)).cast("bigint").alias("opponents")
    )


def team_form_30d(series: DataFrame, days: int = 30) -> DataFrame:
    """Per appearance: the team's series and wins in [t - days, t), t the series date.

    Computed as differences of per-team running totals over one global sort
    (``prior_window_totals``), so a team with a large share of all series is spread over
    many tasks instead of sitting in one window partition.
    """
    ap = _appearances_with_series(series).select(
        "series_lp_matchid",
        "side",
        "team_id",
        epoch_micros("series_date").alias("t"),
        (F.col("series_winner_team_id") == F.col("team_id")).cast("int").alias("win"),
    )
    out = prior_window_totals(ap, ["series_lp_matchid", "side", "team_id"], "team_id", "t", "win",
                              days * 86_400_000_000)
    return out.select(
        "series_lp_matchid", "side", "team_id",
        F.col("prior_count").alias("prior_series"), F.col("prior_sum").alias("prior_wins"),
    )


# ---------------------------------------------------------------- ratings

ELO_START = 1500.0
ELO_K = 32.0


def _elo_walk(pdf: pd.DataFrame) -> tuple[dict, dict, list]:
    """Sequential rating update over one game's series of one time chunk.

    Rows are either 'rating' rows (a team's rating before the chunk) or 'series' rows.
    Returns the ratings and series counts after the chunk, and per series the ratings
    of both teams just before it, as (match id, rating_a, rating_b).
    """
    ratings = {}
    counts = {}
    before = []
    for r in pdf[pdf["kind"] == "rating"].itertuples(index=False):
        ratings[r.team_a] = r.rating
        counts[r.team_a] = r.n
    s = pdf[pdf["kind"] == "series"].sort_values(["t", "series_lp_matchid"], kind="mergesort")
    for r in s.itertuples(index=False):
        a, b = r.team_a, r.team_b
        ra = ratings.get(a, ELO_START)
        rb = ratings.get(b, ELO_START)
        before.append((r.series_lp_matchid, ra, rb))
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        if r.winner == a:
            delta = ELO_K * (1.0 - ea)
        else:
            delta = -ELO_K * ea
        ratings[a] = ra + delta
        ratings[b] = rb - delta
        counts[a] = counts.get(a, 0) + 1
        counts[b] = counts.get(b, 0) + 1
    return ratings, counts, before


def _elo_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """The teams' ratings and series counts after one game's chunk of series."""
    ratings, counts, _ = _elo_walk(pdf)
    game = pdf["game_id"].iloc[0]
    touched = sorted(ratings)
    return pd.DataFrame(
        {
            "game_id": [game] * len(touched),
            "team_id": touched,
            "rating": [float(ratings[t]) for t in touched],
            "series_rated": [int(counts.get(t, 0)) for t in touched],
        }
    )


def _elo_chunk_with_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """As ``_elo_chunk`` ('rating' rows), plus one 'series' row per series with the
    ratings of both teams before it."""
    ratings, counts, before = _elo_walk(pdf)
    game = pdf["game_id"].iloc[0]
    touched = sorted(ratings)
    n = len(touched)
    return pd.DataFrame(
        {
            "kind": ["rating"] * n + ["series"] * len(before),
            "game_id": [game] * (n + len(before)),
            "team_id": touched + [None] * len(before),
            "rating": [float(ratings[t]) for t in touched] + [None] * len(before),
            "series_rated": [int(counts.get(t, 0)) for t in touched] + [None] * len(before),
            "series_lp_matchid": [None] * n + [b[0] for b in before],
            "rating_a": [None] * n + [float(b[1]) for b in before],
            "rating_b": [None] * n + [float(b[2]) for b in before],
        }
    )


def _chunk_bounds(day_counts: list[tuple[int, int]], budget: int) -> list[tuple[int, int]]:
    """Cut consecutive days into [first, last] chunks holding about ``budget`` series each.

    A day is never split (its series must be rated in order within one task), so a chunk
    exceeds the budget only when one day alone does.
    """
    chunks = []
    lo = None
    total = 0
    for day, n in day_counts:
        if lo is None:
            lo = day
        total += n
        if total >= budget:
            chunks.append((lo, day))
            lo, total = None, 0
    if lo is not None:
        chunks.append((lo, day_counts[-1][0]))
    return chunks


def _decided_series(series: DataFrame) -> DataFrame:
    """Series with a winner and two different teams, keyed by UTC day for chunking."""
    return series.where(
        F.col("series_winner_team_id").isNotNull() & (F.col("team1_id") != F.col("team2_id"))
    ).select(
        "game_id",
        "series_lp_matchid",
        F.col("team1_id").alias("team_a"),
        F.col("team2_id").alias("team_b"),
        F.col("series_winner_team_id").alias("winner"),
        epoch_micros("series_date").alias("t"),
    ).withColumn("day", F.floor(F.col("t") / F.lit(86_400_000_000)))


_RATING_SCHEMA = "game_id string, team_id bigint, rating double, series_rated bigint"
_WALK_SCHEMA = (
    "kind string, game_id string, team_id bigint, rating double, series_rated bigint, "
    "series_lp_matchid string, rating_a double, rating_b double"
)


def _elo_chunks(decided: DataFrame, rows_per_chunk: int, with_series: bool, checkpoint_every: int):
    """Walk the decided series chunk by chunk; yields each chunk's grouped-pandas output.

    Only the per-day series counts (one row per calendar day) reach the driver, to plan
    the chunks.  ``ratings`` holds one row per rated team and is carried between chunks;
    it is checkpointed every ``checkpoint_every`` chunks so the lineage stays short.
    """
    spark = decided.sparkSession
    per_day = sorted(
        (int(r["day"]), int(r["n"]))
        for r in decided.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    ratings = spark.createDataFrame([], _RATING_SCHEMA)
    cols = ["kind", "game_id", "series_lp_matchid", "team_a", "team_b", "winner", "t", "rating", "n"]
    fn, schema = (_elo_chunk_with_series, _WALK_SCHEMA) if with_series else (_elo_chunk, _RATING_SCHEMA)
    for i, (lo, hi) in enumerate(_chunk_bounds(per_day, rows_per_chunk)):
        chunk = decided.where(F.col("day").between(lo, hi))
        rows = chunk.select(
            F.lit("series").alias("kind"), "game_id", "series_lp_matchid", "team_a", "team_b", "winner", "t",
            F.lit(None).cast("double").alias("rating"), F.lit(None).cast("bigint").alias("n"),
        )
        if i > 0:
            involved = chunk.select("game_id", F.col("team_a").alias("team_id")).unionByName(
                chunk.select("game_id", F.col("team_b").alias("team_id"))
            ).distinct()
            current = ratings.join(involved, ["game_id", "team_id"], "inner")
            rows = rows.unionByName(
                current.select(
                    F.lit("rating").alias("kind"), "game_id", F.lit(None).cast("string").alias("series_lp_matchid"),
                    F.col("team_id").alias("team_a"), F.lit(None).cast("bigint").alias("team_b"),
                    F.lit(None).cast("bigint").alias("winner"), F.lit(None).cast("bigint").alias("t"),
                    "rating", F.col("series_rated").alias("n"),
                )
            )
        out = rows.select(*cols).groupBy("game_id").applyInPandas(fn, schema)
        if with_series:
            # Read twice (carried ratings and per-series output): materialise once.
            out = out.checkpoint()
            updated = out.where(F.col("kind") == "rating").select("game_id", "team_id", "rating", "series_rated")
        else:
            updated = out
        ratings = ratings.join(updated.select("game_id", "team_id"), ["game_id", "team_id"], "left_anti").unionByName(updated)
        if (i + 1) % checkpoint_every == 0:
            ratings = ratings.checkpoint()
        yield out, ratings


def team_elo_ratings(series: DataFrame, rows_per_chunk: int = 2_000_000, checkpoint_every: int = 4) -> DataFrame:
    """Elo ratings of teams from decided series in (series_date, match id) order, per game.

    Every team starts at 1500; the winner gains 32 * (1 - expected) and the loser loses
    as much.  The rating is a strict sequence, so time is walked in chunks of whole days
    holding about ``rows_per_chunk`` series: each chunk's series of a game are rated in
    one grouped pandas task together with the current ratings of the teams they involve,
    and the ratings (one row per team) carry over to the next chunk.  Small inputs take
    a single pass; large ones never put more than one chunk of one game in a task.
    """
    ratings = series.sparkSession.createDataFrame([], _RATING_SCHEMA)
    for _out, ratings in _elo_chunks(_decided_series(series), rows_per_chunk, False, checkpoint_every):
        pass
    return ratings.select("team_id", "game_id", "rating", "series_rated")


def pre_series_ratings(series: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Per decided series: the Elo ratings of team1 and team2 just before it was played.

    The same walk as ``team_elo_ratings``; each chunk's output is checkpointed because it
    feeds both the next chunk and the result.
    """
    parts = [
        out.where(F.col("kind") == "series").select(
            "series_lp_matchid", F.col("rating_a").alias("team1_rating"), F.col("rating_b").alias("team2_rating")
        )
        for out, _r in _elo_chunks(_decided_series(series), rows_per_chunk, True, 4)
    ]
    if not parts:
        return series.sparkSession.createDataFrame(
            [], "series_lp_matchid string, team1_rating double, team2_rating double"
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def team_rating_history(series: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Per decided series and side: the team's Elo rating before and after the series.

    The ratings before come from the rating walk; the rating after applies the same update
    as a column expression, so the history adds no second walk.
    """
    pre = pre_series_ratings(series, rows_per_chunk)
    s = series.where(
        F.col("series_winner_team_id").isNotNull() & (F.col("team1_id") != F.col("team2_id"))
    ).select("series_lp_matchid", "game_id", "series_date", "team1_id", "team2_id", "series_winner_team_id")
    s = s.join(pre, "series_lp_matchid")
    ea = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("team2_rating") - F.col("team1_rating")) / 400.0))
    delta = F.when(F.col("series_winner_team_id") == F.col("team1_id"), ELO_K * (1.0 - ea)).otherwise(-ELO_K * ea)
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("team1_id").alias("team_id"), F.col("team1_rating").alias("rating_before"),
                 (F.col("team1_rating") + delta).alias("rating_after")),
        F.struct(F.lit(2).alias("side"), F.col("team2_id").alias("team_id"), F.col("team2_rating").alias("rating_before"),
                 (F.col("team2_rating") - delta).alias("rating_after")),
    )
    return s.select("series_lp_matchid", "game_id", "series_date", F.inline(sides))


# ---------------------------------------------------------------- tournaments, teams, rosters


def prize_pool_quantiles(tournaments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of prize pools per game and tier (NULL tier its own group)."""
    t = tournaments.where(F.col("prize_pool").isNotNull()).withColumn("p", F.col("prize_pool").cast("double"))
    q = F.percentile_approx("p", [0.5, 0.9], accuracy)
    return t.groupBy("game_id", "tier").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "game_id", "tier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def normal_team_name(c) -> "F.Column":
    """Lower-case, underscores as spaces, whitespace runs as one space, stripped."""
    from arenaloom.functions.text import WHITESPACE_CLASS, strip

    return strip(F.regexp_replace(F.lower(F.translate(c, "_", " ")), f"{WHITESPACE_CLASS}+", " "))


def twin_team_names(teams: DataFrame) -> DataFrame:
    """Teams of one game whose names differ only by underscores, spacing or case.

    Each twin is paired with the smallest team id of its group (one row per extra member),
    so a large group yields a linear number of rows, never all pairs.
    """
    t = teams.select("team_id", "game_id", normal_team_name(F.col("team_name")).alias("normal_name"))
    first = t.groupBy("game_id", "normal_name").agg(F.min("team_id").alias("team_a"), F.count(F.lit(1)).alias("n"))
    return (
        t.join(first.where("n > 1"), ["game_id", "normal_name"])
        .where(F.col("team_id") != F.col("team_a"))
        .select("game_id", "team_a", F.col("team_id").alias("team_b"), "normal_name")
    )


def player_team_history(rosters: DataFrame) -> DataFrame:
    """Each player's roster stints in join order (ties by team), the previous team and overlap."""
    w = Window.partitionBy("player_id").orderBy("join_date", "team_id")
    prev_leave = F.lag("leave_date").over(w)
    return rosters.select(
        "player_id",
        "team_id",
        "join_date",
        F.row_number().over(w).cast("int").alias("stint"),
        F.lag("team_id").over(w).alias("previous_team_id"),
        F.when(F.lag("team_id").over(w).isNull(), F.lit(False))
        .otherwise(prev_leave.isNull() | (prev_leave > F.col("join_date")))
        .alias("overlaps"),
    )


def placement_earnings(placements: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per team, game, calendar year of the tournament start and currency: placements,
    summed prize money (NULL when no amount is known) and the best finish."""
    t = tournaments.select("tournament_id", "game_id", F.year("start_date").alias("year"))
    return (
        placements.join(t, "tournament_id")
        .groupBy("team_id", "game_id", "year", F.col("earnings_currency").alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.sum("earnings").cast("decimal(30,4)").alias("earnings"),
            F.min("numeric_placement_lower").alias("best_placement"),
        )
    )


def roster_churn(rosters: DataFrame) -> DataFrame:
    """Roster joins per team and calendar month of the join date."""
    return rosters.groupBy("team_id", F.trunc("join_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("joins"),
        F.count_if(F.coalesce(F.col("is_substitute"), F.lit(False))).alias("substitutes"),
    )


# ---------------------------------------------------------------- landed records


def late_arrivals(matches_with_game: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per game and month of play: rows, rows landing more than ``late_after_days`` after
    the match, and the largest whole-day delay (negative when landed before play)."""
    m = matches_with_game.withColumn("series_ts", parse_instant("date")).where(F.col("series_ts").isNotNull())
    delay_s = (epoch_micros("fetched_at") - epoch_micros("series_ts")) / 1_000_000
    return (
        m.withColumn("delay_s", delay_s)
        .groupBy("game_id", F.trunc(F.to_date("series_ts"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_s") > late_after_days * 86400).alias("late_rows"),
            F.max(F.floor(F.col("delay_s") / 86400)).cast("bigint").alias("max_delay_days"),
        )
    )


def map_pool_stats(raw_maps: DataFrame) -> DataFrame:
    """Per wiki and map: maps played, first-listed team's wins and win share, mean rounds."""
    m = raw_maps.where(F.col("map_name").isNotNull())
    decided = F.count_if(F.col("winner").isin("1", "2"))
    wins = F.count_if(F.col("winner") == "1")
    return m.groupBy("wiki", "map_name").agg(
        F.count(F.lit(1)).alias("maps"),
        wins.alias("team1_wins"),
        F.when(decided > 0, wins / decided).alias("team1_win_share"),
        F.avg(F.col("team1_score") + F.col("team2_score")).alias("avg_rounds"),
    )


def player_map_totals(raw_maps: DataFrame) -> DataFrame:
    """Career totals per wiki and player handle from every per-map stat line."""
    lines = raw_maps.select("wiki", F.inline("player_lines")).where(F.col("player").isNotNull())
    kills = F.sum("kills")
    deaths = F.sum("deaths")
    return lines.groupBy("wiki", "player").agg(
        F.count(F.lit(1)).alias("maps"),
        kills.cast("bigint").alias("kills"),
        deaths.cast("bigint").alias("deaths"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.when(deaths != 0, kills / deaths).alias("kd"),
        F.avg("rating").alias("avg_rating"),
    )
