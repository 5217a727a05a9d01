"""Approximate aggregates stay within their stated error on invented rows: distinct
opponents within 5% (1 under 20), prize quantiles within 1% of n in rank."""

import datetime as dt
import random
from decimal import Decimal

from arenaloom.plans import analytics as AN

SERIES_SCHEMA = (
    "series_lp_matchid string, tournament_id bigint, game_id string, series_date timestamp_ntz, "
    "team1_id bigint, team2_id bigint, team1_series_score int, team2_series_score int, "
    "series_winner_team_id bigint, best_of int, is_forfeit boolean, tier string"
)


def test_distinct_opponents_within_tolerance(spark):
    rng = random.Random(5)
    when = dt.datetime(2024, 5, 1)
    rows = []
    # team 1 meets 400 opponents, many of them repeatedly, on either side
    for i in range(1200):
        opp = 1000 + rng.randrange(400) if i >= 400 else 1000 + i
        a, b = (1, opp) if i % 2 else (opp, 1)
        rows.append((f"a{i}", 1, "cs2", when, a, b, 2, 0, a, 3, False, "1"))
    for i in range(30):
        rows.append((f"b{i}", 1, "cs2", when, 2, 3000 + i % 12, 2, 1, 2, 3, False, "1"))
    rows.append(("self", 1, "cs2", when, 7, 7, 0, 0, None, 1, False, "1"))  # a team only against itself
    series = spark.createDataFrame(rows, SERIES_SCHEMA)
    exact = {}
    for r in rows:
        if r[4] != r[5]:
            exact.setdefault(r[4], set()).add(r[5])
            exact.setdefault(r[5], set()).add(r[4])
    exact.setdefault(7, set())
    got = {r.team_id: r.opponents for r in AN.approx_distinct_opponents(series).collect()}
    assert set(got) == set(exact)
    for team, opps in exact.items():
        n = len(opps)
        assert abs(got[team] - n) <= (1 if n < 20 else 0.05 * n), (team, got[team], n)


def test_prize_quantiles_within_rank_tolerance(spark):
    rng = random.Random(9)
    prizes = [rng.choice([1000, 5000, 25_000]) * rng.randint(1, 40) for _ in range(2000)]
    rows = [(i, "cs2", "1", Decimal(p)) for i, p in enumerate(prizes)]
    rows += [(5000, "cs2", None, Decimal(300)), (5001, "cs2", None, None)]  # NULL tier group; NULL prize left out
    t = spark.createDataFrame(rows, "tournament_id bigint, game_id string, tier string, prize_pool decimal(20,4)")
    got = {(r.tier): r for r in AN.prize_pool_quantiles(t).collect()}
    assert got[None].n == 1 and got[None].p50 == 300.0
    g = got["1"]
    assert g.n == 2000
    s = sorted(prizes)
    for q, v in ((0.5, g.p50), (0.9, g.p90)):
        lo = sum(1 for x in s if x < v)
        hi = sum(1 for x in s if x <= v)
        target = q * len(s)
        # some rank the value holds lies within 1% of n of the exact percentile rank
        assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s), (q, v)
