"""Elo ratings against a plain-Python walk, and the winner model's held-out accuracy.

The series below are invented for the tests: teams get a hidden strength and each series
is won by team1 with the Elo probability of the strength gap, so recent form and ratings
carry real signal.  A few odd rows (a team against itself, no winner, an unknown
tournament, two series at the same instant) are mixed in.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from arenaloom.plans import analytics as AN

SERIES_SCHEMA = (
    "series_lp_matchid string, tournament_id bigint, game_id string, series_date timestamp_ntz, "
    "team1_id bigint, team2_id bigint, team1_series_score int, team2_series_score int, "
    "series_winner_team_id bigint, best_of int, is_forfeit boolean, tier string"
)
TOURNAMENT_SCHEMA = "tournament_id bigint, game_id string, tournament_weight decimal(5,2)"


def invented_series(n=3000, teams=24, seed=7):
    rng = random.Random(seed)
    strength = {g: {t: rng.uniform(-350, 350) for t in range(teams)} for g in ("cs2", "valorant")}
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        g = "cs2" if i % 3 else "valorant"
        a, b = rng.sample(range(teams), 2)
        p = 1 / (1 + 10 ** ((strength[g][b] - strength[g][a]) / 400))
        a_id, b_id = (1000 if g == "cs2" else 2000) + a, (1000 if g == "cs2" else 2000) + b
        winner = a_id if rng.random() < p else b_id
        when = start + dt.timedelta(hours=7 * i)
        rows.append((f"m{i:05d}", 1 + i % 5, g, when, a_id, b_id, 2, 1, winner, 3, False, "1"))
    # odd rows: self-series, undecided, unknown tournament, and a same-instant pair
    rows.append(("odd-self", 1, "cs2", start + dt.timedelta(days=3), 1001, 1001, 2, 0, 1001, 3, False, "1"))
    rows.append(("odd-open", 2, "cs2", start + dt.timedelta(days=4), 1001, 1002, 1, 1, None, 3, False, "1"))
    rows.append(("odd-b", 99, "cs2", start + dt.timedelta(days=5), 1003, 1004, 2, 0, 1003, 3, True, None))
    rows.append(("odd-a", 99, "cs2", start + dt.timedelta(days=5), 1004, 1003, 2, 0, 1003, 3, False, None))
    return rows


def brute_force_elo(rows):
    """Ratings before each series and after all of them, walking series in order."""
    decided = sorted((r for r in rows if r[8] is not None and r[4] != r[5]), key=lambda r: (r[3], r[0]))
    rating, count, before = {}, {}, {}
    for r in decided:
        a, b = (r[2], r[4]), (r[2], r[5])
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        before[r[0]] = (ra, rb)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        d = 32 * (1 - ea) if r[8] == r[4] else -32 * ea
        rating[a], rating[b] = ra + d, rb - d
        count[a], count[b] = count.get(a, 0) + 1, count.get(b, 0) + 1
    return before, {k: (v, count[k]) for k, v in rating.items()}


@pytest.fixture(scope="module")
def built(spark):
    rows = invented_series()
    series = spark.createDataFrame(rows, SERIES_SCHEMA)
    weights = [(1, "100"), (2, "75"), (3, "50"), (4, "25"), (5, None)]
    tournaments = spark.createDataFrame(
        [(t, "cs2", None if w is None else Decimal(w)) for t, w in weights], TOURNAMENT_SCHEMA
    )
    return rows, series, tournaments


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 97])
def test_elo_ratings_match_plain_walk(built, rows_per_chunk):
    rows, series, _ = built
    _, final = brute_force_elo(rows)
    got = {
        (r.game_id, r.team_id): (r.rating, r.series_rated)
        for r in AN.team_elo_ratings(series, rows_per_chunk=rows_per_chunk, checkpoint_every=2).collect()
    }
    assert set(got) == set(final)
    for k, (rating, n) in final.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(rating, abs=1e-9)


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 211])
def test_pre_series_ratings_match_plain_walk(built, rows_per_chunk):
    rows, series, _ = built
    before, _ = brute_force_elo(rows)
    got = {r.series_lp_matchid: (r.team1_rating, r.team2_rating)
           for r in AN.pre_series_ratings(series, rows_per_chunk=rows_per_chunk).collect()}
    assert set(got) == set(before)
    assert "odd-self" not in got and "odd-open" not in got
    for k, (ra, rb) in before.items():
        assert got[k] == (pytest.approx(ra, abs=1e-9), pytest.approx(rb, abs=1e-9))


def test_rating_history_ends_at_final_ratings(built):
    rows, series, _ = built
    before, final = brute_force_elo(rows)
    hist = AN.team_rating_history(series).collect()
    assert len(hist) == 2 * len(before)
    last = {}
    for r in sorted(hist, key=lambda r: (r.series_date, r.series_lp_matchid)):
        assert r.rating_before == pytest.approx(before[r.series_lp_matchid][r.side - 1], abs=1e-9)
        last[(r.game_id, r.team_id)] = r.rating_after
    assert set(last) == set(final)
    for k, (rating, _n) in final.items():
        assert last[k] == pytest.approx(rating, abs=1e-9)
