"""Played maps and per-player map lines pick the same copy of a repeated map.

The map records below are invented for the tests: one map landed twice at the same
instant with different content, one corrected later, one copy without a map name, and
one map of a match that is not a stored series.
"""

import datetime as dt

import pytest

from arenaloom.plans import loads as L
from tests.conftest import rows_of

T0 = dt.datetime(2025, 3, 1, 18, 0)


def line(player, team, kills):
    return (player, team, kills, 10, 3, 80.0, 0.4, "agent", 1.1)


def copy(map_id, match, name, t1, t2, winner, at, kills_a):
    return (map_id, match, "counterstrike", name, 1, t1, t2, winner, "ct", "t", at,
            [line("ana", "t1", kills_a), line("bo", "t2", 7), line(None, "t1", 1), line("ghost", "t1", 4)])


@pytest.fixture(scope="module")
def inputs(spark):
    maps = rows_of(spark, "raw_maps", [
        copy("g1", "m1", "Mirage", 13, 9, "1", T0, 21),
        copy("g1", "m1", "Mirage", 9, 13, "2", T0, 12),           # same instant, other content
        copy("g2", "m1", "Inferno", 10, 13, "2", T0, 5),
        copy("g2", "m1", "Inferno", 13, 10, "1", T0 + dt.timedelta(days=2), 30),  # later correction
        copy("g3", "m1", None, 13, 3, "1", T0 + dt.timedelta(days=9), 40),        # no map name
        copy("g3", "m1", "Nuke", 13, 3, "1", T0, 19),
        copy("g4", "m9", "Ancient", 13, 0, "1", T0, 25),          # m9 is not a stored series
    ])
    series = spark.createDataFrame([("m1", "cs2", 101, 202)],
                                   "series_lp_matchid string, game_id string, team1_id bigint, team2_id bigint")
    players = spark.createDataFrame([("ana", "cs2", 1), ("bo", "cs2", 2)],
                                    "player_nickname string, game_id string, player_id bigint")
    return maps, series, players


def loaded(maps, series, players):
    played = L.load_played_maps(maps, series)
    stats = L.load_player_map_stats(maps, played, series, players)
    return ({r.map_lp_gameid: r for r in played.collect()},
            sorted((r.map_lp_gameid, r.player_id, r.team_id, r.kills) for r in stats.collect()))


def test_maps_and_lines_agree(inputs):
    maps, series, players = inputs
    played, stats = loaded(maps, series, players)
    assert set(played) == {"g1", "g2", "g3"}
    assert (played["g2"].team1_score, played["g2"].map_winner_team_id) == (13, 101)
    assert played["g3"].map_name == "Nuke"
    ana_kills = {m: k for m, p, _t, k in stats if p == 1}
    assert ana_kills["g2"] == 30 and ana_kills["g3"] == 19
    # g1's two same-instant copies: the stat lines come from the copy the map row took
    assert ana_kills["g1"] == (21 if played["g1"].team1_score == 13 else 12)
    # lines without a stored player are left out; teams follow t1 / t2
    assert {(p, t) for _m, p, t, _k in stats} == {(1, 101), (2, 202)}


def test_choice_does_not_depend_on_partitioning(inputs):
    maps, series, players = inputs
    first = loaded(maps, series, players)
    for n in (1, 3, 7):
        again = loaded(maps.repartition(n), series, players)
        assert {k: tuple(v) for k, v in again[0].items()} == {k: tuple(v) for k, v in first[0].items()}
        assert again[1] == first[1]
