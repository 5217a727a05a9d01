"""Twin teams merged, and unknown names explained, on small made-up tables."""

import datetime as dt

from arenaloom.functions.keys import natural_key_id
from arenaloom.plans import name_jobs as jobs
from arenaloom.schemas import TABLES

DAY, TIME = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)


def tables(spark):
    rows = {
        "teams": [
            (1, "Red_Fox", "g", "EU", "", False), (2, "Red Fox", "g", "", None, False), (3, "red  fox", "g", "Asia", "Rome", False),
            (4, "Elk", "g", None, None, False), (5, "Red Fox", "h", None, None, False), (6, "Old_Yak", "g", None, None, False),
        ],
        "match_series": [
            (name, 1, "g", TIME, a, b, 1, 0, a, 1, False, None) for name, a, b in [("a", 1, 4), ("b", 3, 2), ("c", 4, 2), ("d", 5, 5)]
        ],
        "team_rosters": [(10, 1, 7, "x", DAY, None, False, "old", None), (11, 2, 7, "x", DAY, None, False, "new", None), (12, 3, 8, "y", DAY, None, False, "", None)],
        "tournament_placements": [(20, 1, 3, "1", 1, 1, None, None), (21, 1, 1, "2", 2, 2, None, None), (22, 1, 4, "3", 3, 3, None, None)],
        "played_maps": [("m", "a", "Dust", 1, 1, 0, 1, None, None)],
    }
    return {name: spark.createDataFrame(found, TABLES[name].schema) for name, found in rows.items()}


def listed(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_twins_become_one_team(spark):
    before = tables(spark)
    after = jobs.merge_twins(before)
    assert sorted(tuple(r)[:5] for r in after["teams"].collect()) == [
        (2, "Red Fox", "g", "EU", "Rome"), (4, "Elk", "g", None, None), (5, "Red Fox", "h", None, None), (6, "Old_Yak", "g", None, None),
    ]
    series = {r.series_lp_matchid: (r.team1_id, r.team2_id, r.series_winner_team_id) for r in after["match_series"].collect()}
    assert series == {"a": (2, 4, 2), "b": (2, 2, 2), "c": (4, 2, 4), "d": (5, 5, 5)}
    assert sorted((r.team_id, r.player_id, r.role_during_tenure) for r in after["team_rosters"].collect()) == [(2, 7, "new"), (2, 8, "")]
    assert sorted((r.team_id, r.placement_string) for r in after["tournament_placements"].collect()) == [(2, "1"), (4, "3")]
    assert [r.map_winner_team_id for r in after["played_maps"].collect()] == [2]
    moved = after["team_rosters"].where("player_id = 8").select("roster_id", natural_key_id("team_id", "player_id", "join_date")).first()
    assert moved[0] == moved[1]
    assert listed(jobs.merge_twins(after)) == listed(after)
    names = {r.team_id: r.merged_names for r in jobs.twin_groups(before["teams"]).collect()}
    assert names == {2: ["Red_Fox", "red  fox"], 4: [], 5: [], 6: []}


def test_suggested_names(spark):
    schema = "kind string, game_id string, name string"
    stored = ["Harbor Cup", "harbor_cup", "Harbor", "Harbor Cup 2", "Été", "_"]
    cases = {
        "Harbor  Cup: Finals": ("Harbor Cup", ": finals"), "HARBOR_CUP": ("Harbor Cup", ""), "Harbor Cup 25": ("Harbor Cup", "25"),
        "Harbor Cups": ("Harbor", "cups"), "Harbors": (None, None), "été-2": ("Été", "-2"), " ": (None, None), "Harbor Cup 2 ": ("Harbor Cup 2", ""),
    }
    unknown = spark.createDataFrame([("team", "g", name) for name in cases], schema)
    found = jobs.suggest_names(unknown, spark.createDataFrame([("team", "g", n) for n in stored] + [("team", "h", "Harbors")], schema))
    assert {r.name: (r.suggestion, r.rest) for r in found.collect()} == cases
