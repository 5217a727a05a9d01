"""Per-record cleaning rules, on small rows built here (odd values included)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from arenaloom.functions import entities as E
from arenaloom.functions import opponents as O
from arenaloom.functions.dates import parse_day, parse_instant
from arenaloom.functions.keys import natural_key_id
from arenaloom.functions.text import WHITESPACE, WHITESPACE_CLASS, clean_name, strip
from arenaloom.operators.normalize import prize_value, squad_team_name, weight_expr
from arenaloom.operators.resolve import name_candidates, opponent_columns


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_name_candidates(spark):
    cases = {
        "Harbor_Cup_2024": [],
        "Harbor Cup: Playoffs": ["Harbor Cup"],
        "Harbor Cup Stage 4": [],
        "Harbor Cup LCQ Stage 1": ["Harbor Cup LCQ"],
        "Harbor Cup Stage 1 lcq": ["Harbor Cup Stage 1", "Harbor Cup"],
        "Harbor Cup Semi-Finals": ["Harbor Cup Semi"],
        "Orbit Tour: North Stage 2 - Playoffs": ["Orbit Tour", "Orbit Tour: North Stage 2", "Orbit Tour: North"],
        "Orbit Tour: Last Chance Qualifier": ["Orbit Tour", "Orbit Tour:"],
        ": Playoffs": [],
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.c for r in df.select("v", name_candidates(clean_name("v")).alias("c")).collect()}
    for label, later in cases.items():
        assert got[label][0] == label.replace("_", " ")
        assert got[label][1:] == later, label
    empty = one_col(spark, ["", None, " _ "]).select(name_candidates(clean_name("v")).alias("c")).collect()
    assert all(r.c is None for r in empty)


def test_weights_and_rounding(spark):
    rows = [
        ("1", "1000000", 0.0, 1e6, "100.00"),
        ("2", "250000", 0.0, 1e6, "60.00"),
        (" 3 ", "TBA", 0.0, 1e6, "35.00"),
        ("Qualifier", "0", 0.0, 0.0, "10.50"),
        ("qualifier", None, 0.0, 1e6, "7.00"),
        ("4", "500", 500.0, 500.0, "47.50"),
        ("1", "NaN", 0.0, 1e6, "70.00"),
        ("Show Match", "2e6", 0.0, 1e6, "37.00"),
    ]
    df = spark.createDataFrame(rows, "t string, p string, lo double, hi double, want string")
    got = df.select(weight_expr(F.col("t"), prize_value("p"), F.col("lo"), F.col("hi")).alias("w"), "want").collect()
    assert [r.w for r in got] == [Decimal(r.want) for r in got]
    ties = spark.createDataFrame([(7.015,), (7.045,), (7.125,), (70.025,)], "x double")
    txt = [r[0] for r in ties.select(F.format_number("x", 2)).collect()]
    assert txt == ["7.01", "7.04", "7.12", "70.03"]


def test_prize_parsing(spark):
    df = one_col(spark, ["1000", " 2.5 ", "$1,000", "TBA", "", "NaN", "inf", "-3e2", None])
    assert [r[0] for r in df.select(prize_value("v")).collect()] == [1000.0, 2.5, None, None, None, None, None, -300.0, None]


def test_dates(spark):
    df = one_col(spark, ["2024-3-5", "0000-01-01", "0000-00-00", "2024-02-30", "2024", "2024-03-05 10:00:00", "", None, "2024-02-29"])
    got = [r[0] for r in df.select(parse_day("v")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_instants(spark):
    df = one_col(spark, [
        "2024-03-31T23:30:00-02:00", "2024-03-31", "0000-01-01 00:00:00", "now", "20240331T100000",
        "2024-03-31T10:00:00Z", "2024-03-31 10:00", "2024-02-30 10:00:00", "", None, "2024-03-31 25:00:00",
    ])
    got = [r[0] for r in df.select(parse_instant("v")).collect()]
    assert got == [
        dt.datetime(2024, 4, 1, 1, 30), dt.datetime(2024, 3, 31), None, None, None,
        dt.datetime(2024, 3, 31, 10), dt.datetime(2024, 3, 31, 10), None, None, None, None,
    ]


def test_strip_removes_the_whole_whitespace_class(spark):
    df = one_col(spark, [f"{c}a{c}b{c}{c}" for c in map(chr, range(1, 0x3010))])
    rows = df.select("v", strip("v").alias("s"), F.col("v").rlike(f"^{WHITESPACE_CLASS}").alias("space")).collect()
    assert {r.v[0] for r in rows if r.space} == set(WHITESPACE)
    assert all(r.s == (r.v.strip(r.v[0]) if r.space else r.v) for r in rows)


def test_each_opponent_is_read_from_the_list_once(spark):
    df = spark.createDataFrame([('[{"name": "A"}, {"name": "B"}]', "3")], "match2opponents string, bestof string")
    plan = opponent_columns(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0]") == plan.count("$[1]") == 1


def test_scores_and_best_of(spark):
    scores = one_col(spark, ["2", '"2"', "2.7", '"-1"', "true", '"2.7"', '" 2"', '"+2"', '"W"', "null", '"--1"', "-2.7", "false", None])
    got = [r[0] for r in scores.select(O.score_value(O.parse_json("v"))).collect()]
    assert got == [2, 2, 2, -1, 1, 0, 0, 0, 0, 0, 0, -2, 0, 0]
    bo = one_col(spark, ["3", '"3"', '" 3 "', "3.9", "0", '"3.0"', '"Bo3"', '""', "null", "not json"])
    got = [r[0] for r in bo.select(O.best_of_value(O.parse_json("v"))).collect()]
    assert got == [3, 3, 3, 3, 0, None, None, None, None, None]


def test_opponent_names_and_labels(spark):
    df = one_col(spark, [
        '[{"name":" ","pagename":"X"},{"pagename":"Red_Fox","score":"2"}]',
        '[{"name":"","pagename":"Red_Fox","score":2.7},"B"]',
        '{"opponent1":{"pagename":"P"},"opponent2":{"id":""}}',
        '"TBD"',
        "null",
    ])
    v = O.parse_json("v")
    got = [tuple(r) for r in df.select(
        O.opponent_name(O.entry(v, 0)), O.opponent_name(O.entry(v, 1)), O.score_text(O.entry(v, 0)), O.score_text(O.entry(v, 1))
    ).collect()]
    assert got[0] == ("", "Red Fox", None, '"2"')
    assert got[1] == ("Red Fox", None, "2.7", None)
    assert got[2] == (None, None, None, None)
    e1, e2 = O.label_entries(v)
    labels = [tuple(r) for r in df.select(O.display_label(e1), O.display_label(e2)).collect()]
    assert labels == [(" ", "Red_Fox"), ("", "B"), ("P", ""), ("N/A", "N/A"), ("N/A", "N/A")]


def test_locations(spark):
    df = spark.createDataFrame(
        [({"city1": "Lyon"}, "Europe"), ({"country": "", "city1": "Lyon"}, "Europe"), (None, "Europe"),
         ({"city1": "Lyon", "country1": "France"}, ""), ({"region1": "Asia"}, None), (None, None)],
        "m map<string,string>, r string",
    )
    got = [tuple(r) for r in df.select(E.team_location("m", "r"), E.tournament_region("m"), E.tournament_location("m")).collect()]
    assert got == [
        ("Lyon", None, "Lyon"), ("Europe", None, "Lyon"), ("Europe", None, None),
        ("France", None, "Lyon, France"), ("Asia", "Asia", "Asia"), (None, None, None),
    ]


def test_roles_and_staff(spark):
    df = spark.createDataFrame(
        [("HEAD COACH", "player", None), ("igl", "Staff", None), ("Founder, CEO", "player", None),
         (" ", " Substitute ", {"role": " awp "}), (None, None, {"role": "", "role2": "Coach"}), ("\tlurker ", None, None)],
        "role string, type string, extra map<string,string>",
    )
    role_out = E.squad_role("role", "extra")
    got = [tuple(r) for r in df.select(role_out, E.is_staff(role_out, "type"), E.is_substitute("type")).collect()]
    assert got == [
        ("HEAD COACH", True, False), ("igl", True, False), ("Founder, CEO", False, False),
        ("awp", False, True), ("Coach", True, False), ("lurker", False, False),
    ]


def test_names_links_outcomes(spark):
    df = spark.createDataFrame(
        [("", "Red_Fox"), (" ", "Red_Fox"), (None, ""), ("_Blue_Owl_", None)], "newteam string, pagename string"
    )
    assert [r[0] for r in df.select(squad_team_name("newteam", "pagename")).collect()] == ["Red Fox", "", None, "Blue Owl"]
    links = one_col(spark, ["/cs/ace", "/cs/", "ace", None])
    assert [r[0] for r in links.select(E.link_page_name("v")).collect()] == ["ace", "", None, None]
    w = spark.createDataFrame([("1", "2"), (" 1 ", "ff"), ("0", None), ("draw", "1"), ("3", "")], "w string, wo string")
    got = [tuple(r) for r in w.select(E.winner_side("w"), E.is_forfeit("wo")).collect()]
    assert got == [(1, True), (1, False), (None, False), (None, True), (None, False)]


def test_surrogate_key_matches_the_md5_rule(spark):
    import hashlib

    df = spark.createDataFrame([("Red Fox", "cs2", dt.date(2024, 4, 1))], "n string, g string, d date")
    got = df.select(natural_key_id("n", "g", "d")).first()[0]
    want = int(hashlib.md5("Red Fox\x1fcs2\x1f2024-04-01".encode()).hexdigest()[:15], 16)
    assert got == want
