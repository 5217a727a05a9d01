"""Versions, periods, table changes and published datasets, on small hand-made rows and by their laws."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from arenaloom.operators import history as H
from arenaloom.plans import history_jobs as jobs
from arenaloom.plans.loads import complete_squads
from arenaloom.plans.page_loads import ended_extracts, passed_over, teams_and_squads
from arenaloom.plans.warehouse import open_warehouse
from arenaloom.sources.raw import RAW_TABLES, Landing, read_raw, table_path
from arenaloom.sources.tables import publish_dataset
from tests.conftest import rows_of

SINCE = dt.datetime(2025, 5, 17)


def at(hour, day=1):
    return dt.datetime(2025, 3, day, hour)


def test_content_that_returns_is_a_new_version(spark):
    rows = [
        ("m", at(1), 5, "a", None), ("m", at(1), 4, "b", None),  # of one instant the lowest src_seq counts
        ("m", at(2), 1, "b", None), ("m", at(3), 1, "b", 1), ("m", at(4, day=2), 1, "b", 1), ("m", at(5, day=3), 9, "b", None),
        ("n", at(1), 1, None, None), ("n", at(2), 1, None, None),
    ]
    df = spark.createDataFrame(rows * 2, "id string, at timestamp_ntz, seq int, name string, score int")
    found = H.content_versions(df.withColumn("content", F.struct("name", "score")), ["id"], "at", "content", "seq")
    got = sorted((r.id, r.version, r.valid_from, r.valid_to, *r.content) for r in found.collect())
    assert got == [
        ("m", 1, at(1), at(3), "b", None), ("m", 2, at(3), at(5, day=3), "b", 1), ("m", 3, at(5, day=3), None, "b", None),
        ("n", 1, at(1), None, None, None),
    ]


def test_one_version_is_valid_at_any_instant(spark, data_dir):
    versions = {}
    for r in jobs.match_versions(spark, f"{data_dir}/odd").collect():
        versions.setdefault((r.game_id, r.match2id), []).append((r.version, r.valid_from, r.valid_to))
    assert len(versions) > 1000
    for periods in versions.values():
        periods.sort()
        assert [v for v, *_ in periods] == list(range(1, len(periods) + 1))
        assert [end for *_, end in periods] == [start for _, start, _ in periods[1:]] + [None]


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_periods_and_members_equal_listing_all_days(spark):
    draw = random.Random(6)
    spans = [(f"t{draw.randint(0, 2)}", f"p{draw.randint(0, 5)}", s := draw.randint(0, 200), s + draw.randint(1, 40)) for _ in range(120)]
    covered = {(t, p, d) for t, p, s, e in spans for d in range(s, e)}
    df = spark.createDataFrame([(t, p, day(s), day(e)) for t, p, s, e in spans + spans[:9]], "team string, player string, s date, e date")
    periods = H.join_periods(df, ["team", "player"], "s", "e").cache()
    rows = [(r.team, r.player, (r.s - day(0)).days, (r.e - day(0)).days) for r in periods.collect()]
    assert sorted((t, p, d) for t, p, s, e in rows for d in range(s, e)) == sorted(covered)
    assert all((t, p, s - 1) not in covered and (t, p, e) not in covered for t, p, s, e in rows)

    asked = [(f"t{t}", day(d)) for t in range(4) for d in range(-2, 245, 3)]
    found = H.members_by_day(periods, spark.createDataFrame(asked, "team string, day date"), "team", "s", "e", 30).collect()
    assert len(found) == len(asked)
    for r in found:
        d = (r.day - day(0)).days
        lasted = [d - s for t, _, s, e in rows if t == r.team and s <= d < e]
        mean = sum(lasted) / len(lasted) if lasted else None
        assert (r.members, r.newcomers) == (len(lasted), sum(x < 30 for x in lasted))
        assert r.mean_days == (None if mean is None else pytest.approx(mean))


def test_repeated_squad_rows_change_no_tenure(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/odd")
    once = jobs.squad_periods(landing.raw_squad, landing.game_config)
    twice = jobs.squad_periods(landing.raw_squad.union(landing.raw_squad), landing.game_config)
    assert once.count() > 0
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_table_changes(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "", 1), (4, "d", 1)], "id int, name string, n int")
    after = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, None, 1), (5, "e", 1)], "id int, name string, n int")
    found = sorted(tuple(r) for r in H.table_changes(before, after, ["id"]).collect())
    assert found == [(2, "changed", ["n", "name"]), (3, "changed", ["name"]), (4, "removed", []), (5, "added", [])]
    ignored = H.table_changes(before, after, ["id"], ignore=["name"]).collect()
    assert sorted((r.id, r.change) for r in ignored) == [(2, "changed"), (4, "removed"), (5, "added")]


def test_refresh_changes_equal_two_separate_loads(spark, data_dir, tmp_path):
    root, earlier = f"{data_dir}/sf0.001", str(tmp_path)
    for name in RAW_TABLES:
        df = read_raw(spark, root, name)
        df = df.where(F.col("fetched_at") < F.lit(SINCE)) if "fetched_at" in df.columns else df
        df.write.parquet(table_path(earlier, name))
    found = {(r.table_name, r.row_key): (r.change, r.changed_columns) for r in jobs.refresh_changes(spark, root, SINCE).collect()}
    expected, growth = {}, {}
    for table, (keys, ignored) in jobs.COMPARED_TABLES.items():
        old, new = ({"|".join(str(r[k]) for k in keys): r for r in open_warehouse(spark, x).table(table).collect()} for x in (earlier, root))
        growth[table] = len(new) - len(old)
        for key in old.keys() | new.keys():
            if not (key in old and key in new):
                expected[table, key] = ("added" if key in new else "removed", [])
            elif unequal := sorted(c for c in new[key].asDict() if c not in ignored and old[key][c] != new[key][c]):
                expected[table, key] = ("changed", unequal)
    assert found == expected
    assert {change for change, _ in found.values()} >= {"added", "changed"}
    for table, more in growth.items():
        changes = [change for (t, _), (change, _) in found.items() if t == table]
        assert changes.count("added") - changes.count("removed") == more


def test_publishing_again_replaces_the_dataset(spark, tmp_path):
    path = str(tmp_path / "set")
    schema = "id int, game string, year int"
    publish_dataset(spark.createDataFrame([(1, "1", 2020), (2, "b", 2021)], schema), path, ["game", "year"])
    again = spark.createDataFrame([(3, "1", 2021), (4, "c", 2021)], schema)
    for _ in range(2):
        found = publish_dataset(again, path, ["game", "year"])
        assert sorted(map(tuple, found.collect())) == [(3, "1", 2021), (4, "c", 2021)]
    assert {p.name for p in (tmp_path / "set").iterdir() if p.is_dir()} == {"game=1", "game=c"}
    assert publish_dataset(again.limit(0), path, ["game", "year"]).count() == 0


def page(extract, endpoint, offset, hour, records, limit=2):
    """A landed response page; the records are made up for this test."""
    return (extract, endpoint, "counterstrike", offset, limit, at(hour), json.dumps({"result": records}))


def test_an_incomplete_squad_extract_changes_no_row(spark, data_dir):
    games = read_raw(spark, f"{data_dir}/sf0.001", "game_config")

    def member(team, player, status="active"):
        return {"pagename": team, "id": player, "status": status}

    pages = [
        page(1, "squadplayer", 0, 1, [member("Red_Foxes", "old"), member("Blue_Owls", "x")]),
        page(1, "squadplayer", 2, 1, []),
        page(2, "squadplayer", 0, 2, [member("Red_Foxes", "b"), member("Red_Foxes", "a")]),
        page(2, "squadplayer", 2, 2, [member("Red_Foxes", "gone", "former")]),
        page(3, "team", 0, 3, [{"name": "Red Foxes", "status": "active", "region": "EU"}, {"name": "Red Foxes", "status": "active"}]),
    ]
    broken = [page(4, "squadplayer", 0, 9, [member("Red_Foxes", "z"), member("Grey_Cats", "z")])]  # a full page, and nothing after it

    def result(rows):
        df = rows_of(spark, "landed_pages", rows)
        teams = {r.team_name: (r.region, r.players) for r in teams_and_squads(df, games).collect()}
        return teams, [r.extract_id for r in passed_over(df, games).collect()]

    expected = {"Red Foxes": ("EU", ["a", "b"]), "Blue Owls": (None, [])}
    assert result(pages) == (expected, [])
    assert result(pages + broken) == (expected, [4])
    empty = [page(5, "squadplayer", 0, 10, [])]  # complete without a record: nobody is left
    assert result(pages + empty)[0] == {"Red Foxes": ("EU", []), "Blue Owls": (None, [])}


def test_pools_do_not_depend_on_sides_or_repeats(spark):
    rows = [("a", "g", 3, 2), ("b", "g", 2, 5), ("c", "g", 7, 7), ("d", "g", 9, 8), ("e", "g", 8, 9)]
    schema = "series_lp_matchid string, game_id string, team1_id bigint, team2_id bigint"
    found = {r.team_id: tuple(r)[2:] for r in jobs.pools(spark.createDataFrame(rows, schema)).collect()}
    assert found == {2: (2, 3, 2), 3: (2, 3, 2), 5: (2, 3, 2), 7: (7, 1, 1), 8: (8, 2, 2), 9: (8, 2, 2)}
    turned = [(i, g, b, a) for i, g, a, b in [*rows, ("f", *rows[0][1:])]]
    assert {r.team_id: r.pool_id for r in jobs.pools(spark.createDataFrame(turned, schema)).collect()} == {t: p[0] for t, p in found.items()}


def test_rosters_follow_the_extract_that_ended_last(spark, data_dir):
    games = read_raw(spark, f"{data_dir}/sf0.001", "game_config")
    full, short = [{"id": "a"}, {"id": "b"}], [{"id": "a"}]
    for late, expected in ((full, False), (short, True)):  # a full page with nothing after it is a fetch that broke off
        rows = rows_of(spark, "landed_pages", [page(9, "squadplayer", 0, 1, short if late is full else full), page(2, "squadplayer", 0, 5, late)])
        complete = complete_squads(ended_extracts(rows, games)[0], games)
        assert ("cs2" in {r.game_id for r in complete.collect()}) == expected
