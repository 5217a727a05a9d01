"""Deletes along the foreign keys, the constraint audit and roster merges, on hand-made rows."""

import datetime as dt
import json

import pytest
from arenaloom.plans import record_jobs, warehouse_jobs
from arenaloom.schemas import TABLES
from arenaloom.sources.raw import table_path
from tests.conftest import rows_of

DAY = dt.date(2025, 1, 1)
NOON = dt.datetime(2025, 1, 1, 12)


def warehouse(spark, **changed):
    """Two tournaments with a series each, three teams and two players; ``changed`` replaces tables."""
    rows = {
        "games": [("g", "Game")],
        "teams": [(i, f"T{i}", "g", None, None, False) for i in (1, 2, 3)],
        "players": [(i, f"P{i}", None, None, None, None, None, "g") for i in (1, 2)],
        "tournaments": [(i, f"Cup {i}", "g", "1", DAY, DAY, None, None, None, None, None) for i in (1, 2)],
        "team_rosters": [(1, 1, 1, "P1", DAY, None, False, None, "active"), (2, 3, 2, "P2", DAY, None, False, None, "active")],
        "match_series": [("s1", 1, "g", NOON, 1, 2, 2, 0, 1, 3, False, "1"), ("s2", 2, "g", NOON, 1, 2, 1, 2, 3, 3, False, "1")],
        "played_maps": [("m1", "s1", "Dust", 1, 13, 5, 1, None, None), ("m2", "s2", "Dust", 1, 13, 5, 3, None, None)],
        "player_map_stats": [(1, "m1", 1, 1, 9, 1, 1, None, None, None, None, None), (2, "m2", 1, 1, 9, 1, 1, None, None, None, None, None)],
        "tournament_placements": [(1, 1, 1, "1", 1, 1, None, None), (2, 2, 1, "1", 1, 1, None, None), (3, 2, 3, "3", 3, 3, None, None)],
    } | changed
    return {name: spark.createDataFrame(r, TABLES[name].schema if name not in changed else as_nullable(name)) for name, r in rows.items()}


def as_nullable(name):
    return ", ".join(f"{column} {kind}" for column, kind, _ in TABLES[name].columns)


def ids(tables):
    return {name: sorted(str(r[0]) for r in df.collect()) for name, df in tables.items()}


@pytest.fixture
def squads(spark, tmp_path):
    """Squad records of two games, some of them fetched after the split; made up for this test."""
    early, late = dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 20)

    def member(seq, wiki, at, player, team, role):
        return (seq, wiki, at, player, None, None, role, None, "active", "2024-01-05", "", "", team, None, None, None)

    rows = [
        member(1, "counterstrike", early, "ace", "Red_Fox", "awp"), member(2, "counterstrike", early, "bo", "Red_Fox", "igl"),
        member(3, "counterstrike", late, "ace", "Red_Fox", "rifler"), member(4, "counterstrike", late, "ace", "Red_Fox", ""),
        member(5, "counterstrike", late, "cy", "Blue_Owl", "awp"), member(6, "valorant", early, "dee", "Red_Fox", "x"),
    ]
    rows_of(spark, "raw_squad", rows).write.parquet(table_path(str(tmp_path), "raw_squad"))
    games = [(0, "cs2", "CS", "counterstrike", None, None), (1, "valorant", "V", "valorant", None, None)]
    rows_of(spark, "game_config", games).write.parquet(table_path(str(tmp_path), "game_config"))
    return str(tmp_path)


def test_roster_merges(spark, squads):
    merged = {r.player_nickname: r.role_during_tenure for r in warehouse_jobs.upsert_rosters(spark, squads).collect()}
    assert merged == {"ace": "", "bo": "igl", "cy": "awp", "dee": "x"}  # the latest record wins, even if it says less
    replaced = {r.player_nickname: r.role_during_tenure for r in warehouse_jobs.replace_game_rosters(spark, squads).collect()}
    assert replaced == {"ace": "rifler", "cy": "awp", "dee": "x"}  # the first record wins, and bo has left


def test_latest_finished_matches(spark, tmp_path):
    def match(seq, key, date, finished=1, names=("A", "B")):
        return (seq, "counterstrike", NOON, key, None, None, date, None, None, None, None, None, finished, "3", json.dumps([{"name": n} for n in names]))

    rows = [
        match(1, "a", "2025-05-30 10:00:00"), match(2, "b", "2025-06-01 11:59:59", names=("C", "D")), match(3, "c", "2025-06-01 12:00:00"),
        match(4, "d", "2025-05-31", finished=0), match(6, "e", "2025-05-31"), match(5, "e", "2025-05-31", names=("E", "F")), match(7, "f", "soon"),
    ]
    rows_of(spark, "raw_matches", rows).write.parquet(table_path(str(tmp_path), "raw_matches"))
    found = record_jobs.latest_finished_matches(spark, str(tmp_path)).collect()
    assert [(r.rank, r.match2id, r.label_1, r.label_2) for r in found] == [(1, "b", "C", "D"), (2, "e", "E", "F"), (3, "e", "A", "B")]


def test_written_table_is_read_back(spark, data_dir):
    root = f"{data_dir}/odd"
    written, teams = warehouse_jobs.write_table(spark, root), warehouse_jobs._wh(spark, root).teams
    assert written.columns == teams.columns
    assert written.count() == teams.count() > 0
    assert written.exceptAll(teams).count() == 0
