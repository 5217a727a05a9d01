"""New records in a landing folder reach the warehouse; an unchanged landing is read from what is written."""

import shutil

from pyspark.sql import functions as F

from arenaloom.functions.dates import parse_day, parse_instant
from arenaloom.plans import loads as L
from arenaloom.plans import warehouse_jobs as wj
from arenaloom.plans.warehouse import open_warehouse, warehouse_dir
from arenaloom.sources.raw import read_raw


def test_changed_tables_are_loaded_again(spark, data_dir, tmp_path):
    root = tmp_path / "landing"
    shutil.copytree(f"{data_dir}/sf0.001", root)
    (root / "raw_teams.parquet").chmod(0o644)
    first = open_warehouse(spark, str(root))
    teams = wj.load_teams(spark, str(root)).count()
    assert open_warehouse(spark, str(root)).path == first.path

    shutil.copyfile(f"{data_dir}/sf0.01/raw_teams.parquet", root / "raw_teams.parquet")
    assert warehouse_dir(spark, str(root)) != first.path
    assert wj.load_teams(spark, str(root)).count() > teams

    summary = {(r.endpoint, r.game_id): r for r in wj.load_summary(spark, str(root)).collect()}
    assert summary["match", None].written == wj.load_match_series(spark, str(root)).count()
    for r in summary.values():
        assert r.fetched == r.filtered + r.rejected + r.folded + r.written


def test_incomplete_squads_wipe_no_rosters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    squad, games = read_raw(spark, root, "raw_squad"), read_raw(spark, root, "game_config")
    none = spark.createDataFrame([], "game_id string")
    teams = L.load_teams(read_raw(spark, root, "raw_teams"), games)
    players = L.load_players(read_raw(spark, root, "raw_players"), games)
    teams, players, full = L.load_rosters(squad, games, teams, players)
    part = squad.where("src_seq % 2 = 0")
    *_, kept = L.load_rosters(part, games, teams, players, full, complete_games=none)
    assert kept.count() == kept.select("roster_id").distinct().count() == full.count()
    *_, replaced = L.load_rosters(part, games, teams, players, full)
    assert replaced.count() < full.count()


def test_text_after_a_date_gives_null(spark):
    rows = spark.createDataFrame([("2024-03-31\n",), ("2024-03-31 10:00\n",), ("2024-03-31",)], "d string")
    found = rows.select(parse_day("d").alias("day"), parse_instant("d").alias("instant")).where(F.col("day").isNotNull() | F.col("instant").isNotNull())
    assert found.count() == 1
