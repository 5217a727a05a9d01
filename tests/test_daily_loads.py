"""Daily loads against full loads of everything landed so far."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arenaloom.plans import daily_loads as D
from arenaloom.plans import loads as L
from arenaloom.sources.raw import read_raw
from tests.conftest import rows_of

LOADS = {"teams": L.load_teams, "players": L.load_players, "tournaments": L.load_tournaments}


@pytest.fixture(scope="module")
def games(spark, data_dir):
    return read_raw(spark, f"{data_dir}/odd", "game_config")


def in_few_days(spark, data_dir, feed):
    """Landed records with their landing times moved to three days."""
    moved = F.make_timestamp_ntz(F.lit(2025), F.lit(5), F.dayofmonth("fetched_at") % 3 + 1, F.lit(9), F.lit(0), F.lit(0))
    return read_raw(spark, f"{data_dir}/odd", feed.raw).withColumn("fetched_at", moved).checkpoint()


def files(folder):
    return {e.path: e.stat().st_mtime_ns for d in os.scandir(folder) if d.is_dir() for e in os.scandir(d) if e.name.endswith(".parquet")}


@pytest.mark.parametrize("feed", D.FEEDS, ids=lambda f: f.table)
def test_each_day_equals_a_full_load(spark, data_dir, games, tmp_path, feed):
    raw = in_few_days(spark, data_dir, feed)
    table = D.DailyTable(spark, str(tmp_path / "a"), feed, games, buckets=8)
    before = {}
    for day in sorted(D.landing_days(raw, games)):
        landed = raw.where(F.to_date("fetched_at") <= F.lit(day))
        table.land_days(landed)
        after = {r[feed.id_col]: r for r in LOADS[feed.table](landed, games).collect()}
        assert {r[feed.id_col]: r for r in table.read().collect()} == after
        report = table.report().where(F.col("landing_day") == F.lit(day)).first()
        changed = sum(before[k] != after[k] for k in before)
        assert (report.added, report.changed, report.stored) == (len(after) - len(before), changed, len(after))
        before = after

    table.land_days(raw)  # nothing new has landed
    table._merge(day, range(8), {g: tuple(b) for g, b in report.bounds.items()})  # the last day once more
    assert {r[feed.id_col]: r for r in table.read().collect()} == before

    other = D.DailyTable(spark, str(tmp_path / "b"), feed, games, buckets=8)
    other.land_days(raw, order=lambda days: sorted(days, reverse=True))
    assert {r[feed.id_col]: r for r in other.read().collect()} == before


def test_a_day_leaves_other_files_alone(spark, games, tmp_path):
    feed = D.FEEDS[0]

    def landed(*rows):
        return rows_of(spark, "raw_teams", [
            (seq, "counterstrike", dt.datetime(2025, 5, day, 10), "p", name, region, "active", None) for seq, day, name, region in rows
        ])

    first = [(i, 1, f"Team {i}", "EU") for i in range(40)]
    table = D.DailyTable(spark, str(tmp_path), feed, games, buckets=8)
    table.land_days(landed(*first))
    written = files(tmp_path / "teams")
    second = [(100, 2, "Team 3", "Asia"), (101, 2, "Team 5", "EU")]  # the second changes nothing but its src_seq
    table.land_days(landed(*first, *second))
    now = files(tmp_path / "teams")
    assert len(written) > 4
    assert len(written.items() - now.items()) == len(now.items() - written.items()) == 1
    third = [(50, 3, "Team 5", "Africa")]  # lands later but is older in source order
    table.land_days(landed(*first, *second, *third))
    assert files(tmp_path / "teams") == now
    assert {r.team_name: r.region for r in table.read().collect()}["Team 5"] == "EU"
