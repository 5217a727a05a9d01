"""The match queue against loading everything anew after each day."""

import datetime as dt

from pyspark.sql import functions as F

from arenaloom.operators.resolve import normalize_matches
from arenaloom.plans import loads as L
from arenaloom.plans.match_queue import WAITING, MatchQueue
from arenaloom.sources.raw import Landing, read_raw, table_path

TABLES = ["raw_matches", "raw_teams", "raw_squad", "raw_tournaments"]
DAYS = [dt.date(2025, 5, n) for n in (1, 2, 3, 4)]


def landing_in_four_days(spark, data_dir, root):
    """The odd tables with their landing times moved, so that many matches land before their names."""
    read_raw(spark, f"{data_dir}/odd", "game_config").write.parquet(table_path(root, "game_config"))
    for name in TABLES:
        day = F.pmod(F.xxhash64("src_seq", F.lit(name)), F.lit(4)).cast("int") + 1
        moved = F.make_timestamp_ntz(F.lit(2025), F.lit(5), day, F.lit(9), F.lit(0), F.lit(0))
        read_raw(spark, f"{data_dir}/odd", name).withColumn("fetched_at", moved).write.parquet(table_path(root, name))


def load_until(spark, root, day):
    """Reject reasons by record, and the series, of a full load of what has landed by the end of ``day``."""
    landing = Landing(spark, root, before=dt.datetime.combine(day, dt.time()) + dt.timedelta(1))
    games = landing.game_config
    squad = L.squad_team_upserts(L.normalize_squad(landing.raw_squad, games)).select("team_name", "game_id")
    names = L.load_teams(landing.raw_teams, games).select("team_name", "game_id").union(squad).distinct()
    teams = names.withColumn("team_id", L.natural_key_id("team_name", "game_id"))
    judged = normalize_matches(landing.raw_matches, games, teams, L.load_tournaments(landing.raw_tournaments, games)).checkpoint()
    return judged, {r.series_lp_matchid: r for r in L.series_from_normalized(judged).collect()}


def test_queue_and_series_equal_full_loads_of_each_day(spark, data_dir, tmp_path):
    root = str(tmp_path / "landing")
    landing_in_four_days(spark, data_dir, root)
    queue = MatchQueue(spark, str(tmp_path / "state"), buckets=4)
    expected = {}
    for day in DAYS:
        judged, series = load_until(spark, root, day)
        for r in judged.select("src_seq", "reject_reason", F.to_date("fetched_at").alias("day")).distinct().collect():
            if r.day == day and r.reject_reason in WAITING:
                expected[r.src_seq] = [day, r.reject_reason, None, r.reject_reason]
            elif r.src_seq in expected:
                expected[r.src_seq][3] = r.reject_reason
                if r.reject_reason is None and expected[r.src_seq][2] is None:
                    expected[r.src_seq][2] = day
        if day != DAYS[1]:  # two days land at once
            queue.land(Landing(spark, root, before=dt.datetime.combine(day, dt.time()) + dt.timedelta(1)))
            assert {r.series_lp_matchid: r for r in queue.series().collect()} == series
    found = {r.src_seq: [r.landing_day, r.first_reason, r.accepted_day, r.last_reason] for r in queue.queue().collect()}
    assert found == expected
    assert len({tuple(map(str, x[1:3])) for x in found.values()}) > 4

    other = MatchQueue(spark, str(tmp_path / "at once"), buckets=4)
    other.land(Landing(spark, root))
    assert {r.series_lp_matchid: r for r in other.series().collect()} == series
    assert sorted(map(str, other.queue().collect())) == sorted(map(str, queue.queue().collect()))


def test_each_day_writes_only_what_it_changes(spark, data_dir, tmp_path):
    root = str(tmp_path / "landing")
    landing_in_four_days(spark, data_dir, root)
    queue = MatchQueue(spark, str(tmp_path / "state"), buckets=4)
    queue.land(Landing(spark, root))
    before = {}
    for day in DAYS:
        series = load_until(spark, root, day)[1]
        assert {r.series_lp_matchid: r for r in queue.series_on(day).collect()} == series
        written = {r.series_lp_matchid for r in queue.changes().where(F.col("landing_day") == F.lit(day)).collect()}
        assert written == {m for m in before.keys() | series.keys() if before.get(m) != series.get(m)}
        before = series
