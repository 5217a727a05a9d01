"""The streamed series follow teams and tournaments that land after the matches."""

import pytest
from pyspark.sql import functions as F

from arenaloom.plans.warehouse import open_warehouse
from arenaloom.sources.raw import RAW_TABLES, read_raw, table_path
from arenaloom.streaming.series_stream import stream_match_series


@pytest.fixture
def root(spark, data_dir, tmp_path):
    """A landing with half of the teams, squads and tournaments."""
    for name in RAW_TABLES:
        land(spark, data_dir, str(tmp_path), name, 2 if name in ("raw_teams", "raw_squad", "raw_tournaments") else 1)
    return str(tmp_path)


def land(spark, data_dir, root, name, one_of):
    df = read_raw(spark, f"{data_dir}/sf0.001", name)
    df.where(F.xxhash64(df.columns[0]) % one_of == 0).write.mode("overwrite").parquet(table_path(root, name))


def test_stream_equals_batch_after_new_teams_land(spark, data_dir, root):
    first = stream_match_series(spark, root)
    few = first.count()
    assert first.exceptAll(open_warehouse(spark, root).match_series).count() == 0
    for name in ("raw_teams", "raw_squad", "raw_tournaments"):
        land(spark, data_dir, root, name, 1)
    for _ in range(2):  # the second run finds nothing new
        streamed, batch = stream_match_series(spark, root), open_warehouse(spark, root).match_series
        assert streamed.count() == batch.count() > few
        assert streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0
