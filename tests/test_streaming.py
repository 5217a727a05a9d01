"""The streamed match_series equals the batch load, whatever the batch boundaries, and a
restart from the checkpoint neither loses nor repeats anything."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arenaloom.plans.warehouse import refresh_warehouse
from arenaloom.sources.raw import read_raw
from arenaloom.streaming.series_stream import current_match_series, daily_series, start_match_series_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts,compact_every", [(1, 16), (4, 16), (5, 2)])
def test_stream_equals_batch(spark, data_dir, tmp_path, parts, compact_every):
    root = f"{data_dir}/sf0.001"
    wh = refresh_warehouse(spark, root, target=str(tmp_path / "wh"))
    # Land the match records as several files in fetched_at order, one file per batch.
    src = tmp_path / "landing"
    m = read_raw(spark, root, "raw_matches")
    ranked = m.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "src_seq")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(str(src / f"part={p:03d}_data"))
    files = sorted(str(f) for f in src.glob("*/*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    gc = read_raw(spark, root, "game_config")
    # Files land in two waves; the stream stops after each and restarts from its checkpoint,
    # and a last restart finds nothing new.
    half = (len(files) + 1) // 2
    for wave in (files[:half], files[half:], []):
        for f in wave:
            i = files.index(f)
            dst = flat / f"batch-{i:03d}.parquet"
            shutil.copyfile(f, dst)
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        q = start_match_series_stream(spark, str(flat), gc, wh.teams, wh.tournaments, target, checkpoint,
                                      files_per_batch=1, compact_every=compact_every)
        q.awaitTermination()
    streamed = current_match_series(spark, target)
    assert _same(streamed, wh.match_series)
    if compact_every == 2:
        # batches 0-4: bases after batches 1 and 3; every batch wrote its own delta
        assert sorted(os.listdir(f"{target}/base")) == ["v=1", "v=3"]
        assert len([d for d in os.listdir(f"{target}/delta") if d.startswith("b=")]) == parts
    days = daily_series(streamed)
    assert days.agg(F.sum("series")).first()[0] == wh.match_series.count()
