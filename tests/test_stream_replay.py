"""A batch that compacted the table but never committed can run again."""

import os

from arenaloom.plans.warehouse import refresh_warehouse
from arenaloom.sources.raw import read_raw
from arenaloom.streaming.series_stream import current_match_series, start_match_series_stream


def test_compaction_batch_is_replayed(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    wh = refresh_warehouse(spark, root, target=str(tmp_path / "wh"))
    matches = read_raw(spark, root, "raw_matches")
    matches.repartition(4, "src_seq").write.parquet(str(tmp_path / "landing"))

    def run():
        start_match_series_stream(
            spark, str(tmp_path / "landing"), read_raw(spark, root, "game_config"), wh.teams, wh.tournaments,
            str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_batch=1, compact_every=1,
        ).awaitTermination()

    run()
    commits = tmp_path / "checkpoint" / "commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    run()
    streamed = current_match_series(spark, str(tmp_path / "out"))
    assert streamed.exceptAll(wh.match_series).count() == 0 and wh.match_series.exceptAll(streamed).count() == 0
