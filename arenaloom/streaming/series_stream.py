"""Keep ``match_series`` current while landed match records arrive as a stream.

Each micro-batch is validated and resolved against the static dimension tables
(teams, tournaments, game settings), then merged into the stored series with the
same winner rule as the batch load: per match id the accepted row of the highest
game_order and, within it, the lowest ``src_seq`` wins.  Because that rule is a
minimum over all rows ever seen, the final table does not depend on how the stream
was cut into batches, and a late batch can replace a stored series.

Storage: batch ``n`` writes only its own winners per match id to ``<target>/delta/b=<n>``,
so a batch costs as much as its input, not as much as the table.  Every
``compact_every`` batches the table is compacted into ``<target>/base/v=<n>`` (the newest
base merged with the deltas after it).  The current table is the newest base merged
with the deltas after it, at most ``compact_every`` of them.  The minimum is
associative, so base plus deltas equals the table merged batch by batch.

Matches are kept as parsed in ``<target>/prepared/b=<n>``, rejected ones too.  When teams or tournaments have
changed since the last run, the matches that name one of these are resolved again before the stream goes
on, so the table always equals a batch load with the current teams and tournaments.

Exactly-once output: Spark's checkpoint records which batches committed; a batch
replayed after a restart rewrites the same delta (and base) folders with the same
rows, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions.text import strip
from arenaloom.operators import merge as M
from arenaloom.operators.resolve import SERIES_COLUMNS, label_candidates, prepare_matches, validate_matches
from arenaloom.session import path_exists
from arenaloom.sources.tables import conform_table

STATE_COLUMNS = SERIES_COLUMNS + ["game_order", "src_seq"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the complete ``<prefix>=<n>`` sub-folders of ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            out.append(int(name[len(prefix) + 1:]))
    return sorted(out)


def latest_state(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame | None:
    """The merged series state from every batch, or from those up to ``upto``.

    Reads the newest base and the deltas after it.  With ``upto`` only bases of earlier batches
    count, so a replayed batch never reads the base that it writes.
    """
    bases = [v for v in committed_versions(spark, f"{target}/base", "v") if upto is None or v < upto]
    base = bases[-1] if bases else -1
    deltas = [
        b for b in committed_versions(spark, f"{target}/delta", "b") if b > base and (upto is None or b <= upto)
    ]
    paths = ([f"{target}/base/v={base}"] if bases else []) + [f"{target}/delta/b={b}" for b in deltas]
    if not paths:
        return None
    parts = [spark.read.parquet(p) for p in paths]
    if len(parts) == 1:
        return parts[0]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return merge_state(None, rows)


def accepted_state_rows(normalized: DataFrame) -> DataFrame:
    ok = normalized.where(F.col("reject_reason").isNull()).withColumnRenamed("match2id", "series_lp_matchid")
    return ok.select(*STATE_COLUMNS)


def merge_state(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Winner per match id over stored and incoming rows (highest game_order, lowest src_seq)."""
    rows = incoming if stored is None else stored.select(*STATE_COLUMNS).unionByName(incoming)
    rows = rows.withColumn("_neg_order", -F.col("game_order"))
    return M.keep_first(rows, ["series_lp_matchid"], ["_neg_order", "src_seq"]).drop("_neg_order")


def changed_names(old: DataFrame, new: DataFrame, name: str, *columns: str) -> DataFrame:
    """Names (game_id, ``name``) with a row that only one of two tables has, judged by ``columns``."""
    both = [df.select("game_id", name, *columns) for df in (old, new)]
    return both[0].subtract(both[1]).union(both[1].subtract(both[0])).select("game_id", F.col(name).alias("name")).distinct()


def resolve_again(spark: SparkSession, target: str, changed_teams: DataFrame, changed_tournaments: DataFrame,
                  teams: DataFrame, tournaments: DataFrame) -> None:
    """Resolve the stored matches that name a changed team or tournament again, and correct the series.

    All records of such a match id are judged anew, as another one may win now.  The result becomes the newest
    base; if the run stops before that is complete, the older base and the deltas still give the state before.
    """
    batches = committed_versions(spark, f"{target}/prepared", "b")
    if not batches or (changed_teams.isEmpty() and changed_tournaments.isEmpty()):
        return
    prepared = spark.read.parquet(*[f"{target}/prepared/b={b}" for b in batches]).withColumn("_id", strip("match2id"))
    by_team = prepared.select("_id", "game_id", F.explode(F.array("name_1", "name_2")).alias("name")).join(
        changed_teams, ["game_id", "name"], "left_semi"
    )
    labels = label_candidates(prepared).withColumnRenamed("candidate", "name")
    labels = labels.join(changed_tournaments, "name").select("game_id", "label").distinct()
    by_label = prepared.join(labels, ["game_id", "label"], "left_semi")
    ids = by_team.select("_id").union(by_label.select("_id")).distinct()
    judged = validate_matches(prepared.join(ids, "_id", "left_semi").drop("_id"), teams, tournaments)
    winners = merge_state(None, accepted_state_rows(judged))
    kept = latest_state(spark, target).join(ids, F.col("series_lp_matchid") == F.col("_id"), "left_anti")
    # Checkpointed first, since the newest base may be the one that is replaced.
    state = kept.select(*STATE_COLUMNS).unionByName(winners.select(*STATE_COLUMNS)).checkpoint()
    state.write.mode("overwrite").parquet(f"{target}/base/v={batches[-1]}")


def start_match_series_stream(
    spark: SparkSession,
    source: str,
    game_config: DataFrame,
    teams: DataFrame,
    tournaments: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    as_of: _dt.datetime = settings.AS_OF_INSTANT,
    available_now: bool = True,
    compact_every: int = 16,
):
    """Start the stream over landed match files under ``source``; returns the StreamingQuery.

    ``teams`` and ``tournaments`` should be read from written tables, so every batch joins
    against a stable snapshot.  Each batch writes its winners as a delta; every
    ``compact_every`` batches the state is compacted into a new base.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    p, fs = _fs(spark, source)
    if fs.getFileStatus(p).isDirectory():
        stream = reader.parquet(source)
    else:
        # A single landed file: watch its folder for that file name.
        stream = reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = f"{target}/prepared/b={batch_id}"
        prepare_matches(batch, game_config, as_of).write.mode("overwrite").parquet(parsed)
        nm = validate_matches(spark.read.parquet(parsed), teams, tournaments)
        merge_state(None, accepted_state_rows(nm)).write.mode("overwrite").parquet(f"{target}/delta/b={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            state = latest_state(spark, target, upto=batch_id)
            if state is not None:
                state.write.mode("overwrite").parquet(f"{target}/base/v={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_match_series(spark: SparkSession, target: str) -> DataFrame:
    """The match_series table as of the newest complete batch (empty before the first)."""
    state = latest_state(spark, target)
    if state is None:
        return spark.createDataFrame([], conform_table(spark.createDataFrame([], "series_lp_matchid string"), "match_series").schema)
    return conform_table(state, "match_series")


def daily_series(series: DataFrame) -> DataFrame:
    """Series per game and UTC day of the series date."""
    return series.groupBy("game_id", F.to_date("series_date").alias("day")).agg(F.count(F.lit(1)).alias("series"))


def stream_match_series(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed match records of ``root`` into match_series and return the table.

    Teams and tournaments come from the root's refreshed warehouse.  The stream's state and output have a
    folder of their own that outlives a refresh, so calling this again resumes from the checkpoint.
    Matches that name a team or tournament which has changed since then are resolved again first.
    """
    from arenaloom.plans.warehouse import Warehouse, open_warehouse, stream_dir
    from arenaloom.sources.raw import read_raw, table_path

    wh = open_warehouse(spark, root)
    folder = stream_dir(spark, root)
    target = f"{folder}/match_series"
    resolved_with = f"{folder}/resolved_with"  # names the warehouse whose teams and tournaments the series agree with
    if path_exists(spark, f"{resolved_with}/_SUCCESS"):
        old = Warehouse(spark, spark.read.text(resolved_with).first()[0])
        if old.path != wh.path:
            teams = changed_names(old.teams, wh.teams, "team_name", "team_id")
            tournaments = changed_names(old.tournaments, wh.tournaments, "tournament_name", "tournament_id", "start_date", "end_date")
            resolve_again(spark, target, teams, tournaments, wh.teams, wh.tournaments)
    spark.createDataFrame([(wh.path,)], "path string").coalesce(1).write.mode("overwrite").text(resolved_with)
    q = start_match_series_stream(
        spark,
        table_path(root, "raw_matches"),
        read_raw(spark, root, "game_config"),
        wh.teams,
        wh.tournaments,
        target,
        f"{folder}/_checkpoint",
    )
    q.awaitTermination()
    return current_match_series(spark, target)


def daily_series_stream(spark: SparkSession, root: str) -> DataFrame:
    """Accepted series per game and UTC day, from the streamed match_series."""
    return daily_series(stream_match_series(spark, root))
