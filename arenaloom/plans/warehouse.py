"""The warehouse refresh: game settings -> teams -> players -> tournaments -> rosters -> series.

Each step reads the tables written by the steps before it and writes its own outputs
as Parquet.  Writing between steps cuts the lineage (a lost executor re-runs one step,
not the whole chain) and keeps every plan small.

* Resume: a step whose outputs all carry a ``_SUCCESS`` marker is skipped, so a run that
  stopped part-way continues where it left off; an interrupted write has no marker and
  is simply redone (writes overwrite, so nothing is duplicated).
* Idempotence: outputs depend only on the inputs, so running twice gives the same tables.
* Location: under the shared folder named by ``spark.checkpoint.dir``, in a directory
  keyed by the landed files (path, size and time of change), the ``as_of`` instants and the
  library code, so a changed input or library never reuses stale tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arenaloom import settings
from arenaloom.operators.resolve import prepare_matches, validate_matches
from arenaloom.plans import loads as L
from arenaloom.plans.page_loads import ended_extracts
from arenaloom.sources.raw import RAW_TABLES, Landing, table_path
from arenaloom.schemas import TABLES
from arenaloom.session import path_exists, shared_dir
from arenaloom.sources.tables import read_table

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("games", "teams", "players", "tournaments", "team_rosters", "match_series")


def _code_fingerprint() -> str:
    h = hashlib.md5()
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, dirnames, filenames in sorted(os.walk(pkg)):
        dirnames.sort()
        for f in sorted(filenames):
            if f.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()


def _is_local_path(root: str) -> bool:
    return "://" not in root or root.startswith("file:")


def landed_files(spark: SparkSession, root: str) -> list[str]:
    """Path, size and time of change of every file of the landed tables, in order."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def stream_dir(spark: SparkSession, root: str) -> str:
    """Folder of the stream that follows ``root``: it stays when files land, so the stream resumes."""
    src = os.path.abspath(root) if _is_local_path(root) else root
    key = f"{src}|{_code_fingerprint()}"
    return f"{shared_dir(spark)}/arenaloom-stream/{hashlib.md5(key.encode()).hexdigest()[:16]}"


def published_dir(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a dataset made from ``root``: the same each time, so that publishing again replaces it."""
    src = os.path.abspath(root) if _is_local_path(root) else root
    return f"{shared_dir(spark)}/arenaloom-published/{hashlib.md5(src.encode()).hexdigest()[:16]}/{name}"


def warehouse_dir(
    spark: SparkSession,
    root: str,
    as_of_day: _dt.date = settings.AS_OF_DAY,
    as_of: _dt.datetime = settings.AS_OF_INSTANT,
    landed_before: _dt.datetime | None = None,
) -> str:
    """Output folder of a refresh of ``root``: another one once any landed file has changed."""
    times = [as_of_day.isoformat(), as_of.isoformat(), *([landed_before.isoformat()] if landed_before else [])]
    key = "|".join([*landed_files(spark, root), *times, _code_fingerprint()])
    return f"{shared_dir(spark)}/arenaloom-warehouse/{hashlib.md5(key.encode()).hexdigest()[:16]}"


def _done(spark: SparkSession, target: str, names: list[str]) -> bool:
    return all(path_exists(spark, f"{target}/{n}/_SUCCESS") for n in names)


@dataclass
class Warehouse:
    """Tables of one refresh, read back from their written location."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{name}", name if name in TABLES else None)

    def tables(self) -> dict[str, DataFrame]:
        """All nine warehouse tables by name."""
        return {n: self.table(n) for n in TABLES}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    previous: str | None = None,
    as_of_day: _dt.date = settings.AS_OF_DAY,
    as_of: _dt.datetime = settings.AS_OF_INSTANT,
    landed_before: _dt.datetime | None = None,
) -> Warehouse:
    """Run the whole load in order and write the warehouse tables under ``target``.

    ``previous`` is an earlier warehouse folder to merge into (its tables are the stored
    state); by default every table starts empty.  ``landed_before`` loads only the records
    fetched before that instant, as the warehouse stood then; maps and placements, which
    don't say when they were fetched, are left out of it.  Returns the written warehouse.
    """
    target = target or warehouse_dir(spark, root, as_of_day, as_of, landed_before)
    raw = Landing(spark, root, landed_before)
    prev = Warehouse(spark, previous) if previous else None

    def stored(name: str) -> DataFrame | None:
        return prev.table(name) if prev is not None else None

    def out(name: str) -> DataFrame:
        return read_table(spark, f"{target}/{name}")

    def write(df: DataFrame, name: str) -> None:
        started = time.time()
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        step_seconds[name] = round(time.time() - started, 3)
        log.info("wrote %s in %.1f s", name, step_seconds[name])

    step_seconds: dict[str, float] = {}

    game_config = raw.game_config
    has_pages = path_exists(spark, table_path(root, "landed_pages"))

    if not _done(spark, target, ["games"]):
        games = L.ensure_loaded_games(L.seed_games(game_config, stored("games")), game_config)
        write(games, "games")

    if not _done(spark, target, ["teams_loaded"]):
        write(L.load_teams(raw.raw_teams, game_config, stored("teams")), "teams_loaded")

    if not _done(spark, target, ["players_loaded"]):
        write(L.load_players(raw.raw_players, game_config, stored("players")), "players_loaded")

    if not _done(spark, target, ["tournaments"]):
        write(L.load_tournaments(raw.raw_tournaments, game_config, stored("tournaments"), as_of_day), "tournaments")

    if not _done(spark, target, ["teams", "players", "team_rosters"]):
        teams, players, rosters = L.load_rosters(
            raw.raw_squad, game_config, out("teams_loaded"), out("players_loaded"), stored("team_rosters"),
            L.complete_squads(ended_extracts(raw.landed_pages, game_config)[0], game_config) if prev and has_pages else None,
        )
        write(teams, "teams")
        write(players, "players")
        write(rosters, "team_rosters")

    if not _done(spark, target, ["prepared_matches"]):
        # One parsing pass over the raw match records; resolution reads it twice
        # (distinct probes and the join back), so it is written rather than recomputed.
        write(prepare_matches(raw.raw_matches, game_config, as_of), "prepared_matches")

    if not _done(spark, target, ["normalized_matches"]):
        # Every finished match with its resolution or reject reason, written once and
        # shared by the series table, the quarantine and the match reports.
        nm = validate_matches(out("prepared_matches"), out("teams"), out("tournaments"))
        write(nm, "normalized_matches")

    if not _done(spark, target, ["match_series", "match_series_rejects"]):
        nm = out("normalized_matches")
        write(L.series_from_normalized(nm, stored("match_series")), "match_series")
        write(L.rejected_matches(nm), "match_series_rejects")

    if not landed_before and not _done(spark, target, ["played_maps", "player_map_stats", "tournament_placements"]):
        maps = L.load_played_maps(raw.raw_maps, out("match_series"))
        write(maps, "played_maps")
        write(L.load_player_map_stats(raw.raw_maps, out("played_maps"), out("match_series"), out("players")),
              "player_map_stats")
        write(L.load_tournament_placements(raw.raw_placements, game_config, out("tournaments"), out("teams")),
              "tournament_placements")

    if step_seconds:
        log.info("refresh steps (seconds): %s", step_seconds)
    return Warehouse(spark, target)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse of ``root``: refreshed on first use, then read from its written tables."""
    return refresh_warehouse(spark, root)


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per written table with its row count."""
    spark = wh.spark
    rows = [(name, wh.table(name).count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
