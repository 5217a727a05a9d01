"""Jobs on names that are written in several ways: merging teams that are one, and explaining unknown names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.functions.keys import natural_key_id
from arenaloom.functions.text import empty_to_null, strip
from arenaloom.operators import merge as M
from arenaloom.operators import resolve as R
from arenaloom.operators.integrity import Tables
from arenaloom.plans.analytics import normal_team_name
from arenaloom.plans.warehouse import open_warehouse, published_dir
from arenaloom.schemas import FOREIGN_KEYS, TABLES
from arenaloom.sources.tables import publish_dataset

# ---------------------------------------------------------------- teams under several names


def twin_groups(teams: DataFrame) -> DataFrame:
    """One row per group of teams of one game whose names differ only by underscores, spacing or case.

    Kept is a team whose name has no underscore and no outer white space, as matches find only such names; among
    several, or without any, the one with the smallest id.  Its empty attributes are filled in from the others, in
    the order of their ids.  ``members`` are all ids of the group.
    """
    name = F.col("team_name")
    unlike_matches = name.contains("_") | (name != strip(name))

    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column) != "", F.col("team_id"))).alias(f"other_{column}")

    kept = F.min_by(F.struct(*TABLES["teams"].column_names), F.struct(unlike_matches, "team_id")).alias("kept")
    groups = teams.groupBy("game_id", normal_team_name(name).alias("normal_name")).agg(
        kept, first("region"), first("location"), F.collect_list("team_name").alias("names"), F.collect_list("team_id").alias("members")
    )
    filled = {c: F.coalesce(empty_to_null(f"kept.{c}"), F.col(f"other_{c}")) for c in ("region", "location")}
    return groups.select(
        *[filled.get(c, F.col(f"kept.{c}")).alias(c) for c in TABLES["teams"].column_names],
        F.array_sort(F.array_remove("names", F.col("kept.team_name"))).alias("merged_names"), "members",
    )


def merge_twins(tables: Tables) -> dict[str, DataFrame]:
    """The tables that change when each group of twins becomes one team.

    All that refers to a team then refers to the kept one.  Where rows then share a unique key, the row that
    named the kept team before stays, or the one with the smallest id.  No series is lost.
    """
    groups = twin_groups(tables["teams"])
    moved = groups.where("size(members) > 1").select(F.explode("members").alias("old"), F.col("team_id").alias("new")).where("old != new")
    moved = moved.checkpoint()  # few rows, joined to every column that names a team
    changed = {"teams": groups.select(*TABLES["teams"].column_names)}
    for table in {fk.table: None for fk in FOREIGN_KEYS if fk.parent == "teams" and fk.table in tables}:
        columns = [fk.column for fk in FOREIGN_KEYS if fk.parent == "teams" and fk.table == table]
        rows = tables[table].withColumn("was_moved", F.lit(False))
        for column in columns:
            to = moved.withColumnRenamed("old", column)
            rows = rows.join(to, column, "left").withColumns(
                {column: F.coalesce("new", column), "was_moved": F.col("was_moved") | F.col("new").isNotNull()}
            ).drop("new")
        for keys in TABLES[table].unique:
            if set(columns) & set(keys):
                # Ids are made from the key, so that the next load finds the row.
                (row_id,) = TABLES[table].primary_key
                first = M.keep_first(rows, keys, ["was_moved", row_id])
                rows = first.withColumn(row_id, F.when(F.col("was_moved"), natural_key_id(*keys)).otherwise(F.col(row_id)))
        changed[table] = rows.select(*TABLES[table].column_names)
    return changed


def merge_twin_teams(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables with twins merged, and report each team with its other names and its series."""
    tables = open_warehouse(spark, root).tables()
    written = {name: publish_dataset(df, published_dir(spark, root, f"merged_teams/{name}")) for name, df in merge_twins(tables).items()}
    sides = written["match_series"].select(F.explode(F.array_distinct(F.array("team1_id", "team2_id"))).alias("team_id"))
    names = twin_groups(tables["teams"]).select("team_id", "merged_names")
    counts = sides.groupBy("team_id").agg(F.count("*").alias("series"))
    return written["teams"].join(names, "team_id").join(counts, "team_id", "left").select(
        "team_id", "team_name", "game_id", "region", "location", "merged_names", F.coalesce("series", F.lit(0)).alias("series")
    )


# ---------------------------------------------------------------- names that cost matches


def unknown_names(prepared: DataFrame, teams: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Names for which matches are rejected: kind, game_id, name and the matches that each one costs."""
    found = R.resolve_opponents(R.resolve_tournament(prepared, tournaments), teams)
    reason = R.reject_reason(F.col("tournament_id"), F.col("team1_id"), F.col("team2_id"))
    unknown = F.array_distinct(F.array(*[F.when(F.col(f"team{n}_id").isNull(), F.col(f"name_{n}")) for n in (1, 2)]))
    names = F.when(reason == "unknown_tournament", F.array("label")).when(reason == "unknown_team", unknown)
    kind = F.when(reason == "unknown_tournament", "tournament").otherwise("team")
    return found.select(kind.alias("kind"), "game_id", F.explode(names).alias("name")).where("name != ''").groupBy(
        "kind", "game_id", "name"
    ).agg(F.count("*").alias("matches"))


def leading_parts(name: Column) -> Column:
    """The beginnings of a text that end before a character that is no letter or digit, and the text itself."""
    ends = F.filter(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.substring(name, i + 1, F.lit(1)).rlike(r"^[^\p{L}\p{Nd}]?\z"))
    return F.transform(ends, lambda i: F.substring(name, F.lit(1), i))


def suggest_names(unknown: DataFrame, stored: DataFrame) -> DataFrame:
    """Add to each unknown name the stored one that it probably means, and the ``rest`` after it.

    That is the stored name with the longest normal form that equals the unknown name's or begins it, up to the
    end of a word.  Each unknown name is looked up by its beginnings, so names are joined by equality.
    """
    normal = normal_team_name(F.col("name"))
    known = stored.select("kind", "game_id", "name", normal.alias("part")).where("part != ''")
    known = known.groupBy("kind", "game_id", "part").agg(F.min("name").alias("suggestion"))
    asked = unknown.withColumn("normal", normal)
    parts = asked.where("normal != ''").select("kind", "game_id", "name", F.explode(leading_parts(F.col("normal"))).alias("part"))
    best = parts.join(known, ["kind", "game_id", "part"]).groupBy("kind", "game_id", "name").agg(
        F.max_by(F.struct("suggestion", "part"), F.char_length("part")).alias("best")
    )
    rest = strip(F.substring("normal", F.char_length("best.part") + 1, F.char_length("normal")))
    return asked.join(best, ["kind", "game_id", "name"], "left").select(*unknown.columns, "best.suggestion", rest.alias("rest"))


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Team and tournament names that cost matches, with the stored name that each one probably means."""
    wh = open_warehouse(spark, root)
    stored = [
        wh.table(f"{kind}s").select(F.lit(kind).alias("kind"), "game_id", F.col(f"{kind}_name").alias("name")) for kind in ("team", "tournament")
    ]
    return suggest_names(unknown_names(wh.prepared_matches, wh.teams, wh.tournaments), reduce(DataFrame.union, stored))
