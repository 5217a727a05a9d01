"""Reading the landed raw tables.

A landing root holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads are lazy; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "game_config",
    "raw_teams",
    "raw_players",
    "raw_tournaments",
    "raw_squad",
    "raw_matches",
    "raw_maps",
    "raw_placements",
    "landed_pages",
)


# Column layout of the landed tables (all fields nullable, as received).
RAW_SCHEMAS = {
    "game_config": "game_order int, game_id string, game_name string, wiki string, tournaments_after date, "
    "matches_after timestamp_ntz",
    "raw_teams": "src_seq bigint, wiki string, fetched_at timestamp_ntz, pagename string, name string, region string, "
    "status string, locations map<string,string>",
    "raw_players": "src_seq bigint, wiki string, fetched_at timestamp_ntz, id string, pagename string, name string, "
    "nationality string, birthdate string, status string, teampagename string, region string, type string, "
    "extradata map<string,string>",
    "raw_tournaments": "src_seq bigint, wiki string, fetched_at timestamp_ntz, pagename string, name string, game string, "
    "startdate string, enddate string, prizepool string, tier string, tiertype string, type string, status string, "
    "locations map<string,string>",
    "raw_squad": "src_seq bigint, wiki string, fetched_at timestamp_ntz, id string, name string, nationality string, "
    "role string, type string, status string, joindate string, leavedate string, newteam string, pagename string, "
    "link string, teamtemplate string, extradata map<string,string>",
    "raw_matches": "src_seq bigint, wiki string, fetched_at timestamp_ntz, match2id string, tournament string, "
    "game string, date string, winner string, walkover string, status string, tier string, pagename string, "
    "finished int, bestof string, match2opponents string",
    "raw_maps": "map_id string, match2id string, wiki string, map_name string, map_order int, team1_score int, "
    "team2_score int, winner string, team1_side_first_half string, team2_side_first_half string, "
    "finished_at timestamp_ntz, player_lines array<struct<player:string, team:string, kills:int, deaths:int, "
    "assists:int, adr_acs:double, headshot_pct:double, agent:string, rating:double>>",
    "raw_placements": "src_seq bigint, wiki string, tournament string, startdate string, opponentname string, "
    "placement string, prizemoney string, currency string",
    "landed_pages": "extract_id bigint, endpoint string, wiki string, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, body string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of ``root`` as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Landing:
    """Lazy accessor for the landed tables under one root: ``Landing(spark, root).raw_teams``.

    With ``before``, tables that say when a record was fetched have only those fetched before that instant.
    """

    def __init__(self, spark: SparkSession, root: str, before: _dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            df = read_raw(self.spark, self.root, name)
            if self.before and "fetched_at" in df.columns:
                df = df.where(F.col("fetched_at") < F.lit(self.before.isoformat(" ")).cast("timestamp_ntz"))
            return df
        raise AttributeError(name)
