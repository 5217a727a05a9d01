"""Warehouse tables: columns, types, NOT NULL flags, keys and foreign keys.

These are declarations, not storage: tables are Parquet datasets, and the constraints
are checked by ``operators.integrity.audit_constraints`` rather than enforced on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class Table:
    name: str
    columns: list[tuple[str, str, bool]]  # (name, spark type, nullable)
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(n, _parse_datatype_string(t), nullable) for n, t, nullable in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c[0] for c in self.columns]


def _t(name, cols, pk, unique=(), defaults=None):
    parsed = []
    for spec in cols:
        n, t = spec.split(" ", 1)
        nullable = not t.endswith("!")
        parsed.append((n, t.rstrip("!"), nullable))
    return Table(name, parsed, tuple(pk), tuple(tuple(u) for u in unique), defaults or {})


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        _t("games", ["game_id string!", "game_name string!"], ["game_id"]),
        _t(
            "teams",
            ["team_id bigint!", "team_name string!", "game_id string!", "region string", "location string", "is_disbanded boolean"],
            ["team_id"],
            [["team_name", "game_id"]],
            {"is_disbanded": False},
        ),
        _t(
            "players",
            [
                "player_id bigint!", "player_nickname string!", "birth_date date", "nationality string",
                "status string", "curr_role string", "type string", "game_id string!",
            ],
            ["player_id"],
            [["player_nickname", "game_id"]],
        ),
        _t(
            "tournaments",
            [
                "tournament_id bigint!", "tournament_name string!", "game_id string!", "tier string",
                "start_date date", "end_date date", "type string", "region string", "location string",
                "prize_pool decimal(20,4)", "tournament_weight decimal(5,2)",
            ],
            ["tournament_id"],
            [["tournament_name", "game_id", "start_date"]],
        ),
        _t(
            "team_rosters",
            [
                "roster_id bigint!", "team_id bigint!", "player_id bigint!", "player_nickname string",
                "join_date date!", "leave_date date", "is_substitute boolean", "role_during_tenure string",
                "status string",
            ],
            ["roster_id"],
            [["team_id", "player_id", "join_date"]],
            {"is_substitute": False},
        ),
        _t(
            "match_series",
            [
                "series_lp_matchid string!", "tournament_id bigint!", "game_id string!",
                "series_date timestamp_ntz!", "team1_id bigint!", "team2_id bigint!",
                "team1_series_score int!", "team2_series_score int!", "series_winner_team_id bigint",
                "best_of int", "is_forfeit boolean", "tier string",
            ],
            ["series_lp_matchid"],
            defaults={"is_forfeit": False},
        ),
        _t(
            "played_maps",
            [
                "map_lp_gameid string!", "series_lp_matchid string!", "map_name string!",
                "map_order_in_series int!", "team1_score int!", "team2_score int!",
                "map_winner_team_id bigint", "team1_side_first_half string", "team2_side_first_half string",
            ],
            ["map_lp_gameid"],
            [["series_lp_matchid", "map_order_in_series"]],
        ),
        _t(
            "player_map_stats",
            [
                "player_map_stat_id bigint!", "map_lp_gameid string!", "player_id bigint!", "team_id bigint!",
                "kills int", "deaths int", "assists int", "adr_acs decimal(20,4)",
                "headshot_percentage decimal(20,4)", "agent_played string", "rating_1 decimal(20,4)",
                "rating_2 decimal(20,4)",
            ],
            ["player_map_stat_id"],
        ),
        _t(
            "tournament_placements",
            [
                "placement_id bigint!", "tournament_id bigint!", "team_id bigint!", "placement_string string!",
                "numeric_placement_lower int!", "numeric_placement_upper int!", "earnings decimal(20,4)",
                "earnings_currency string",
            ],
            ["placement_id"],
            [["tournament_id", "team_id"]],
        ),
    ]
}


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # 'cascade', 'restrict', 'set null', 'no action'


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("teams", "game_id", "games", "game_id", "no action"),
    ForeignKey("players", "game_id", "games", "game_id", "no action"),
    ForeignKey("tournaments", "game_id", "games", "game_id", "no action"),
    ForeignKey("match_series", "game_id", "games", "game_id", "no action"),
    ForeignKey("team_rosters", "team_id", "teams", "team_id", "cascade"),
    ForeignKey("team_rosters", "player_id", "players", "player_id", "cascade"),
    ForeignKey("match_series", "tournament_id", "tournaments", "tournament_id", "cascade"),
    ForeignKey("match_series", "team1_id", "teams", "team_id", "restrict"),
    ForeignKey("match_series", "team2_id", "teams", "team_id", "restrict"),
    ForeignKey("match_series", "series_winner_team_id", "teams", "team_id", "set null"),
    ForeignKey("played_maps", "series_lp_matchid", "match_series", "series_lp_matchid", "cascade"),
    ForeignKey("played_maps", "map_winner_team_id", "teams", "team_id", "set null"),
    ForeignKey("player_map_stats", "map_lp_gameid", "played_maps", "map_lp_gameid", "cascade"),
    ForeignKey("player_map_stats", "player_id", "players", "player_id", "cascade"),
    ForeignKey("player_map_stats", "team_id", "teams", "team_id", "cascade"),
    ForeignKey("tournament_placements", "tournament_id", "tournaments", "tournament_id", "cascade"),
    ForeignKey("tournament_placements", "team_id", "teams", "team_id", "cascade"),
]
