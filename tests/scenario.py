"""A small landing of invented records (made up for the tests) covering one full refresh.

Two games; teams, players, tournaments, squad entries and matches chosen so every
branch of the load is reached: filtered records, name fallbacks, staff, bad dates,
stage suffixes, nearest-date resolution, duplicates and every reject reason.
"""

import datetime as dt

from arenaloom.sources.raw import RAW_SCHEMAS

FETCHED = dt.datetime(2025, 5, 20, 12, 0, 0)


def _ts(day):
    return f"{day} 18:00:00"


def _opp(*pairs):
    import json

    return json.dumps([{"name": n, "score": s} for n, s in pairs])


def write_landing(spark, root):
    """Write the scenario's landed tables under ``root``; returns ``root``."""
    tables = {
        "game_config": [
            (0, "cs2", "Counter-Strike 2", "counterstrike", dt.date(2024, 3, 16), dt.datetime(2024, 3, 16)),
            (1, "valorant", "Valorant", "valorant", None, dt.datetime(2022, 1, 1)),
        ],
        "raw_teams": [
            (1, "counterstrike", FETCHED, "Blue_Owl", "Blue Owl", "Europe", "active", None),
            (2, "counterstrike", FETCHED, "Idle_Elk", "Idle Elk", "", "active", {}),
            (3, "counterstrike", FETCHED, "Old_Yak", "Old Yak", "Asia", "disbanded", {}),
            (4, "counterstrike", FETCHED, "Red_Fox", "Red Fox", "Europe", "active", {"country1": "France"}),
            (5, "valorant", FETCHED, "Red_Fox", "Red Fox", "Asia", "active", {}),
        ],
        "raw_players": [
            (1, "counterstrike", FETCHED, "ace", "Ace", None, "FR", "2001-02-03", "Active", None, None, "Player", {"role": "awp"}),
            (2, "counterstrike", FETCHED, "bo", "Bo", None, "SE", "0000-01-01", "Active", None, None, "player",
             {"role": "", "role2": "igl"}),
            (3, "counterstrike", FETCHED, "cy", "Cy", None, "DK", "1995-06-07", "Retired", None, None, "Player", {}),
        ],
        "raw_tournaments": [
            (1, "counterstrike", FETCHED, "Future_Cup", "Future Cup", "cs2", "2025-07-01", "2025-07-05", "9000000", "1", None, None, None, None),
            (2, "counterstrike", FETCHED, "Night_League", "Night League", "cs2", "2025-05-20", "2025-06-20", None, None, None, None, None, None),
            (3, "counterstrike", FETCHED, "Harbor_Cup/2025", "Harbor Cup", "cs2", "2025-04-01", "2025-04-10", "250000", "2", None, None, None, None),
            (4, "counterstrike", FETCHED, "Open_Trials", "Open Trials", "cs2", "2024-05-01", "2024-05-02", "0", "Qualifier", None, None, None, None),
            (5, "counterstrike", FETCHED, "Harbor_Cup/2024", "Harbor Cup", "cs2", "2024-04-01", "2024-04-10", "1000000", "1", None, None, None, None),
            (6, "counterstrike", FETCHED, "Edge_Cup", "Edge Cup", "cs2", "2024-03-16", "2024-03-20", "5000000", "1", None, None, None, None),
        ],
        "raw_squad": [
            (1, "counterstrike", FETCHED, "bo", "Bo", "SE", "igl", "Substitute", "active", "2024-02-01", "", "", "Blue_Owl", "/cs/bo", None, None),
            (2, "counterstrike", FETCHED, "", "", None, "", "player", "active", "2024-02-01", "", "", "Grey_Bat", None, None, None),
            (3, "counterstrike", FETCHED, "ace", "Ace", "FR", "", "player", "active", "2024-01-05", "", "", "Red_Fox", "/cs/ace", None, None),
            (4, "counterstrike", FETCHED, "dee", "Dee", None, "Coach", "staff", "active", "2024-01-05", "", "", "Red_Fox", None, None, None),
            (5, "counterstrike", FETCHED, "eli", "Eli", None, "Manager", "staff", "active", "2024-01-05", "", "", "Red_Fox", None, None, None),
            (6, "counterstrike", FETCHED, "fin", "Fin", None, "rifler", "player", "active", "0000-00-00", "", "", "Red_Fox", None, None, None),
        ],
        "raw_matches": [
            (1, "counterstrike", FETCHED, "m5", "Night League", "cs2", _ts("2025-05-25"), "1", None, None, None, "Night_League", 1, "3",
             _opp(("Red Fox", 2), ("Nobody", 0))),
            (2, "counterstrike", FETCHED, "m1", "Harbor Cup", "cs2", _ts("2025-04-06"), "1", None, None, None, "Harbor_Cup", 1, "null",
             _opp(("Red Fox", 2), ("Blue Owl", 0))),
            (3, "counterstrike", FETCHED, "m1", "Harbor_Cup: Playoffs", "cs2", _ts("2025-04-05"), "1", None, None, None, "Harbor_Cup", 1, "3",
             _opp(("Red_Fox", 2), ("Blue Owl", 1))),
            (4, "counterstrike", FETCHED, "m1", "Harbor Cup", "cs2", _ts("2025-04-04"), "2", None, None, None, "Harbor_Cup", 1, "3",
             _opp(("Red Fox", 0), ("Blue Owl", 2))),
            (5, "counterstrike", FETCHED, "m2", "Harbor Cup", "cs2", _ts("2024-04-20"), "1", "1", None, None, "Harbor_Cup", 1, "3",
             _opp(("Blue Owl", "W"), ("Red Fox", -1))),
            (6, "counterstrike", FETCHED, "m3", "Harbor Cup: Playoffs", "cs2", _ts("2024-04-19"), "1", None, None, None, "Harbor_Cup", 1, "3",
             _opp(("Red Fox", 2), ("Blue Owl", 0))),
            (7, "counterstrike", FETCHED, "m4", "Harbor Cup", "cs2", _ts("2024-04-10"), "draw", None, None, None, "Harbor_Cup", 1, "2",
             _opp(("Red Fox", 1), ("Grey Bat", 1))),
        ],
        "raw_maps": [],
        "raw_placements": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
