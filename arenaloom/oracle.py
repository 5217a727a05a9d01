"""DuckDB statements of query results, used to check the Spark jobs independently.

Each statement is a ``.sql`` file in ``plans/sql`` beside the jobs that compute the same
result.  The statements read the landed tables by name (registered as views).  Files
starting with '_' hold shared CTEs: ``{warehouse_tables}`` in a statement stands for the
warehouse load, ``{placements}`` for the placement load on top of it, ``{rows:name}`` for
the result of another statement, and ``{ws}`` for the whitespace character class used when stripping.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "sql")

# The characters stripped from names (RE2 syntax): Unicode White_Space plus 0x1c-0x1f.
WHITESPACE_CLASS_RE2 = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name)) as fh:
        return fh.read()


def _expand(sql: str) -> str:
    sql = re.sub(r"\{rows:(\w+)\}", lambda m: f"({_read(m[1] + '.sql')})", sql)
    if "{warehouse_tables}" in sql:
        sql = sql.replace("{warehouse_tables}", _read("_warehouse_tables.sql"))
    if "{placements}" in sql:
        sql = sql.replace("{placements}", _read("_placements.sql"))
    return sql.replace("{ws}", WHITESPACE_CLASS_RE2)


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL, for every query that has a statement."""
    out = {}
    for f in sorted(os.listdir(_SQL_DIR)):
        if f.endswith(".sql") and not f.startswith("_"):
            out[f[:-4]] = _expand(_read(f))
    return out
