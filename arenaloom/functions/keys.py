"""Stable 64-bit surrogate keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaloom.functions.text import col_

KEY_SEPARATOR = "\x1f"


def natural_key_id(*parts: Column | str) -> Column:
    """First 15 hex digits of md5 over the key parts joined by chr(31), as a BIGINT.

    Dates are rendered as yyyy-MM-dd.  60 bits keep the value positive; collisions are
    possible in principle and are reported by the constraint audit, never resolved silently.
    """
    text_parts = []
    for p in parts:
        c = col_(p)
        text_parts.append(c.cast("string"))
    joined = F.concat_ws(KEY_SEPARATOR, *text_parts)
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")
