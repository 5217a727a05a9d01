"""Reading the opponent list and the mixed-type numbers of a match record.

``match2opponents`` and ``bestof`` arrive as JSON text whose shape varies from row to
row (lists, keyed objects, bare strings, numbers as text ...).  They are parsed once
into a VARIANT and read with ``try_variant_get`` and ``schema_of_variant``, so every
branch is a built-in expression rather than Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaloom.functions.text import clean_name, col_, strip

NAME_KEYS = ("name", "pagename", "id")
_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse_json(c: Column | str) -> Column:
    """JSON text -> VARIANT; NULL for text that is not JSON."""
    return F.try_parse_json(col_(c))


def kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: ARRAY, OBJECT, STRING, BIGINT, DECIMAL(...), VOID ..."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(f"^({'|'.join(_NUMERIC_PREFIXES)})"), F.lit(False))


def member(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as a variant; NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for anything else."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def list_size(v: Column) -> Column:
    """Number of entries when the value is a JSON list, else NULL."""
    return F.array_size(F.try_variant_get(v, "$", "array<struct<>>"))  # without reading the entries


def entry(v: Column, i: int) -> Column:
    return member(v, f"$[{i}]")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "struct<>").isNotNull()  # without reading the members


def is_list(v: Column) -> Column:
    return list_size(v).isNotNull()


def opponent(v: Column, path: str = "$") -> Column:
    """The name members and the score of the opponent entry at a JSON path, as a struct of variants.

    NULL when the entry is not an object.
    """
    return F.try_variant_get(v, path, f"struct<{', '.join(f'{k}: variant' for k in (*NAME_KEYS, 'score'))}>")


def name_of(o: Column) -> Column:
    """First of name, pagename, id of an ``opponent`` that is a non-empty JSON string, cleaned like a team name.

    A whitespace-only name is chosen (it blocks the fallback) and cleans to ''.
    NULL when there is no such member.
    """
    return clean_name(F.coalesce(*[F.nullif(string_value(o[k]), F.lit("")) for k in NAME_KEYS]))


def opponent_name(e: Column) -> Column:
    """``name_of`` an opponent entry; NULL when it is not an object."""
    return name_of(opponent(e))


def score_text(e: Column) -> Column:
    """The entry's score member as compact JSON text; NULL when absent."""
    return F.to_json(opponent(e)["score"])


def score_value(s: Column) -> Column:
    """Series score of a JSON value.

    Numbers truncate toward zero, true/false give 1/0, a string of one optional '-'
    followed by digits parses, everything else (NULL included) is 0.
    """
    text = string_value(s)
    return F.coalesce(
        F.when(kind(s) == "BOOLEAN", F.when(F.try_variant_get(s, "$", "boolean"), 1).otherwise(0))
        .when(is_number(s), F.try_variant_get(s, "$", "int"))
        .when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")),
        F.lit(0),
    )


def best_of_value(b: Column) -> Column:
    """Best-of count of a JSON value: a number truncated, or a string holding an integer
    once surrounding whitespace is removed.  NULL means the value is unusable; 0 is valid."""
    text = strip(string_value(b))
    return (
        F.when(is_number(b), F.try_variant_get(b, "$", "int"))
        .when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    )


def display_label(e: Column) -> Column:
    """Lenient display label of one opponent entry.

    A string entry is its own label; an object's label is the value of the first member
    present among name, pagename, id (even ''), as text.  Otherwise 'N/A'.
    """
    first_present = F.coalesce(*[member(e, f"$.{k}") for k in NAME_KEYS])
    as_text = F.when(kind(first_present) == "STRING", F.try_variant_get(first_present, "$", "string")).when(
        kind(first_present) != "VOID", F.to_json(first_present)
    )
    return (
        F.when(kind(e) == "STRING", F.try_variant_get(e, "$", "string"))
        .when(is_object(e) & first_present.isNotNull(), as_text)
        .when(is_object(e), F.lit("N/A"))
        .otherwise(F.lit("N/A"))
    )


def label_entries(v: Column) -> tuple[Column, Column]:
    """The two opponent entries for display: list entries 0 and 1, or opponent1/opponent2 of an object."""
    e1 = F.when(is_list(v), entry(v, 0)).when(is_object(v), member(v, "$.opponent1"))
    e2 = F.when(is_list(v), entry(v, 1)).when(is_object(v), member(v, "$.opponent2"))
    return e1, e2
