"""Per-record rules for teams, tournaments and squad members: locations, roles, staff flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaloom import settings
from arenaloom.functions.text import col_, empty_to_null, first_non_empty, strip


def map_value(m: Column | str, key: str) -> Column:
    """Value of a map key; NULL when the map or the key is missing."""
    return F.try_element_at(col_(m), F.lit(key))


def team_location(locations: Column | str, region: Column | str) -> Column:
    """Display location of a team.

    The value of the first key present among country, country1, city1, region1 wins the
    choice even when it is ''; an empty choice (or no key) falls back to a non-empty region.
    """
    m = col_(locations)
    chosen = None
    for key in ("country", "country1", "city1", "region1"):
        present = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
        chosen = F.when(present, map_value(m, key)) if chosen is None else chosen.when(present, map_value(m, key))
    return F.coalesce(empty_to_null(chosen), empty_to_null(region))


def tournament_region(locations: Column | str) -> Column:
    return empty_to_null(map_value(locations, "region1"))


def tournament_location(locations: Column | str) -> Column:
    """'city1, country1' when both are set, else whichever is set, else the region."""
    city = empty_to_null(map_value(locations, "city1"))
    country = empty_to_null(map_value(locations, "country1"))
    return (
        F.when(city.isNotNull() & country.isNotNull(), F.concat(city, F.lit(", "), country))
        .otherwise(F.coalesce(country, city, tournament_region(locations)))
    )


def player_role(extradata: Column | str) -> Column:
    """Role of a player record: extradata role, else role2, unstripped; NULL when both are empty."""
    return first_non_empty(map_value(extradata, "role"), map_value(extradata, "role2"))


def squad_role(role: Column | str, extradata: Column | str) -> Column:
    """Role of a squad member: the stripped squad role, else the stripped extradata role or
    role2 (first non-empty), else ''.  Never NULL."""
    own = strip(F.coalesce(col_(role), F.lit("")))
    fallback = strip(first_non_empty(map_value(extradata, "role"), map_value(extradata, "role2")))
    return F.when(own != "", own).otherwise(F.coalesce(fallback, F.lit("")))


def member_type(type_: Column | str) -> Column:
    """Lower-cased, stripped squad type; NULL counts as ''."""
    return F.lower(strip(F.coalesce(col_(type_), F.lit(""))))


def is_staff(role_out: Column, type_: Column | str) -> Column:
    return F.lower(role_out).isin(settings.STAFF_ROLES) | member_type(type_).isin(settings.STAFF_TYPES)


def is_substitute(type_: Column | str) -> Column:
    return member_type(type_) == "substitute"


def link_page_name(link: Column | str) -> Column:
    """Text after the last '/' of a link that contains '/', else NULL."""
    c = col_(link)
    return F.when(c.contains("/"), F.substring_index(c, "/", -1))


def winner_side(winner: Column | str) -> Column:
    w = strip(col_(winner))
    return F.when(w == "1", F.lit(1)).when(w == "2", F.lit(2))


def is_forfeit(walkover: Column | str) -> Column:
    return F.coalesce(strip(col_(walkover)).isin("1", "2"), F.lit(False))
