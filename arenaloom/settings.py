"""Fixed settings of the load: as-of instants, scoring tables and vocabularies.

Everything a user may want to change is a plain value here and a keyword
argument of the operator that uses it.
"""

from __future__ import annotations

import datetime as _dt

# The instant a load runs "as of".  Operators never read the clock.
AS_OF_DAY = _dt.date(2025, 6, 1)
AS_OF_INSTANT = _dt.datetime(2025, 6, 1, 12, 0, 0)
# What records fetched from this instant on changed is reported as the latest refresh's changes.
CHANGES_SINCE = _dt.datetime(2025, 5, 17)

# Tier text (stripped, case-sensitive) -> tier score; any other tier scores DEFAULT_TIER_SCORE.
TIER_SCORES = {
    "1": 100,
    "2": 75,
    "3": 50,
    "4": 25,
    "Qualifier": 15,
}
DEFAULT_TIER_SCORE = 10
# Share of the weight given to the tier score and to the scaled prize pool.
TIER_FACTOR = 0.70
PRIZE_FACTOR = 0.30

# Stage words that may follow ':' or '-' at the end of a tournament label.
STAGE_WORDS = [
    "Opening Stage",
    "Challengers Stage",
    "Legends Stage",
    "Champions Stage",
    "Playoffs",
    "Group Stage",
    "Finals",
    "Qualifier",
    "Main Event",
]
_STAGES = "|".join(STAGE_WORDS)
# Suffix rules tried once each, in this order, ignoring case, to find a label's base name.
STAGE_SUFFIX_PATTERNS = [
    rf"\s*:\s*({_STAGES})\s*$",
    rf"\s*-\s*({_STAGES})\s*$",
    r"\s+Play-In\s*$",
    r"\s+Last Chance Qualifier\s*$",
    r"\s+LCQ\s*$",
    r"\s+Regional Finals\s*$",
    r"\s+Stage [1-3]\s*$",
    r"\s+Phase [1-3]\s*$",
]

# Squad roles (compared lower-cased, whole string) that mark a member as staff.
STAFF_ROLES = [
    "coach", "head coach", "assistant coach", "analyst", "strategic coach", "mental coach",
    "performance coach", "manager", "team manager", "general manager", "esports manager",
    "performance manager", "ceo", "founder", "co-founder", "chairman", "owner", "president",
    "streamer", "content creator", "commentator", "caster", "cfo", "coo", "staff",
    "head of esports",
]
# Squad types (compared lower-cased) that mark a member as staff.
STAFF_TYPES = ["coach", "analyst", "manager", "caster", "commentator", "staff"]

# Stored player roles (trimmed, lower-cased) that count as playing roles.
PLAYER_ROLES = ["igl", "in-game leader", "rifler", "awp", "lurker", "coach", "entry fragger", "support"]

# Exact squad roles left out of a team's squad lookup.
LOOKUP_EXCLUDED_ROLES = [
    "Coach", "Analyst", "Founder, CEO", "Esports Manager", "Head of Esports", "Manager", "CEO",
]

# Leave dates that mean "still on the team".
OPEN_LEAVE_DATES = ["", "0000-00-00", "0000-01-01"]

# Default page size of a paged fetch.
PAGE_SIZE = 1000
