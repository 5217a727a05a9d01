"""Conversation repair against all possible edits of short conversations, and on made-up turns."""

import itertools
import random
import re

import pytest

from arenaloom.llm.conversations import cheapest_edits, plan_repairs, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conv string, key string, place int, audit string"


def every_way(initials, faults):
    """The cheapest edits, and of those the first in ASCII order, found by trying them all."""
    best = None

    def go(i, cost, edits, roles):
        nonlocal best
        if (best and cost > best[0]) or not re.fullmatch("s?(ua)*u?", roles) or edits.endswith("III"):
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        for role in "ua":
            go(i, cost + 2, edits + "I", roles + role)
        if i < len(initials):
            go(i + 1, cost + 3, edits + "D", roles)
            if faults[i] not in "bd":
                cut = faults[i] == "t"
                go(i + 1, cost + cut, edits + "K", roles + initials[i])
                for role in "ua":
                    go(i + 1, cost + 2 + cut, edits + "R", roles + role)

    go(0, 0, "", "")
    return best


def test_search_equals_trying_every_edit():
    short = [(i, f) for n in range(3) for i in itertools.product("suax", repeat=n) for f in itertools.product("fbt", repeat=n)]
    draw = random.Random(3)
    longer = [(draw.choices("suax", k=4), draw.choices("ffftbd", k=4)) for _ in range(60)]
    for initials, faults in [*short, *longer]:
        case = "".join(initials), "".join(faults)
        assert cheapest_edits(*case) == every_way(*case), case


def test_blocks_do_not_change_the_result():
    draw = random.Random(4)
    for n in (17, 40, 300):
        case = "".join(draw.choices("suax", k=n)), "".join(draw.choices("fffftbd", k=n))
        assert len({cheapest_edits(*case, block=b) for b in (1, 5, 16, n)}) == 1


# Made-up chat turns for this test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "Cut off"), (2, 5, "assistant", "Cut off"),
    (3, None, None, None), (3, 4, "", "  \t"),
    (None, None, "assistant", "Alone."), (None, 0, "user", "Yes! \n"),
    (4, 0, "user", "x" * 200_000 + "."), (4, 1, "assistant", "Long."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "a", "b", 1, "c") for t in TURNS], SCHEMA).repartition(3)


def test_faults_and_repairs(spark, turns):
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:8] for r in plans.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 2, *every_way("uuaa", "fftd")),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 4, "IKKI"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    rows = sorted(repaired_turns(turns, plans).collect(), key=lambda r: (str(r.conv_id), r.place))
    said = {}
    for r in rows:
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello.")]
    assert said[None] == [("user", ""), ("assistant", "Alone."), ("user", "Yes! \n"), ("assistant", "")]
    assert said[4][0] == ("user", TURNS[-2][3])
    assert 3 not in said
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns)) for turns in said.values())


def test_no_turns(spark, turns):
    none = turns.limit(0)
    assert plan_repairs(none).count() == 0
    assert repaired_turns(none, plan_repairs(none)).count() == 0
