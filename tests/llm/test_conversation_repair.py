"""Conversation repair against a search of all edits.  All turns are made up for the test."""

import random
import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from fretewise.llm.conversation_repair import cheapest_edits, faulty_turns, repair_plans, repaired, repaired_digests, repaired_turns

PROPER = re.compile(r"(s?(ua)+)?")


def best(turns):
    """(cost, letters) by dynamic programming over (cost, letters, initials so far) kept whole."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = {"": (0, "")}

    def grown(states):
        while True:
            more = dict(states)
            for last, (cost, letters) in states.items():
                for role in follow[last].replace("s", ""):
                    more[role] = min(more.get(role, (10**9, "")), (cost + 5, letters + "I"))
            if more == states:
                return states
            states = more

    found = grown(found)
    for initial, fault in turns:
        reached = {}
        for last, (cost, letters) in found.items():
            options = [(last, 2, "D")]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                options += [(r, 1 + more, "R") for r in follow[last].replace("s", "")]
                if initial and initial in follow[last]:
                    options.append((initial, more, "K"))
            for to, price, letter in options:
                reached[to] = min(reached.get(to, (10**9, "")), (cost + price, letters + letter))
        found = grown(reached)
    return min(found[last] for last in ("", "a") if last in found)


TURN = st.tuples(st.sampled_from(["s", "u", "a", "x", " ", ""]), st.sampled_from(["", "", "", "blank", "duplicate", "truncated"]))


@settings(max_examples=300, deadline=None)
@given(st.lists(TURN, max_size=12))
def test_edits_are_the_cheapest_and_first(turns):
    assert cheapest_edits(turns) == best(turns)


def test_long_conversations_are_solved_by_block():
    pick = random.Random(3)
    for size in (31, 32, 33, 64, 500):
        turns = [(pick.choice("suuaax"), pick.choice(["", "", "", "", "blank", "truncated"])) for _ in range(size)]
        cost, letters = cheapest_edits(turns)
        assert (cost, letters) == best(turns)
        roles = "".join(r[0] for r, _ in repaired([({"s": "system", "u": "user", "a": "assistant", "x": "x"}[i], "t") for i, _ in turns], letters))
        assert PROPER.fullmatch(roles)
    assert cheapest_edits([("u", ""), ("a", "")] * 20_000) == (0, "K" * 40_000)


def test_faults_figures_and_results(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello. \n"), (1, 3, "assistant", "Hello. \n"),
        (2, None, "user", None), (2, None, None, "Yes."), (2, 4, "user", "And then"), (2, 7, "user", ""),
        (3, 5, "assistant", "é🎉?"), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, conv int")
    turns = faulty_turns(table)
    plans = repair_plans(turns)
    got = {r.conv: tuple(r)[1:] for r in plans.collect()}
    second = (2, 2, 0, 1, 3, *best([(" ", ""), ("u", "blank"), ("u", "truncated"), ("u", "blank")]))
    assert got == {1: (1, 0, 1, 0, 1, 2, "KKKD"), 2: second, 3: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    result = {}
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: r.place):
        result.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    assert result[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello. \n"] and result[None] == ["user:a.", "assistant:b."] and 3 not in result
    digests = {r.conv: r.repaired_sha256 for r in repaired_digests(turns, plans).collect()}
    assert digests == {c: sha256("\n".join(result.get(c, [])).encode()).hexdigest() for c in (1, 2, 3, None)}
    none = faulty_turns(table.limit(0))
    assert repaired_digests(none, repair_plans(none)).count() == 0
