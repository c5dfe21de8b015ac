"""Conversation repair against a plain recursion and a plain rewrite. All turns are made up
for the tests, faulty ones on purpose."""

import hashlib
import random
from functools import lru_cache

from cohortlens.llm.conversations import SEGMENT, SIGNS, cheapest_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest string, place long"


def plain_edits(signs):
    """The least (cost, letters) by trying every edit from the end, three inserts at most
    in one place."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def least(at, last, inserts):
        found = []
        if at == len(signs):
            if last in ("", "a"):
                found.append((0, ""))
        else:
            initial, fault = "sua?"[SIGNS.index(signs[at]) % 4], SIGNS.index(signs[at]) // 4
            cost, rest = least(at + 1, last, 0)
            found.append((cost + 3, "D" + rest))
            if fault < 2:
                if initial == after[last] or (initial == "s" and not last):
                    cost, rest = least(at + 1, initial, 0)
                    found.append((cost + fault, "K" + rest))
                cost, rest = least(at + 1, after[last], 0)
                found.append((cost + 2 + fault, "R" + rest))
        if inserts < 3:
            cost, rest = least(at, after[last], inserts + 1)
            found.append((cost + 2, "I" + rest))
        return min(found, default=(10**6, ""))

    return least(0, "", 0)


def test_cheapest_edits():
    draw = random.Random(5)
    assert cheapest_edits("") == (0, "")
    for length in range(1, 12):
        for _ in range(400):
            signs = "".join(draw.choices(SIGNS, k=length))
            assert cheapest_edits(signs) == plain_edits(signs), signs


def test_long_conversations_are_searched_in_segments(monkeypatch):
    draw = random.Random(6)
    for segment in (1, 2, 3, 7):
        monkeypatch.setattr("cohortlens.llm.conversations.SEGMENT", segment)
        for _ in range(300):
            signs = "".join(draw.choices("1212120563a9", k=draw.randint(1, 14)))
            assert cheapest_edits(signs) == plain_edits(signs), (segment, signs)
    monkeypatch.setattr("cohortlens.llm.conversations.SEGMENT", SEGMENT)
    assert cheapest_edits("12" * 3000)[1] == "K" * 6000
    assert len(cheapest_edits("".join(draw.choices(SIGNS, k=20_000)))[1]) >= 20_000


def plain_report(turns):
    """One conversation's row, from its turns in order."""
    space, seen, signs = " \t\n\v\f\r", set(), ""
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    for _, role, text in turns:
        bare = text.strip(space)
        fault = 2 if not bare else 3 if (role, text) in seen else 0 if bare[-1] in ".!?" else 1
        seen.add((role, text))
        signs += SIGNS[("sua".find(role[:1]) if role[:1] in "sua" and role else 3) + 4 * fault]
    cost, audit = plain_edits(signs)
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        following = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[following]
        if edit == "I":
            lines.append(f"{name}:")
            last = following
            continue
        _, role, text = next(left)
        if edit != "D":
            last = role[0] if edit == "K" else following
            lines.append(f"{role if edit == 'K' else name}:{text}")
    numbers = [t for t, _, _ in turns if t is not None]
    faults = [SIGNS.index(s) // 4 for s in signs]
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count(2), faults.count(3),
            faults.count(1), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_report(spark):
    draw = random.Random(7)
    said = ["Yes.", "Why?", "no end", "", " \n", None, "It is café, isn't it?", "long " * 3000 + "."]
    rows, expected = [], {}
    for key in [*range(60), None]:
        numbers = sorted(draw.sample(range(30), draw.randint(1, 9)))
        turns = [(n, draw.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]), draw.choice(said))
                 for n in numbers]
        turns = [turn for turn in turns for _ in range(draw.choice([1, 1, 1, 2]))]
        if draw.random() < 0.2:
            turns.insert(0, (None, "user", "No number."))
        expected[key] = plain_report(turns)
        rows += [(key, *turn, "x", "y", 1) for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {row[0]: tuple(row[1:]) for row in repair_report(turns).collect()}
    assert found == expected


def test_one_very_long_conversation(spark):
    """Its turns spread over tasks; some are said again much later."""
    draw = random.Random(8)
    turns = [(n, "user" if n % 2 == 0 else "assistant", draw.choice(["Again.", f"Turn {n}.", f"Turn {n}", f"Turn {n}."]))
             for n in range(3000) if draw.random() < 0.97]
    rows = [(1, *turn, None, None, None) for turn in turns] + [(2, 0, "user", "Hello.", None, None, None)]
    found = {row[0]: tuple(row[1:]) for row in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    import sys
    depth = sys.getrecursionlimit()
    sys.setrecursionlimit(50_000)
    try:
        assert found == {1: plain_report(turns), 2: plain_report([(0, "user", "Hello.")])}
    finally:
        sys.setrecursionlimit(depth)
