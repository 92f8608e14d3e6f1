"""Conversation repairs against a search through all edits.  All turns are made up for the test."""

import hashlib
import random

from vitalstream.llm.conversations import repair_report, repair_turns, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string"
STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost, edits and lines of the best repair, by trying every sequence of edits."""
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = (4 * len(turns), "D" * len(turns), [])

    def search(i, last, cost, edits, lines):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and last in ("", "a"):
            best = min(best, (cost, edits, lines))
        for new in set(STEPS[last]) - {"s"}:
            search(i, new, cost + 3, edits + "I", [*lines, {"u": "user:", "a": "assistant:"}[new]])
        if i == len(turns):
            return
        search(i + 1, last, cost + 4, edits + "D", lines)
        if faults[i] in ("blank", "duplicate"):
            return
        (role, text), more = turns[i], 3 if faults[i] else 0
        first = (role or "")[:1]
        if first in STEPS[last]:
            search(i + 1, first, cost + more, edits + "K", [*lines, f"{role}:{text}"])
        for new in set(STEPS[last]) - {"s", first}:
            search(i + 1, new, cost + more + 3, edits + "R", [*lines, f"{'user' if new == 'u' else 'assistant'}:{text}"])

    search(0, "", 0, "", [])
    return best, faults


def compare(spark, conversations, **settings):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    edited = repair_turns(spark.createDataFrame(random.Random(5).sample(rows, len(rows)), SCHEMA), **settings)
    found = {r.conv_id: r for r in repair_report(edited).collect()}
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        (cost, edits, lines), faults = cheapest(turns)
        r = found[c]
        assert (r.cost, r.audit) == (cost, edits), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        letters = [(role or " ")[0] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:], strict=False))
    return edited


def made_up(count, longest, seed):
    pick = random.Random(seed)
    texts = ["One.", "Two!", "Three? \n", "cut", "cut off", "", " \t", None, "é."]
    return {c: [(pick.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), pick.choice(texts))
                for _ in range(pick.randint(1, longest))] for c in range(count)}


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    compare(spark, made_up(300, 6, 1))


def test_conversations_may_cross_blocks(spark):
    compare(spark, made_up(60, 7, 2), block_bits=1)
    compare(spark, made_up(20, 7, 3), block_bits=0)


def test_repaired_turns_take_part_in_pairs(spark):
    edited = compare(spark, {1: [("assistant", "Hello."), ("user", "Hi."), ("user", "x" * 100_000 + ".")]})
    rows = [(r.role, r.text[:5]) for r in repaired_turns(edited).orderBy("at", "part").collect()]
    assert rows == [("user", ""), ("assistant", "Hello"), ("user", "Hi."), ("assistant", "xxxxx")]


def test_null_ids_missing_turns_other_columns_and_empty_tables(spark):
    rows = [(None, 1, "user", "A."), (None, 5, "assistant", "B."), (2, None, "system", "S."), (2, 3, "user", "A."), (2, 4, "assistant", "B.")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as at", "'y' as edits", "'z' as fault")
    found = {r.conv_id: (r.gaps, r.audit) for r in repair_report(repair_turns(turns)).collect()}
    assert found == {None: (3, "KK"), 2: (0, "KKK")}
    assert repair_report(repair_turns(turns.limit(0))).count() == 0
