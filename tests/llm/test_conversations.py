"""Repaired conversations against a search through all ways to edit them."""

import hashlib
import heapq
import random
import re

import pytest

from tallyloom.llm import conversations

# All turns here are made up for the test.
TEXTS = ["Yes.", "No!", "cut off", " \t", "", "Why?", None]
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]
WANTED = re.compile(r"(s?(ua)+)?")


def plain(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one
    conversation, found by trying edits in the order of cost, then letters."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        body = re.sub(r"[ \t-\r]+\Z", "", text)
        faults.append("blank" if not re.search(r"[^ \t-\r]", text) else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and WANTED.fullmatch(roles):
            break
        key = (at, roles[-1:])
        if key in done or len(roles) > 2 * len(rows) + 4:
            continue
        done.add(key)
        ways = [("I", 3, at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, _, role, text = rows[at]
            ways.append(("D", 4, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] == "truncated" else 0
                ways += [("K", more, at + 1, role, text)] + [("R", 3 + more, at + 1, r, text) for r in ("user", "assistant")]
        for edit, price, then, role, text in ways:
            now = roles if role is None else roles + (role[:1] or "-")
            if any(WANTED.fullmatch(now + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + price, audit + edit, then, now, out if role is None else (*out, f"{role}:{text}")))
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def made_up(n, longest):
    rng = random.Random(n)
    out = {}
    for conv in [None, *range(n)]:
        length = rng.randint(1, longest)
        turns = [rng.choice([None, t, t, t, t + 2]) for t in range(length)]
        out[conv] = [(t, rng.choice(ROLES), rng.choice([*TEXTS, f"Line {i}.", f"line {i}"])) for i, t in enumerate(turns)]
    return out


@pytest.mark.parametrize("piece", [3, 4096])
def test_edits_equal_a_search_through_all_of_them(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    talks = made_up(150, 12) | made_up(7, 60)
    rows = [(c, *r, 1) for c, talk in talks.items() for r in talk]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark int").repartition(5)
    out = conversations.conversation_reports(conversations.repair_conversations(df)).collect()
    assert len(out) == len(talks)
    for conv, *found in map(tuple, out):
        assert tuple(found) == plain(talks[conv]), talks[conv]


def test_one_conversation_with_many_equal_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 50)
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(1000)] + [(1, 500, "user", "Again.")] * 700
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    found, = conversations.conversation_reports(conversations.repair_conversations(df)).collect()
    assert (found.gaps, found.duplicate, found.cost) == (0, 699, 699 * 4 + 3)
    assert found.audit == "K" * 501 + "D" * 699 + "I" + "K" * 500


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    log = conversations.repair_conversations(empty)
    assert log.columns == conversations.LOG and conversations.conversation_reports(log).count() == 0
