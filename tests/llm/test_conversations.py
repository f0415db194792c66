"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from paddock.llm import conversations

COLUMNS = "conv_id bigint, turn bigint, role string, text string, place int, fault string"  # the last two clash with inner names
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """(cost, edits, repaired text), trying every edit at every place and comparing whole edit strings."""

    def with_inserts(best: dict) -> dict:
        for _ in range(3):
            for last, (cost, edits, text) in list(best.items()):
                role = "a" if last == "u" else "u"
                offer = (cost + 2, edits + "I", (*text, f"{NAMES[role]}:"))
                best[role] = min(best.get(role, offer), offer)
        return best

    best = with_inserts({"": (0, "", ())})
    for role, text, fault in turns:
        offers: dict = {}
        for last, (cost, edits, done) in best.items():
            found = [(last, (cost + 3, edits + "D", done))]
            if fault not in ("blank", "duplicate"):
                stays = cost + (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWERS[last]:
                    found.append((role[:1], (stays, edits + "K", (*done, f"{role}:{text}"))))
                found += [(r, (stays + 2, edits + "R", (*done, f"{NAMES[r]}:{text}"))) for r in FOLLOWERS[last] if r != "s"]
            for r, offer in found:
                offers[r] = min(offers.get(r, offer), offer)
        best = with_inserts(offers)
    cost, edits, text = min(best[r] for r in ("", "a") if r in best)
    return cost, edits, "\n".join(text)


def expected(rows: list[tuple]) -> list[tuple]:
    out = []
    for conversation in {r[0] for r in rows}:
        turns = [(t, r or "", x or "") for c, t, r, x, *_ in rows if c == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        judged, seen = [], set()
        for _, role, text in turns:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
            judged.append((role, text, fault))
            seen.add((role, text))
        known = {t for t, *_ in turns if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        faults = [sum(f == kind for *_, f in judged) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        cost, edits, text = cheapest(judged)
        out.append((conversation, gaps, *faults, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()))
    return out


def check(spark, rows: list[tuple]) -> None:
    edits = conversations.repair_conversations(spark.createDataFrame(rows, COLUMNS))
    got = sorted(map(tuple, conversations.summarise_repairs(edits).collect()), key=str)
    assert got == sorted(expected(rows), key=str)


def test_short_conversations(spark):
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", None, ""], ["Ja.", "Nein!", "Oha", " \n", "", None, "Und?"]
    rows = [
        (c, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)}", 1, "x")
        for c in [None, *range(150)]
        for _ in range(rng.randint(1, 9))
    ]
    check(spark, rows)
    check(spark, rows * 2)
    assert conversations.summarise_repairs(conversations.repair_conversations(spark.createDataFrame([], COLUMNS))).count() == 0


@pytest.mark.parametrize("roles", [["user"], ["assistant"], ["system"], ["user", "assistant", "system", "tool"]])
def test_one_conversation_across_all_slices(spark, roles):
    rng = random.Random(len(roles))
    rows = [(7, i, rng.choice(roles), f"Satz {i}{rng.choice(['.', '.', ''])}", 1, "x") for i in range(600)]
    rows += [(c, i, "user", "Hallo.", 1, "x") for c in (6, 8) for i in range(3)]
    check(spark, rows)


def test_decided_edits_leave_memory():
    repair, waiting = conversations.Repair(), 0
    for i in range(1000):
        role = ("user", "assistant")[i % 2]
        waiting += 1 - len(list(repair.add((i,), role, None)))
        assert waiting <= 4
    assert len(list(repair.finish())) >= waiting
