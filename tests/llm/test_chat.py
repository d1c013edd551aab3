"""Chat formatting: exact round trips and event folding; all turns are made up."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm.chat import final_messages, format_conversations, formatted_digests, read_turns, render, unescape

TEXT = st.lists(st.sampled_from(["\\", "#", "###", "</turn>", "\n", ": ", "b", "h", "é", "😀"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXT), TEXT)))
def test_turns_read_back_exactly(turns):
    formatted, spans = render(turns)
    assert read_turns(formatted) == turns
    learned = [unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans]
    assert learned == [text for role, text in turns if role == "assistant"]


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "lo"),
        (1, 1, 2, "delta", None, "Hel"),
        (1, 2, 4, "message", "user", "What?"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Good day"),
        (1, 2, 7, "message", "user", "Thanks"),
        (2, 0, 0, "message", "user", "Helo"),
        (2, 1, 1, "message", "assistant", "?"),
        (2, 0, 2, "edit", None, "Hello"),
    ]
    events = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    found = sorted((r["conv_id"], r["turn"], r["role"], r["text"]) for r in final_messages(events).collect())
    assert found == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", "Thanks"), (2, 0, "user", "Hello")]
    assert format_conversations(events).where("conv_id = 2").first()["formatted"] == "### user: Hello</turn>\n"


def folded(events):
    """Final (turn, role, text) of one conversation, by a plain loop over its events."""
    turns, roles = {}, {}
    for turn, _, kind, role, text in sorted(events, key=lambda e: e[1]):
        if kind == "message":
            role = role or ""
        roles[turn] = role if role is not None else roles.get(turn, "")
        messages = turns.setdefault(turn, [])
        if kind == "message" or not messages:
            messages.append([roles[turn], ""])
        messages[-1][1] = {"delta": messages[-1][1] + (text or ""), "regenerate": ""}.get(kind, text or "")
        if kind in ("edit", "regenerate"):
            turns = {t: m for t, m in turns.items() if t <= turn}
    return sorted((t, *m) for t, messages in turns.items() for m in messages)


def test_random_logs_equal_a_plain_loop(spark):
    """Made-up logs, in which discarded turns are written again."""
    pick, logs = random.Random(9), {}
    for conv in range(150):
        kinds = pick.choices(("message", "delta", "edit", "regenerate"), weights=(4, 6, 1, 2), k=pick.randint(1, 25))
        logs[conv] = [(pick.randrange(5), seq, kind, pick.choice(("user", "assistant")) if kind == "message" else None, f"{seq}.") for seq, kind in enumerate(kinds)]
    logs[150] = [(1, 0, "message", "user", "Helo"), (2, 1, "message", "assistant", "?"), (1, 2, "edit", None, "Hello"), (2, 3, "regenerate", None, None), (2, 4, "delta", None, "Hi there")]
    rows = [(conv, *event) for conv, log in logs.items() for event in log]
    found = {conv: [] for conv in logs}
    for r in final_messages(spark.createDataFrame(rows, "conv_id long, turn long, seq long, kind string, role string, text string")).collect():
        found[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    assert {conv: sorted(turns) for conv, turns in found.items()} == {conv: folded(log) for conv, log in logs.items()}
    assert (2, "assistant", "Hi there") in found[150]


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, part string, seq string"
    rows = [(1, 0, None, None), (1, None, "user", "first"), (1, 0, None, None), (None, 1, "assistant", "x" * 300_000), (2, 3, "assistant", "")]
    found = {r["conv_id"]: r for r in formatted_digests(spark.createDataFrame([(*r, "x", "x") for r in rows], schema)).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 0)
    assert (found[None]["n_turns"], found[None]["loss_chars"]) == (1, 300_000)
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)
    assert formatted_digests(spark.createDataFrame([], schema)).count() == 0
