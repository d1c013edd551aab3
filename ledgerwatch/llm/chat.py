"""Training text from chat logs, with a mask of the text to learn from.

A log is a table of events (conv_id, turn, seq, kind, role, text), sorted by
seq within a conversation:

* ``message`` starts a message at its turn;
* ``delta`` appends streamed text to the turn's latest message;
* ``edit`` replaces its text, and ``regenerate`` clears it for new deltas; both
  also discard the later turns written so far, which answered the old text.

Events fold into final messages per message, so only a conversation's finished
text meets in one place, where it is rendered as one training text:

    ### user: Hello</turn>
    ### assistant: Hi!</turn>

Backslashes and the control strings ``###`` and ``</turn>`` are escaped inside
texts, so a text can neither end its turn nor start another one, and the turns
can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import saved

ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"))
#: Roles end at the first colon and must not hold one.
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
LEARNED_ROLE = "assistant"


def escape(text: str, escapes: tuple = ESCAPES) -> str:
    for plain, escaped in escapes:
        text = text.replace(plain, escaped)
    return text


def unescape(text: str, escapes: tuple = ESCAPES) -> str:
    """Undo escape(); every backslash starts an escape, so the order is safe from last to first."""
    for plain, escaped in reversed(escapes):
        text = text.replace(escaped, plain)
    return text


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The text of (role, text) turns, and where in it the texts to learn are."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role, ROLE_ESCAPES)}: ", escape(text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "length": len(body)})
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text."""
    turns = []
    for turn in formatted.split("</turn>\n")[:-1]:
        role, _, text = turn.removeprefix("### ").partition(": ")
        turns.append((unescape(role, ROLE_ESCAPES), unescape(text)))
    return turns


def _with_earlier_reset(rows: DataFrame, resets: DataFrame, before: Column) -> DataFrame:
    """``rows`` with ``reset``: the last edit or regeneration of an earlier turn, up to ``before``.

    ``resets`` lists those of a conversation, which are few next to its events and hold no text.
    """
    earlier = F.filter("_resets", lambda r: (r["turn"] < F.col("turn")) & (r["seq"] < before))
    joined = rows.join(resets, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    return joined.select(*rows.columns, F.array_max(F.transform(earlier, lambda r: r["seq"])).alias("reset"))


def final_messages(events: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, part, role, text) left after all events; part tells messages of one turn apart.

    Null texts and roles are empty; null kinds are messages.  An event without
    a message to act on, such as new text for a turn that was discarded, starts
    one, with the role that the turn had before.
    """
    kind = F.coalesce("kind", F.lit("message"))
    role = F.when(kind == "message", F.coalesce("role", F.lit(""))).otherwise(F.col("role"))
    events = events.select("conv_id", "turn", "seq", kind.alias("kind"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    resets = events.where(F.col("kind").isin("edit", "regenerate")).groupBy(F.col("conv_id").alias("_conv_id"))
    # Stored, so that Spark knows their size and moves no text to join a small table.
    resets = saved(resets.agg(F.collect_list(F.struct("turn", "seq")).alias("_resets")))
    events = _with_earlier_reset(events, resets, F.col("seq"))

    turn = Window.partitionBy("conv_id", "turn").orderBy("seq", F.col("kind") != "message", "role", "text")
    so_far = turn.rowsBetween(Window.unboundedPreceding, 0)
    starts = (F.col("kind") == "message") | ~F.col("reset").eqNullSafe(F.lag("reset").over(turn))
    events = events.withColumn("role", F.coalesce(F.last("role", ignorenulls=True).over(so_far), F.lit(""))).withColumn("starts", starts.cast("int"))
    events = events.withColumn("part", F.sum("starts").over(so_far))

    log = F.array_sort(F.collect_list(F.struct("seq", (F.col("kind") != "message").alias("later"), "role", "text", "kind")))
    messages = events.groupBy("conv_id", "turn", "part").agg(log.alias("log"), F.min("seq").alias("created"))
    text = F.aggregate(
        "log",
        F.lit(""),
        lambda so_far, e: F.when(e["kind"] == "delta", F.concat(so_far, e["text"])).when(e["kind"] == "regenerate", "").otherwise(e["text"]),
    )
    messages = messages.select("conv_id", "turn", "part", F.col("log")[0]["role"].alias("role"), text.alias("text"), "created")
    left = _with_earlier_reset(messages, resets, F.lit(float("inf"))).where("reset is null or created > reset")
    return left.select("conv_id", "turn", "part", "role", "text")


def _render_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rendered = [render([(turn["role"], turn["text"]) for turn in turns]) for turns in batch["turns"]]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [r[0] for r in rendered], "learned": [r[1] for r in rendered]})


def format_conversations(events: DataFrame) -> DataFrame:
    """Rows (conv_id, formatted, learned), one per conversation.

    ``learned`` lists start and length, in characters of ``formatted``, of the
    assistant's texts.  Messages that share a turn are ordered by role and
    text.  Rows without a conv_id are one conversation; rows without a turn
    come first.
    """
    turns = final_messages(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "part", "role", "text"))).alias("turns"))
    turns = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(_render_rows, f"conv_id {id_type}, formatted string, learned array<struct<start: long, length: long>>")


def _digest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(batch["conv_id"], batch["formatted"], batch["learned"]):
            turns = read_turns(formatted)
            read = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)
            rows.append((conv_id, len(turns), hashlib.sha256(read.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds when it is read back: turn count and digests.

    ``conversations`` has finished messages (conv_id, turn, role, text).
    """
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    formatted = format_conversations(events)
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(
        _digest_rows,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
