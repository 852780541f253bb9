"""Chat formatting: conversations are rebuilt from their event log, then rendered.

An event belongs to a message of a conversation and has a place in the log:
``start`` opens a message with a first piece of text, ``delta`` adds a streamed
piece, and ``edit`` and ``regenerate`` replace all text so far (null text: none). The
fold of a message in log order is therefore its last replacement and the deltas
after it. Messages follow one another by their key.

Each turn is rendered between marks of its role. A mark inside a text gets one
backslash more after its first character, and one less when it is read back, so any
text survives. The loss mask covers the assistants' texts.

A message without a role has an empty one. Events without a
conversation form a conversation of their own. An event that occurs twice in a log
counts twice. Other columns are ignored; an empty log gives no turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_MARKS = ("[ROLE]", "[/ROLE]")  # the role's name and a line feed come first
TRAINED_ROLE = "assistant"

_MARK_ENDS = r"/?INST\]|/?ROLE\]|/?s>|</?SYS>>"
_PLAIN = rf"([\[<])(\\*)({_MARK_ENDS})"
_ESCAPED = re.compile(rf"([\[<])\\(\\*)({_MARK_ENDS})")


def messages(events: DataFrame) -> DataFrame:
    """Fold (conversation, message, place, kind, role, text) events into final messages.

    Messages are folded apart from each other, so a conversation with a large share of
    all events is spread over tasks.
    """
    event = F.struct("place", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    return (
        events.groupBy("conversation", "message")
        .agg(F.sort_array(F.collect_list(event)).alias("log"))
        .selectExpr(
            "conversation", "message", "log",
            "coalesce(array_max(transform(log, (e, i) -> CASE WHEN e.kind <> 'delta' THEN i END)), 0) AS since",
        )
        .selectExpr(
            "conversation", "message",
            "coalesce(get(filter(log, e -> e.role IS NOT NULL), 0).role, '') AS role",
            "array_join(transform(slice(log, since + 1, size(log)), e -> e.text), '') AS text",
        )
    )


def rendered(turns: DataFrame) -> DataFrame:
    """Add to each message its part of the formatted conversation.

    ``part`` is the marked and escaped turn. ``loss_start`` and ``loss_chars`` tell
    where in it the text to learn lies; no text is learnt where ``loss_chars`` is 0.
    """
    escaped = lambda column: F.regexp_replace(column, _PLAIN, r"$1\\$2$3")
    head = F.concat(F.lit(OTHER_MARKS[0]), F.regexp_replace(escaped("role"), "\n", " "), F.lit("\n"))
    tail = F.lit(OTHER_MARKS[1])
    for role, (opening, closing) in MARKS.items():
        head = F.when(F.col("role") == role, F.lit(opening)).otherwise(head)
        tail = F.when(F.col("role") == role, F.lit(closing)).otherwise(tail)
    trained = F.col("role") == TRAINED_ROLE
    return (
        turns.withColumns({"head": head, "body": escaped("text"), "tail": tail})
        .select(
            *turns.columns, F.concat("head", "body", "tail").alias("part"),
            F.when(trained, F.length("head")).otherwise(0).alias("loss_start"),
            F.when(trained, F.length("body")).otherwise(0).alias("loss_chars"),
        )
    )


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parsed(part: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    for role, (opening, closing) in MARKS.items():
        if part.startswith(opening):
            return role, unescaped(part[len(opening):-len(closing)])
    role, _, text = part[len(OTHER_MARKS[0]):-len(OTHER_MARKS[1])].partition("\n")
    return unescaped(role), unescaped(text)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each, with digests of turns and learnt text.

    Turns arrive sorted and are hashed as they pass, so memory holds one turn at a
    time however long a conversation is.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [current, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        turns = 0
        for batch in batches:
            done = []
            for conversation, part, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if not turns or conversation != current:
                    if turns:
                        done.append(row())
                    current, turns, chars, loss_chars = conversation, 0, 0, 0
                    whole, loss = hashlib.sha256(), hashlib.sha256()
                role, text = parsed(part)
                learnt = unescaped(part[start:start + size])
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learnt.encode())
                turns, chars, loss_chars = turns + 1, chars + len(part), loss_chars + len(learnt)
            yield from done
        if turns:
            yield row()

    return (
        parts.repartition("conversation").sortWithinPartitions("conversation", "message")
        .select("conversation", "part", "loss_start", "loss_chars")
        .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
