"""Chat formatting: turns become text segments, each with a training-loss flag.

A declarative template says how each role's turns are marked, which segments
count for the loss, and which role may follow which. A finite-state machine
over the roles checks the order of turns. Marks that occur inside a text are
escaped, so a text can't pose as another turn, and unescaping gives the text
back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Segments of a turn, and the state machine of roles.

    ``turn`` lists segments: a mark, or ``role`` or ``text`` for the turn's
    own. ``loss_roles`` have their text under the loss. ``follows`` maps a
    state (``start`` or the last turn's role) to the roles that may come next.
    Every mark starts with ``<|`` and ends with ``|>``.
    """

    turn: tuple[str, ...] = ("<|turn|>", "role", "<|says|>", "text", "<|end|>")
    loss_roles: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant"}),
        }
    )

    @property
    def marks(self) -> list[str]:
        return [s for s in self.turn if s not in ("role", "text")]

    def _inside(self) -> str:
        return "|".join(re.escape(m[2:]) for m in self.marks)

    def escape(self, text: str) -> str:
        r"""``<|end|>`` becomes ``<\|end|>``, and ``<\|end|>`` becomes ``<\\|end|>``."""
        return re.sub(rf"<(\\*)\|(?={self._inside()})", r"<\1\\|", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"<\\(\\*)\|(?={self._inside()})", r"<\1|", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """(text, counts for the loss) of one turn's segments, in order."""
        own = {"role": (self.escape(role), False), "text": (self.escape(text), role in self.loss_roles)}
        return [own.get(s, (s, False)) for s in self.turn]

    def parse(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        pattern = "".join(f"(?P<{s}>.*?)" if s in ("role", "text") else re.escape(s) for s in self.turn)
        found = re.fullmatch(pattern, formatted, re.DOTALL)
        if not found:
            raise ValueError("not a formatted turn")
        return self.unescape(found["role"]), self.unescape(found["text"])


FORMATTED = "conv_id long, turn long, segments array<struct<text:string,loss:boolean>>, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format every turn: conv_id, turn, segments, in_order.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    A conversation is formatted whether or not its roles come in a valid
    order; ``in_order`` is false from the first turn that the state machine
    refuses. Null text and role are empty, rows without a conv_id form one
    conversation, and rows that repeat a turn number all count, ordered by
    role and text. Rows come out conversation by conversation in turn order.
    Turns stream through a task one by one, so a conversation may have any
    number of them.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), START
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, state = row["conv_id"], START
                state = row["role"] if state is not None and row["role"] in template.follows.get(state, ()) else None
                segments = [{"text": t, "loss": x} for t, x in template.segments(row["role"], row["text"])]
                out.append({"conv_id": current, "turn": row["turn"], "segments": segments, "in_order": state is not None})
            yield pa.RecordBatch.from_pylist(out, schema=FORMATTED_ARROW)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars, self.in_order = conv_id, 0, 0, 0, True
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, template: ChatTemplate, segments: list[dict], in_order: bool) -> None:
        formatted = "".join(s["text"] for s in segments)
        role, text = template.parse(formatted)
        learnt = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learnt.encode())
        self.n_turns += 1
        self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)
        self.in_order &= in_order

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars, "in_order": self.in_order,
        }


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted turns back and summarize each conversation.

    ``formatted`` is the output of ``format_conversations``, in its order.
    turns_sha256 covers role, line feed, text, line feed of every turn as
    parsed from the formatted text; loss_chars and loss_sha256 cover the
    unescaped text under the loss.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Conversation(row["conv_id"])
                now.add(template, row["segments"], row["in_order"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=DIGESTS_ARROW)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=DIGESTS_ARROW)

    return formatted.mapInArrow(run, DIGESTS)


DIGESTS_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
)
FORMATTED_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("in_order", pa.bool_())]
)
