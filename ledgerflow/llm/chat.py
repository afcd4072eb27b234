"""Conversations as training texts: turn-aligned windows within a token budget, with a loss mask.

Each turn is written between markers; strings in a text that look like control
strings get a backslash after their first character, which reading removes
again. Running sums of the turns' tokens decide where a window ends. The next
one repeats the system turn and the last turns before it, as far as the budget for
history allows. Only assistant texts that a window shows for the first time are
under its loss mask.

Turns are escaped and their tokens counted wherever they are. Only then do those of
a conversation come together, sorted, and are written as they come. So a
conversation of any length needs the memory of one window, and the costly work on
it is shared.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.packing import Tokenizer

WINDOW_TOKENS, HISTORY_TOKENS = 2048, 512

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What starts like a control string of this or other common chat templates.
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|[A-Za-z_]+\|>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted window."""
    for turn in _TURN.finditer(window):
        yield unescape(turn[1]), unescape(turn[2])


class _Turn:
    """``body`` is the escaped text, ``tokens`` the number of tokens with the markers."""

    def __init__(self, role: str, body: str, tokens: int = 0):
        self.role, self.head, self.body, self.tokens = role, f"{TURN}{escape(role)}{TEXT}", body, tokens
        self.text = f"{self.head}{self.body}{END}"


class _Conversation:
    """Turns of one conversation on their way into windows."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: _Turn | None = None
        self.turns: list[_Turn] = []
        self.sums = [0]  # tokens before each turn of the window, and after the last
        self.repeated = self.number = 0

    def add(self, turn: _Turn) -> Iterator[dict]:
        if len(self.turns) > self.repeated and self.sums[-1] + turn.tokens > self.budget:
            yield self.window()
            self._start_with_history(turn.tokens)
        if not self.number and not self.turns and turn.role == "system":
            self.system = turn
        self._append(turn)

    def _append(self, turn: _Turn) -> None:
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)

    def _start_with_history(self, needed: int) -> None:
        """The system turn and the last turns, as far as they fit beside the ``needed`` tokens."""
        room = self.budget - needed
        start = [self.system] if self.system and self.system.tokens <= room else []
        room = min(self.history, room - sum(t.tokens for t in start))
        first = len(self.turns)
        while first and self.turns[first - 1] is not self.system and self.sums[-1] - self.sums[first - 1] <= room:
            first -= 1
        kept = start + self.turns[first:]
        self.turns, self.sums, self.repeated = [], [0], len(kept)
        for turn in kept:
            self._append(turn)

    def window(self) -> dict:
        loss, at = [], 0
        for k, turn in enumerate(self.turns):
            if k >= self.repeated and turn.role == "assistant":
                start = at + len(turn.head)
                loss.append({"start": start, "end": start + len(turn.body)})
            at += len(turn.text)
        self.number += 1
        return {
            "conv_id": self.conv_id,
            "window": self.number - 1,
            "text": "".join(t.text for t in self.turns),
            "loss": loss,
            "repeated": self.repeated,
            "tokens": self.sums[-1],
        }


_WINDOW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("repeated", pa.int64()),
        ("tokens", pa.int64()),
    ]
)


def format_conversations(
    conversations: DataFrame,
    tokenizer_dir: str | None = None,
    budget: int = WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, loss, repeated, tokens.

    ``loss`` has the code points of the text to learn, ``repeated`` the number of
    turns at the start that an earlier window had. A turn that alone exceeds the
    budget gets a window of its own, uncut. Null texts and roles are empty; turns
    with equal numbers are ordered by role and text; rows without a conv_id form
    one conversation.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The turns with their numbers of tokens, and the escaped text where it differs."""
        tokenizer = Tokenizer(folder)
        for batch in batches:
            escaped, tokens = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                turn = _Turn(role, escape(text))
                escaped.append(None if turn.body == text else turn.body)
                tokens.append(len(tokenizer.encode(turn.text)))
            arrays = [*batch.columns, pa.array(escaped, pa.string()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "escaped", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done: list[dict] = []
            names = ("conv_id", "role", "text", "escaped", "tokens")
            for conv_id, role, text, escaped, tokens in zip(*(batch[c].to_pylist() for c in names)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.window())
                    current = _Conversation(conv_id, budget, history)
                done += current.add(_Turn(role, text if escaped is None else escaped, tokens))
            yield pa.RecordBatch.from_pylist(done, _WINDOW)
        if current:
            yield pa.RecordBatch.from_pylist([current.window()], _WINDOW)

    turns = conversations.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    prepared = turns.withColumns({"escaped": F.lit(None).cast("string"), "tokens": F.lit(None).cast("long")}).schema
    turns = turns.mapInArrow(prepare, prepared)
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, window long, text string, loss array<struct<start:long,end:long>>, repeated long, tokens long"
    return turns.mapInArrow(write, schema)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, loss: list[dict], repeated: int) -> None:
        self.formatted_chars += len(text)
        for role, said in list(read_turns(text))[repeated:]:
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescape(text[span["start"] : span["end"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (
            self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
        )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each
    turn), loss_chars, loss_sha256 (all text under the loss masks) and
    formatted_chars (of all windows).
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, *window in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss", "repeated"))):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(*window)
            if done:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*done), schema)], schema)
                done = []
        if current:
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip(current.row(), schema)], schema)

    windows = windows.select("conv_id", "window", "text", "loss", "repeated")
    windows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return windows.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
