"""Conversations as training texts of a bounded number of tokens, with a mask for the loss.

A long conversation is cut between turns into several windows. Every window
after the system turn begins with it and repeats the latest turns before the
cut, as far as a budget of its own allows, so that answers keep their context.
The loss covers what the assistant says, and each answer only once: repeated
turns are never under the mask.

In the text a turn is written ``<turn>role</role>text</turn>``. Where a role or text
holds one of these marks, or ends in backslashes, backslashes are added, so
that every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from fieldstone.llm import words as W
from fieldstone.llm.tokens import Tokenizer

BEGIN, SAYS, END = "<turn>", "</role>", "</turn>"
BUDGET, HISTORY_TOKENS, HISTORY_TURNS = 2048, 512, 8
CHAPTER = 1024  # turn numbers that are windowed together
NO_NUMBER = -(1 << 62)
SYSTEM, ASSISTANT = "system", "assistant"
LED, LEAD, OWN = 0, 1, 2  # a copy of the system turn, of a turn just before the chapter, and the chapter's turns
BATCH_ROWS = 256

_MARKS = "|".join(map(re.escape, (BEGIN, SAYS, END)))
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*)({_MARKS}|\Z)")
_TRUE_MARK = re.compile(rf"(?<!\\)((?:\\\\)*)({_MARKS})")
WINDOWS = "chapter long, window int, text string, n_tokens long, repeated int, loss_start array<int>, loss_end array<int>"


def escape(text: str) -> str:
    """``text`` with an odd number of backslashes before each mark in it and an even number at its end."""
    if "<" not in text and not text.endswith("\\"):
        return text
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    if "\\" not in text:
        return text
    return _TO_ESCAPE.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    start, role = 0, ""
    for mark in _TRUE_MARK.finditer(window):
        content = unescape(window[start:mark.end(1)])
        if mark[2] == SAYS:
            role = content
        elif mark[2] == END:
            yield role, content
        start = mark.end()


def _write_turns(ranks):
    """Format each turn, count its tokens and say where its text begins."""
    def run(batches):
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            for part in W.slices(batch, batch.num_columns - 1):
                heads = [BEGIN + escape(role) + SAYS for role in part.column("role").to_pylist()]
                written = pa.array([head + escape(text) + END for head, text in zip(heads, part.column("text").to_pylist())], pa.string())
                _, offsets = tokenizer.encode(W.from_arrow(written), 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], written, pa.array([len(head) for head in heads], pa.int32()), pa.array(np.diff(offsets) - 1)],
                    names=[*part.schema.names[:-1], "written", "head", "tokens"])

    return run


def cut_windows(turns: Iterable[tuple], budget: int, history_tokens: int, history_turns: int) -> Iterator[tuple]:
    """Rows of ``WINDOWS`` from turns sorted by conversation, chapter, kind and number.

    ``upto`` is the prefix sum of tokens up to and with a turn, so the size of
    any span is the difference of two. One window and the turns that the next
    may repeat are held at a time.
    """
    key, new = None, []
    for conv_id, chapter, kind, at, role, written, head, tokens, upto in turns:
        if (conv_id, chapter) != key:
            if new:
                yield _window(key, n, repeated, new, size)
            key, n, new, system, earlier = (conv_id, chapter), 0, [], None, deque()
        before = upto - tokens
        if kind == OWN:
            if new and fixed + upto - base > budget:
                yield _window(key, n, repeated, new, size)
                n, new = n + 1, []
            if not new:
                fixed, history = system[1] if system else 0, [e for e in earlier if e[0] >= at - history_turns]
                while history and fixed + upto - history[0][1] > budget:
                    history.pop(0)
                base = history[0][1] if history else before
                repeated = ([system[0]] if system else []) + [text for _, _, text in history]
            new.append((written, head if role == ASSISTANT else None))
            size = fixed + upto - base
        if role == SYSTEM:
            system = system or (written, tokens)
        else:
            earlier.append((at, before, written))
        while earlier and (upto - earlier[0][1] > history_tokens or earlier[0][0] < at - history_turns):
            earlier.popleft()
    if new:
        yield _window(key, n, repeated, new, size)


def _window(key: tuple, n: int, repeated: list[str], new: list[tuple], size: int) -> tuple:
    at, starts, ends = sum(map(len, repeated)), [], []
    for written, head in new:
        if head is not None:
            starts.append(at + head)
            ends.append(at + len(written) - len(END))
        at += len(written)
    return (*key, n, "".join(repeated + [written for written, _ in new]), size, len(repeated), starts, ends)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``BATCH_ROWS``."""
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*[column.to_pylist() for column in batch.slice(i, BATCH_ROWS).columns])


def format_conversations(turns: DataFrame, rank_file: str, budget: int = BUDGET, history_tokens: int = HISTORY_TOKENS,
                         history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of the conversations in ``turns(conv_id, turn, role, text)``, with the columns ``conv_id`` and ``WINDOWS``.

    A window holds at most ``budget`` tokens; only a turn that is itself longer
    exceeds it, alone with the system turn. Its first ``repeated`` turns stand
    in an earlier window too. ``loss_start`` and ``loss_end`` are the character
    ranges under the mask. The system turn is the first with that role.

    Null roles and texts count as empty, null turn numbers come first, and rows
    of one number are ordered by role and text. Repeated rows are repeated
    turns. Other columns are not read. An empty table gives an empty result.

    Turn numbers are cut into chapters, and windows do not reach across them.
    A chapter gets a copy of the system turn and of the turns just before it,
    so a conversation of any length is spread over many tasks.
    """
    spark = turns.sparkSession
    plain = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(NO_NUMBER)).alias("at"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chapter = F.floor(F.col("at") / CHAPTER).cast("long")
    near_end = F.pmod("at", F.lit(CHAPTER)) >= CHAPTER - history_turns
    shown = plain.withColumn("ahead", F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    own = shown.select("conv_id", (chapter + F.col("ahead")).alias("chapter"), F.when(F.col("ahead") == 0, OWN).otherwise(LEAD).alias("kind"),
                       "at", "role", "text")
    first = plain.where(F.col("role") == SYSTEM).groupBy("conv_id").agg(F.min(F.struct("at", "role", "text")).alias("said"))
    later = plain.select("conv_id", chapter.alias("chapter")).distinct().join(first, "conv_id")
    led = (later.where(F.col("chapter") > F.floor(F.col("said.at") / CHAPTER))
           .select("conv_id", "chapter", F.lit(LED).alias("kind"), "said.*"))

    source = own.unionByName(led)
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    written = source.mapInArrow(_write_turns(ranks), ", ".join([*fields, "written string, head int, tokens long"]))
    order = ["kind", "at", "role", "written"]
    summed = F.sum("tokens").over(Window.partitionBy("conv_id", "chapter").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ready = written.withColumn("upto", summed).sortWithinPartitions("conv_id", "chapter", *order)
    schema = f"{fields[0]}, {WINDOWS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ready.mapInArrow(lambda batches: _batches(cut_windows(_rows(batches), budget, history_tokens, history_turns), arrow), schema)


def _digests(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from its windows in order."""
    conv, begun = None, False
    for conv_id, text, repeated, starts, ends in rows:
        if not begun or conv_id != conv:
            if begun:
                yield conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
            conv, begun, n_turns, loss_chars, chars = conv_id, True, 0, 0, 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
        for role, said in islice(read_turns(text), repeated, None):
            turns.update(f"{role}\n{said}\n".encode())
            n_turns += 1
        for a, b in zip(starts, ends):
            learnt = unescape(text[a:b])
            loss.update(learnt.encode())
            loss_chars += len(learnt)
        chars += len(text)
    if begun:
        yield conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation its turns, what the loss covers, and the size of all windows."""
    schema = (f"{windows.select('conv_id').schema.simpleString()[7:-1].replace(':', ' ', 1)}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "chapter", "window")
            .select("conv_id", "text", "repeated", "loss_start", "loss_end")
            .mapInArrow(lambda batches: _batches(_digests(_rows(batches)), arrow), schema))
