"""Stretches of words that repeat with a period, as left behind by broken generators and scrapers.

A run is a stretch of consecutive words in which words one period apart are
equal, at least ``EXPONENT`` periods and ``SHORTEST`` words long, and which no
neighbouring word extends. All runs of a text are found, whatever their period:

* short periods by comparing each word with the one that many places earlier;
* longer ones from minimizers. Among the hashes of all word sequences of one
  length, the smallest in each window is marked. Inside a run the same marks
  return after one period, so the distance between a mark and the next equal
  one proposes a period, and the proposal is extended as far as it holds. Each
  scale has windows and sequences twice as long as the one before and finds
  periods twice as long, so the work grows with n log n for n words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldstone.llm import words as W

SHORTEST, EXPONENT = 6, 4
COMPARED_LAGS = 16  # periods up to here are found by comparison, longer ones from minimizers
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string"


@dataclass
class Runs:
    """Runs as parallel arrays; ``start`` is an index into the words that were searched."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    def take(self, which: np.ndarray) -> Runs:
        return Runs(self.start[which], self.length[which], self.period[which])


def _joined(parts: list[Runs]) -> Runs:
    empty = np.zeros(0, np.int64)
    return Runs(*[np.concatenate([empty, *[getattr(p, c) for p in parts]]) for c in ("start", "length", "period")])


def _at_lag(words: np.ndarray, lag: int) -> Runs:
    """Runs of period ``lag`` (or a divisor of it), from comparing all words that far apart."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]]).view(np.int8)))
    start, length = edges[::2], edges[1::2] - edges[::2] + lag
    long = length >= max(SHORTEST, EXPONENT * lag)
    return Runs(start[long], length[long], np.full(int(long.sum()), lag))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values, from windows of doubling width."""
    have = 1
    while 2 * have <= width:
        values, have = pick(values[:-have], values[have:]), 2 * have
    return pick(values[:len(values) - (width - have)], values[width - have:])


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest of some ``width`` neighbouring values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    lowest = _sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == values)


def _proposals(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``scale`` to ``2 * scale - 1``, at least one in each run of such a period.

    Sequences as long as any of these periods are equal inside a run only
    when they stand whole periods apart, so the next equal mark is one period away.
    """
    if len(words) < EXPONENT * scale:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sequences = W.runs(words, 2 * scale - 1)
    marks = minimizers(sequences, scale)
    marks = marks[np.argsort(sequences[marks], kind="stable")]
    gap = np.diff(marks)
    fits = (sequences[marks[1:]] == sequences[marks[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    return marks[:-1][fits], gap[fits]


def _extended(words: np.ndarray, at: np.ndarray, lag: np.ndarray) -> Runs:
    """The longest stretch around each position in which words ``lag`` apart are equal.

    Lengths are found by bisection over hashes of prefixes, then compared word by word.
    """
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), W.ODD)]))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:-1])])

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (upto[b] - upto[a]) * power[lag] == upto[b + lag] - upto[a + lag]

    first, last = at.copy(), at.copy()
    for bit in reversed(range(int(len(words)).bit_length())):
        back = np.maximum(first - (1 << bit), 0)
        first = np.where(same(back, first), back, first)
        ahead = np.minimum(last + (1 << bit), len(words) - lag)
        last = np.where(same(last, ahead), ahead, last)
    found = np.unique(np.stack([first, last - first + lag, lag]), axis=1)
    found = found[:, found[1] >= np.maximum(SHORTEST, EXPONENT * found[2])]
    exact = np.array([np.array_equal(words[s:s + n - p], words[s + p:s + n]) for s, n, p in found.T], bool)
    # Unequal stretches can share a hash; then every word is compared at that lag.
    return _joined([Runs(*found[:, exact]), *[_at_lag(words, p) for p in np.unique(found[2, ~exact])]])


def find_runs(words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, Runs]:
    """All runs in some texts, given the hashes of all their words and each text's number of words.

    Returns each run's text and the runs with starts counted from the text's
    first word, sorted by text, start and period. Every period is the smallest.
    """
    text = np.repeat(np.arange(len(size)), size + 1)
    begin = np.cumsum(size + 1) - (size + 1)
    line = np.empty(len(text), np.uint64)
    ends = begin + size
    inside = np.ones(len(line), bool)
    inside[ends] = False
    line[inside] = words
    line[ends] = W.mix(np.arange(len(size), dtype=np.uint64) + W.MIX_1)  # a different mark after each text

    longest = int(size.max(initial=0))
    found = [_at_lag(line, lag) for lag in range(1, min(COMPARED_LAGS, longest // EXPONENT) + 1)]
    scale = COMPARED_LAGS + 1
    while EXPONENT * scale <= longest:
        place = np.flatnonzero(size[text] >= EXPONENT * scale)  # whole texts, each with its end mark
        part = _extended(line[place], *_proposals(line[place], scale))
        found.append(Runs(place[part.start], part.length, part.period))
        scale *= 2
    runs = _joined(found)
    runs = runs.take(np.lexsort([runs.period, runs.length, runs.start]))
    again = (np.diff(runs.start) == 0) & (np.diff(runs.length) == 0)
    runs = runs.take(np.concatenate([[True], ~again])[:len(runs.start)])
    runs = runs.take(np.lexsort([runs.period, runs.start]))
    row = text[runs.start]
    return row, Runs(runs.start - begin[row], runs.length, runs.period)


def _collapsed(texts: W.Texts, found: W.Spans, size: np.ndarray, row: np.ndarray, runs: Runs) -> list[str]:
    """Each text's words joined by spaces, without those that a run contains after its first period."""
    begin = np.cumsum(size) - size
    first = begin[row] + runs.start
    cover = np.zeros(len(found.row) + 1, np.int64)
    np.add.at(cover, first + runs.period, 1)
    np.add.at(cover, first + runs.length, -1)
    kept = np.cumsum(cover)[:-1] == 0
    starts, ends = found.starts[kept].tolist(), found.ends[kept].tolist()
    upto = np.concatenate([[0], np.cumsum(W.per_row(found.row[kept], None, len(size)))]).tolist()
    raw = texts.data.tobytes()
    return [b" ".join([raw[s:e] for s, e in zip(starts[a:b], ends[a:b])]).decode() for a, b in zip(upto, upto[1:])]


def _search(column: pa.Array) -> list[pa.Array]:
    texts = W.from_arrow(column)
    found = W.spans(texts)
    size = W.per_row(found.row, None, len(texts))
    row, runs = find_runs(W.hash_spans(texts.data, found.starts, found.ends), size)
    upto = np.concatenate([[0], np.cumsum(W.per_row(row, None, len(texts)))])
    fields = pa.StructArray.from_arrays([pa.array(runs.start), pa.array(runs.length), pa.array(runs.period)],
                                        names=["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(upto, pa.int32()), fields), pa.array(_collapsed(texts, found, size, row, runs), pa.string())]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` by start and period, and ``collapsed_text``.

    The collapsed text keeps each run's first period and all words outside
    runs, joined by single spaces. Null and empty texts have no runs and an
    empty collapsed text. Repeated rows give repeated results; an empty table
    gives an empty one. Other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return W.with_text_columns(narrow, "text", StructType.fromDDL(RUNS), _search, ["doc_id"])


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repetitions, and digests of all runs and the collapsed text.

    Of runs with equally many repetitions the earliest counts, then that with the shorter period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return collapsed.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
