"""Secrets in texts: known key formats, and values near credential words that would be hard to guess.

Besides matches of fixed formats, each value that follows a credential word
is priced like a password: dynamic programming finds the cheapest way to cut
it into dictionary words, dates, repeats, keyboard walks and brute-force
stretches, and the product of the parts' guesses says how many tries an
attacker needs. ``password: tuesday2024`` is cheap and stays; a random token
is not.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldstone.llm import words as W
from fieldstone.llm.scratch import unused_name

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name with a credential word, at most a few joining words or signs, and the value.
CONTEXT = re.compile(
    r"""(?ai)(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_ -]?key|(?:access|private|auth)[_ -]?key)"""
    r"""(?:[_-](?!(?:ur[il]|link|path|file|dir|name|endpoint|policy|hint)\b)[a-z0-9]{1,32}){0,4}\b"""
    r"""["']?(?:\x20+(?:is|was)\b|\x20*(?::=|=>|[:=]))\x20*["'`]?([^\s"'`,;<>]{8,})""")
MIN_LOG10_GUESSES = 12.0
WALKS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn",
         "7ujm", "0987654321", "abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba")
WELL_BEGUN = 32  # units after which no new repeat of the same unit is begun
DAY, MONTH = r"(?:3[01]|[12]\d|0?[1-9])", r"(?:1[0-2]|0?[1-9])"
DATE = re.compile(rf"(?a)(?:19|20)\d\d[-/._]?{MONTH}[-/._]?{DAY}|{DAY}[-/._]?{MONTH}[-/._]?(?:(?:19|20)?\d\d)|(?:19|20)\d\d")
PLAIN = str.maketrans("01345$@7", "oleassat")


def word_ranks(rank_file: str) -> dict[str, int]:
    """Common words with their frequency rank, from a byte-pair vocabulary in merge order (``.tiktoken``)."""
    ranks: dict[str, int] = {}
    with open(rank_file, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower()
            if len(piece) >= 3 and piece.isalpha():
                ranks.setdefault(piece, len(ranks) + 1)
    return ranks


def _brute(text: str) -> float:
    """log10 guesses for one character of ``text``'s kind."""
    return 1.0 if text.isdigit() else 1.42 if text.isascii() and text.isalpha() else 1.52


def _parts(value: str, low: str, plain: str, start: int, ranks: dict[str, int]) -> Iterator[tuple[int, float]]:
    """The end and log10 guesses of everything that can stand at ``start``: a part may end anywhere that leaves it one."""
    yield start + 1, _brute(value[start])
    for end in range(start + 3, min(len(value), start + 20) + 1) if plain[start].isalpha() else ():
        rank = ranks.get(low[start:end])
        swapped = ranks.get(plain[start:end]) if rank is None else None
        if rank or swapped:
            case = 0.0 if value[start:end] == low[start:end] else 0.3 if value[start + 1:end] == low[start + 1:end] else 1.0
            yield end, math.log10(rank or 4 * swapped) + case
    if value[start].isdigit():
        for end in range(start + 4, min(len(value), start + 10) + 1):
            if DATE.fullmatch(value, start, end):
                yield end, math.log10(365 * 100 if end - start > 4 else 100)
    for unit in range(1, 5):
        repeated, end = value[start:start + unit], start + unit
        if repeated in (repeated + repeated)[1:-1] or value.endswith(repeated * WELL_BEGUN, 0, start):
            continue  # a shorter unit, or the repeat that is under way, is cheaper
        while end < len(value) and value[end] == value[end - unit]:
            end += 1
            if end - start >= max(3, 2 * unit):
                yield end, sum(map(_brute, repeated)) + math.log10(-(-(end - start) // unit))
    for walk in WALKS:
        at, end = walk.find(low[start]), start
        while at >= 0 and end < len(low) and at + end - start < len(walk) and low[end] == walk[at + end - start]:
            end += 1
            if end - start >= 3:
                yield end, math.log10(len(WALKS) * 10 * (end - start))


def log10_guesses(value: str, ranks: dict[str, int], enough: float = MIN_LOG10_GUESSES) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``; each further part costs a factor of 2.

    Neighbouring characters that must be guessed one by one are one part.
    Beginnings that already cost ``enough`` are not continued, so a dearer value may give infinity.
    """
    low = value.lower()
    plain = low.translate(PLAIN)
    known = [0.0] + [math.inf] * len(value)  # the cheapest way to each place whose last part is of a known kind
    brute = [math.inf] * (len(value) + 1)  # the same, ending in single characters
    for start in range(len(value)):
        best = min(known[start], brute[start])
        if best >= enough:
            continue
        fresh = best + (math.log10(2) if start else 0.0)
        (_, one), *others = _parts(value, low, plain, start, ranks)
        brute[start + 1] = min(brute[start] + one, fresh + one)
        for end, cost in others:
            known[end] = min(known[end], fresh + cost)
    return min(known[-1], brute[-1])


def find_spans(text: str, guesses) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; ``guesses`` prices a value. Ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guesses(m[1]) >= MIN_LOG10_GUESSES]
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with each stretch covered by spans replaced by one mark."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _pricer(shared):
    """A cached pricing function, made once in each worker."""
    made = []

    def guesses(value: str) -> float:
        if not made:
            made.append(lru_cache(1 << 14)(lambda v: log10_guesses(v, shared.value)))
        return made[0](value)

    return guesses


def secret_spans(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts of fixed-format secrets, their digest, and all spans as ``kind:start:end``.

    Offsets count characters of the whole text. Null and empty texts have no
    secrets. Repeated rows give repeated results.
    """
    guesses = _pricer(docs.sparkSession.sparkContext.broadcast(word_ranks(rank_file)))
    fields = StructType([*[StructField(f"n_{k}", LongType()) for k in KINDS],
                         StructField("base_sha256", StringType()), StructField("spans", StringType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = []
        for value in column.to_pylist():
            spans = find_spans(value or "", guesses)
            base = written([s for s in spans if s[1] < 3])
            rows.append([*[sum(s[1] == k for s in spans) for k in range(4)],
                         hashlib.sha256(base.encode()).hexdigest(), written(spans)])
        return [pa.array([r[i] for r in rows], pa.int64() if i < 4 else pa.string()) for i in range(6)]

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return W.with_text_columns(narrow, "text", fields, compute, ["doc_id"])


def redact_secrets(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced by a mark; all columns, rows and null texts stay."""
    guesses = _pricer(docs.sparkSession.sparkContext.broadcast(word_ranks(rank_file)))
    clean = unused_name(docs, "clean_text")

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([None if t is None else redact(t, find_spans(t, guesses)) for t in column.to_pylist()], pa.string())]

    kept = [c for c in docs.columns if c != text]
    out = W.with_text_columns(docs, text, StructType([StructField(clean, StringType())]), compute, kept)
    return out.select(*[out[clean].alias(c) if c == text else out[c] for c in docs.columns])
