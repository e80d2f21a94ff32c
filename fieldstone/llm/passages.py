"""Removing passages that an earlier document, or the same one, already has.

A window is ``WINDOW`` consecutive words. Each window is filed under its seed,
the ``SEED``-word run in it with the smallest hash, so equal windows have equal
seeds. Neighbouring windows with one seed form a fragment, and only fragments
whose seed occurs again can hold repeated text. Equal fragments are counted
first, with the earliest of them; that settles copies of any number. Where very
many different fragments share a seed, their windows are counted in the same
way. Other fragments that share a seed but differ are dealt into shards. A shard builds a compressed
FM-index of its fragments and streams them past it: backward search gives each
window's other occurrences, and the windows with an earlier one are reported.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.llm import words as W
from fieldstone.llm.fmindex import FMIndex
from fieldstone.llm.neighbours import whole_groups
from fieldstone.llm.scratch import Scratch

WINDOW, SEED = 20, 8
SHARD_FRAGMENTS = 10_000
KEY = ["doc_id", "version"]
FRAGMENT = "start int, n int, seed long, content long"


def fragments(texts: W.Texts) -> tuple[np.ndarray, ...]:
    """``row, start, n, seed, content`` of each fragment: its text, first window, number of windows and two hashes."""
    found = W.spans(texts)
    hashes = W.hash_spans(texts.data, found.starts, found.ends)
    windows, seeds = W.runs(hashes, WINDOW), W.runs(hashes, SEED)
    at = np.flatnonzero(found.row[WINDOW - 1:] == found.row[:len(windows)]) if len(windows) else np.zeros(0, np.int64)
    seed, place = seeds[at], at
    for shift in range(1, WINDOW - SEED + 1):
        other = seeds[at + shift]
        smaller = other < seed
        seed, place = np.where(smaller, other, seed), np.where(smaller, at + shift, place)
    row = found.row[at]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])])) if len(at) else at
    n = np.diff(np.append(first, len(at)))
    content = W.mix(windows[at[first]] + W.mix(windows[at[first + n - 1]] + n.astype(np.uint64)))
    text_start = np.searchsorted(found.row, row[first])
    return row[first], at[first] - text_start, n, seed[first], content


def _list_fragments(batches):
    for batch in batches:
        for part in W.slices(batch, 2):
            row, start, n, seed, content = fragments(W.from_arrow(part.column(2)))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(i).take(pa.array(row)) for i in (0, 1)], pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                 pa.array(seed.view(np.int64)), pa.array(content.view(np.int64))],
                names=[*KEY, "start", "n", "seed", "content"])


def _cut_words(batches):
    """The word hashes of listed fragments."""
    for batch in batches:
        for part in W.slices(batch, 2):
            texts = W.from_arrow(part.column(2))
            found = W.spans(texts)
            hashes = W.hash_spans(texts.data, found.starts, found.ends)
            asked = part.column(3)
            row = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
            start, n, shard = (asked.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            begin = np.searchsorted(found.row, row) + start
            size = n + WINDOW - 1
            upto = np.concatenate([[0], np.cumsum(size)])
            words = hashes[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
            lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(i).take(pa.array(row)) for i in (0, 1)], pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                 pa.array(shard), lists], names=[*KEY, "start", "n", "shard", "words"])


def _list_windows(batches):
    """Each window of listed fragments, with a hash of its words."""
    for batch in batches:
        for part in W.slices(batch, 2):
            texts = W.from_arrow(part.column(2))
            found = W.spans(texts)
            windows = W.runs(W.hash_spans(texts.data, found.starts, found.ends), WINDOW)
            asked = part.column(3)
            start, n = (asked.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
            row = np.repeat(np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy()), n)
            start = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            content = windows[np.searchsorted(found.row, row) + start]
            yield pa.RecordBatch.from_arrays(
                [*[part.column(i).take(pa.array(row)) for i in (0, 1)], pa.array(start, pa.int32()), pa.array(content.view(np.int64))],
                names=[*KEY, "start", "content"])


def repeated_windows(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For fragments in order of place, a bit for each window that also starts earlier.

    ``words`` holds the fragments' words one after the other, ``size`` their numbers.
    """
    _, codes = np.unique(words, return_inverse=True)
    ends = np.cumsum(size)
    codes = np.insert(codes + 1, ends, 0)  # a mark after each fragment, which no window holds
    begin = ends - size + np.arange(len(size))
    n = size - WINDOW + 1
    owner = np.repeat(np.arange(len(size)), n)
    bit = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    start = begin[owner] + bit
    index = FMIndex(codes, int(codes.max()) + 1)
    live, low, high = index.search(codes, start, WINDOW)
    mask = np.zeros(len(size), np.int64)
    if len(live):
        late = live[index.earliest(low, high) < start[live]]
        np.bitwise_or.at(mask, owner[late], np.int64(1) << bit[late])
    return mask


def _search_shards(batches):
    for table in whole_groups(batches, ["shard"]):
        shard = table["shard"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]])
        groups, held = [], 0
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):  # small groups share an index
            if groups and held + b - a > SHARD_FRAGMENTS:
                yield from _search(table, groups)
                groups, held = [], 0
            groups.append((a, b))
            held += b - a
        yield from _search(table, groups)


def _search(table: pa.Table, groups: list[tuple[int, int]]):
    part = table.slice(groups[0][0], groups[-1][1] - groups[0][0]).sort_by([(k, "ascending") for k in (*KEY, "start")])
    lists = part["words"].combine_chunks()
    mask = repeated_windows(lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64))
    yield from part.select([*KEY, "start", "n"]).append_column("mask", pa.array(mask)).filter(pa.array(mask != 0)).to_batches()


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & (left[c].eqNullSafe(right[c]) if c == "doc_id" else left[c] == right[c])
    return out


def _strike(batches):
    """Count and drop the covered words of each text."""
    for batch in batches:
        for part in W.slices(batch, 1):
            texts = W.from_arrow(part.column(1))
            found = W.spans(texts)
            n_words = W.per_row(found.row, None, len(texts))
            first = np.cumsum(n_words) - n_words
            asked = part.column(2)
            asked = asked.fill_null([]) if asked.null_count else asked
            row = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
            start, n, mask = (asked.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            change = np.zeros(len(found.row) + 1, np.int64)
            for bit in range(WINDOW - SEED + 1):
                at = (first[row] + start + bit)[(bit < n) & ((mask >> bit) & 1 == 1)]
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            kept = np.cumsum(change[:-1]) == 0
            raw, texts_left = texts.data.tobytes(), []
            starts, ends = found.starts[kept].tolist(), found.ends[kept].tolist()
            upto = np.concatenate([[0], np.cumsum(W.per_row(found.row[kept], None, len(texts)))]).tolist()
            for a, b in zip(upto[:-1], upto[1:]):
                texts_left.append(b" ".join([raw[s:e] for s, e in zip(starts[a:b], ends[a:b])]).decode())
            yield part.column(0), n_words, n_words - np.diff(upto), texts_left


def _kept_texts(batches):
    for doc_id, n_words, n_removed, texts in _strike(batches):
        yield pa.RecordBatch.from_arrays([doc_id, pa.array(n_words), pa.array(n_removed), pa.array(texts, pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "kept_text"])


def _kept_digests(batches):
    for doc_id, n_words, n_removed, texts in _strike(batches):
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([doc_id, pa.array(n_words), pa.array(n_removed), pa.array(digests)],
                                         names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed`` and ``kept_text``, its other words joined by spaces.

    A word goes if a window over it also starts earlier: in a document with a
    smaller id, or earlier in the same one. Windows are judged on the texts as
    given. With ``digests`` the last column is ``kept_sha256`` instead. Null
    texts count as empty. A null id comes before all others; rows that repeat an
    id and its text are one document and fare alike. An empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {id_type}, version long"
    listed = scratch.store(texts.mapInArrow(_list_fragments, f"{key}, {FRAGMENT}"), "fragments")
    seeds = scratch.store(listed.groupBy("seed").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("seed"), "seeds")
    shared = scratch.store(listed.join(seeds, "seed"), "shared")
    scratch.drop("fragments")

    classes = scratch.store(shared.groupBy("seed", "content").agg(
        F.min(F.struct(*KEY, "start", "n")).alias("first"), F.count(F.lit(1)).alias("members")), "classes")
    variants = scratch.store(classes.groupBy("seed").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1"), "variants")
    crowded = F.col("variants") > SHARD_FRAGMENTS // 4
    total, n_crowded = variants.agg(F.sum("variants"), F.count_if(crowded)).first()
    shards = max(1, -(-(total or 0) // SHARD_FRAGMENTS))
    differing = classes.join(variants, "seed").select("first.*", F.pmod(F.xxhash64("seed"), F.lit(shards)).alias("shard"), "variants")

    def with_texts(wanted: Column, fields: list[str], name: str) -> DataFrame:
        asked = scratch.store(differing.where(wanted).groupBy(*KEY).agg(F.collect_list(F.struct(*fields)).alias("asked")), name)
        return texts.join(asked, _same(texts, asked, KEY)).select(texts["doc_id"], texts["version"], "text", "asked")

    place = F.struct(*KEY, "start")
    later = ~place.eqNullSafe(F.struct("first.doc_id", "first.version", "first.start"))
    cut = with_texts(~crowded, ["start", "n", "shard"], "asked").mapInArrow(_cut_words, f"{key}, start int, n int, shard long, words array<long>")
    late = scratch.store(cut.repartition("shard").sortWithinPartitions("shard")
                         .mapInArrow(_search_shards, f"{key}, start int, n int, mask long"), "late")
    if n_crowded:
        windows = scratch.store(with_texts(crowded, ["start", "n"], "crowded").mapInArrow(_list_windows, f"{key}, start int, content long"), "windows")
        earliest = windows.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
        late = late.unionByName(windows.join(earliest, "content").where(later).select(*KEY, "start", F.lit(1).alias("n"), F.lit(1).cast("long").alias("mask")))

    copied = classes.where("members > 1").select("seed", "content", "first")
    again = (shared.join(copied, ["seed", "content"]).where(later)
             .select(*KEY, "start", "n", (F.expr("shiftleft(1L, n)") - 1).alias("mask")))
    struck = scratch.store(again.unionByName(late).groupBy(*KEY).agg(F.collect_list(F.struct("start", "n", "mask")).alias("struck")), "struck")
    joined = texts.join(struck, _same(texts, struck, KEY), "left").select(texts["doc_id"], "text", "struck")
    run, last = (_kept_digests, "kept_sha256") if digests else (_kept_texts, "kept_text")
    return joined.mapInArrow(run, f"doc_id {id_type}, n_words long, n_removed long, {last} string")
