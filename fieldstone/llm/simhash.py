"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through an embedding:
each fingerprint is cut into short segments and described by its segments' bit
counts. The Manhattan distance of two such vectors is never larger than the
number of differing bits. The vector is cut into ``GROUPS`` stretches; at a
distance of at most ``d`` at least ``GROUPS - d`` of them are equal, so each
choice of that many stretches is a grid in which close vectors share a cell.
Pairs from one cell pass the Manhattan bound first and the exact count after.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldstone.llm import words as W
from fieldstone.llm.components import components
from fieldstone.llm.neighbours import in_blocks, linked_pairs, spanning_links, whole_groups
from fieldstone.llm.scratch import Scratch, unused_name

SEED = 42
SEGMENT_BITS, EXTRA_GROUPS = 2, 2
SUM_ROWS = 1 << 18


def shingle_hashes(texts: W.Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``length`` words joined by spaces, and its text's index.

    A text with fewer words gives one hash of all its words; one without words
    gives none.
    """
    lower = W.LOWER[texts.data]
    found = W.spans(texts)
    if not len(found.row):
        return np.zeros(0, np.uint64), found.row
    keep = ~W.SEPARATORS[lower]
    gaps = found.ends[found.ends < len(lower)]
    gaps = gaps[~keep[gaps]]
    keep[gaps] = True
    lower[gaps] = 0x20
    place = np.concatenate([[0], np.cumsum(keep)])
    starts, ends = place[found.starts], place[found.ends]
    last = np.searchsorted(found.row, found.row, side="right") - 1
    index = np.arange(len(starts))
    is_first = np.concatenate([[True], found.row[1:] != found.row[:-1]])
    first = np.flatnonzero((index + length - 1 <= last) | is_first)
    until = ends[np.minimum(first + length - 1, last[first])]
    joined, digest = lower[keep].tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[first].tolist(), until.tolist())),
                         np.uint64, len(first))
    return hashes, found.row[first]


def fingerprints(texts: W.Texts, length: int) -> np.ndarray:
    """A 64-bit fingerprint of each text: the bits set in more than half of its shingles' hashes."""
    hashes, row = shingle_hashes(texts, length)
    ones = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(hashes), SUM_ROWS):
        part, owner = hashes[i:i + SUM_ROWS], row[i:i + SUM_ROWS]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        ones[owner[begin]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    set_bits = 2 * ones > np.bincount(row, minlength=len(texts))[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().view(np.int64)


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """Each fingerprint with its segments' bits moved to the segment's low end.

    This writes a segment's bit count in unary, so the number of differing
    bits of two results is the Manhattan distance of their bit counts.
    """
    value = np.arange(1 << 16, dtype=np.uint32)
    unary = np.zeros(1 << 16, np.uint16)
    for at in range(0, 16, SEGMENT_BITS):
        count = np.bitwise_count((value >> at) & ((1 << SEGMENT_BITS) - 1)).astype(np.uint16)
        unary |= ((np.uint16(1) << count) - np.uint16(1)) << np.uint16(at)
    return unary[np.ascontiguousarray(prints).view(np.uint16)].view(np.uint64)


def grid_masks(distance: int) -> list[int]:
    """The bits of every choice of stretches that some pair within ``distance`` may agree on."""
    segments = np.array_split(np.arange(64 // SEGMENT_BITS), distance + EXTRA_GROUPS)
    stretch = [sum(((1 << SEGMENT_BITS) - 1) << (int(s) * SEGMENT_BITS) for s in part) for part in segments]
    return [sum(choice) for choice in combinations(stretch, EXTRA_GROUPS)]


def _cells(distance: int):
    masks = np.array(grid_masks(distance), np.uint64)

    def run(batches):
        for batch in batches:
            counts = bit_counts(batch.column("fingerprint").to_numpy())
            grid = np.tile(np.arange(len(masks), dtype=np.uint64), len(counts))
            cell = W.mix(np.repeat(counts, len(masks)) & np.tile(masks, len(counts)) ^ W.mix(grid + np.uint64(1)))
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), *[
                pa.array(np.repeat(batch.column(c).to_numpy(), len(masks))) for c in ("id", "fingerprint")]],
                names=["cell", "id", "fingerprint"])

    return run


def _links(distance: int):
    def run(batches):
        for table in whole_groups(batches, ["cell", "first", "second"]):
            cell, first, second, own, ids = (table[c].to_numpy() for c in ("cell", "first", "second", "own", "id"))
            exact = table["fingerprint"].to_numpy().view(np.uint64)
            counts = bit_counts(exact)
            change = (cell[1:] != cell[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])

            def linked(a, b):
                near = np.bitwise_count(counts[a] ^ counts[b]) <= distance
                near[near] = np.bitwise_count(exact[a[near]] ^ exact[b[near]]) <= distance
                return near

            pairs = linked_pairs(np.concatenate([[0], np.cumsum(change)]), own, first != second, linked)
            child, root = spanning_links(len(ids), pairs)
            yield pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[root])], names=["a", "b"])

    return run


def with_fingerprints(docs: DataFrame, length: int, keep: list[str], text: str) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (as a signed long) of each whole text; null counts as empty."""
    return W.with_text_columns(docs, text, StructType([StructField("fingerprint", LongType())]),
                               lambda column: [pa.array(fingerprints(W.from_arrow(column), length))], keep)


def group_by_distance(prints: DataFrame, distance: int, scratch: Scratch) -> DataFrame:
    """``print`` and ``component`` for each distinct fingerprint of ``prints(id, fingerprint)``.

    ``component`` is the smallest id that links of at most ``distance``
    differing bits reach.
    """
    distinct = scratch.store(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    members = distinct.mapInArrow(_cells(distance), "cell long, id long, fingerprint long")
    sizes = scratch.store(members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
    keys = ["cell", "first", "second"]
    links = in_blocks(members, sizes).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(distance), "a long, b long")
    found = components(links, scratch)
    return scratch.store(distinct.join(found, "id", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component")), "groups")


def near_duplicates(docs: DataFrame, length: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts without words, null ones included, share fingerprint zero and are
    linked like any other. Repeated rows repeat in the result. An empty table
    gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = scratch.store(with_fingerprints(narrow, length, ["id"], "text"), "prints")
    groups = group_by_distance(prints, distance, scratch)
    return (prints.join(groups, prints["fingerprint"] == groups["print"])
            .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.col("component").alias("component_id")))


def keep_one_of_each(docs: DataFrame, length: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest id's, nulls last.

    Rows are told apart by their place, so of exact repeats one stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    place = unused_name(docs, "place")
    placed = scratch.store(docs.withColumn(place, F.monotonically_increasing_id()), "placed")
    narrow = placed.select(F.col(place).alias("id"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = scratch.store(with_fingerprints(narrow, length, ["id", "doc_id"], "text"), "prints")
    groups = group_by_distance(prints, distance, scratch)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    kept = scratch.store(prints.join(groups, prints["fingerprint"] == groups["print"]).groupBy("component")
                         .agg(F.min_by("id", order).alias(place)).select(place), "kept")
    return placed.join(kept.hint("merge"), place, "left_semi").drop(place)  # one plan at every size: the ids grow with the corpus
