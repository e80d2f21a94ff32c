"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Documents and gaps matter to the packing only by their size, and a size is at
most the capacity. So the rounds of best fit run over size classes: documents
sorted by size, largest first, take the smallest gap that holds them; when a
class of documents claims a class of gaps, ranks decide which document gets
which gap, the losers look again, and the gaps shrink. What a round decides is
a range of ranks. The documents themselves find their sequence on the cluster,
by their rank among all documents of their size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldstone.llm import words as W
from fieldstone.llm.scratch import Scratch
from fieldstone.llm.tokens import Tokenizer, added_tokens

CAPACITY, END = 2048, 0
PLACED = "sequence_id long, offset long"


def best_fit(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[size]`` items of each size: sorted rows ``size, first rank, first sequence, offset``.

    From its first rank on, items of a size go to consecutive sequences at one
    offset. Sizes run from 1 to ``len(counts) - 1``, which is the capacity.
    """
    capacity = len(counts) - 1
    gaps: dict[int, list[tuple[int, int]]] = {}  # by free space: first sequence and number of sequences
    free: list[int] = []
    plan, opened = [], 0
    for size in range(capacity, 0, -1):
        left, rank = int(counts[size]), 0
        while left:
            at = bisect_left(free, size)
            if at == len(free):
                fresh = -(-left // (capacity // size))
                insort(free, capacity)
                gaps[capacity] = [(opened, fresh)]
                opened += fresh
            room = free[at]
            first, n = gaps[room].pop()
            taken = min(n, left)
            if taken < n:
                gaps[room].append((first + taken, n - taken))
            elif not gaps[room]:
                del gaps[room], free[at]
            plan.append((size, rank, first, capacity - room))
            left, rank = left - taken, rank + taken
            if room > size:
                if room - size not in gaps:
                    gaps[room - size] = []
                    insort(free, room - size)
                gaps[room - size].append((first, taken))
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _pieces(ranks, added: dict[str, int], capacity: int, end: int, with_ids: bool):
    """Tokenize, cut what is longer than a sequence, and number the pieces of each length within the task."""
    def run(batches):
        tokenizer, task = Tokenizer(ranks.value, added), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in W.slices(batch, 1):
                ids, offsets = tokenizer.encode(W.from_arrow(part.column(1)), end)
                total = np.diff(offsets)
                n = -(-total // capacity)
                row = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                stop = total[row] - (n[row] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                start[piece > 0] = stop[piece > 0] - capacity
                length = stop - start
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                raw = memoryview(ids.astype("<u4").tobytes())
                at = offsets[row] + start
                sums = [zlib.crc32(raw[4 * a:4 * (a + b)]) for a, b in zip(at.tolist(), length.tolist())]
                columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                           pa.array(sums, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(rank)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
                if with_ids:
                    bounds = np.append(at, offsets[-1]) if len(at) else np.zeros(1)
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _place(plan):
    """Look up each piece's sequence by its length and its rank among all pieces of that length."""
    def run(batches):
        size, rank, sequence, offset = plan.value.T
        key = (size << 48) + rank
        for batch in batches:
            wanted = batch.column("rank").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 48) + wanted, side="right") - 1
            names = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(sequence[at] + wanted - rank[at]), pa.array(offset[at])],
                names=[*names, "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, rank_file: str, capacity: int = CAPACITY, end: int = END, with_ids: bool = False,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their places: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its tokens and one ``end``. Only documents longer than
    ``capacity`` are cut, and only their first piece may be shorter than a
    sequence. ``with_ids`` adds each piece's token ids. Null texts count as
    empty and take one token. Repeated rows are packed as often as they occur.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    schema = docs.select(F.col(doc_id).alias("doc_id")).schema.simpleString()[len("struct<"):-1].replace(":", " ", 1)
    schema += ", piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids array<int>" * with_ids
    pieces = scratch.store(docs.select(doc_id, text).mapInArrow(_pieces(ranks, added_tokens(rank_file), capacity, end, with_ids), schema), "pieces")
    by_task = scratch.store(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "by-task")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    plan = spark.sparkContext.broadcast(best_fit(counts))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = scratch.store(by_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before")), "before")
    ranked = (pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
              .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "rank"))
    placed = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(_place(plan), placed)
