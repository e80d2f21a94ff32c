"""Comparing all rows that share a cell, however many share it.

Similarity searches here put each row into several cells such that similar
rows meet in at least one. This module brings a cell's rows together in tasks
of bounded size: a cell with more than ``BLOCK`` rows is dealt into blocks, and
each pair of blocks is compared in a group of its own. Pairs are compared in
numpy and never leave the task; what leaves it is a sum for each row and a
spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
HELD_PAIRS = 1 << 19


def in_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of cells with two rows or more, once for each pair of blocks that they take part in.

    ``members`` has ``cell`` and ``id``; ``sizes`` has ``cell`` and its number of rows ``n``.
    """
    blocks = sizes.where("n > 1").select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "cell").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .drop("blocks", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only where the key changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            values = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(held) and values[0] != held[-1].column(k)[-1].as_py()
        cuts = np.flatnonzero(change)
        if len(cuts):
            whole = [*held, batch.slice(0, cuts[-1])]
            held = [batch.slice(cuts[-1])]
            if sum(b.num_rows for b in whole):
                yield pa.Table.from_batches(whole)
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a[i]``-``b[i]`` reach."""
    parent = np.arange(n)
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def linked_pairs(group: np.ndarray, own: np.ndarray, crossed: np.ndarray,
                 linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that lie in one group and satisfy ``linked``, some at a time.

    In a group of two different blocks (``crossed``) only rows of different
    blocks are compared: rows of one block meet in that block's own group.
    """
    end = np.searchsorted(group, group, side="right")
    at, shift = np.arange(len(group)), 1
    while len(at := at[at + shift < end[at]]):
        for i in range(0, len(at), HELD_PAIRS // 8):
            a = at[i:i + HELD_PAIRS // 8]
            b = a + shift
            apart = ~crossed[a] | (own[a] != own[b])
            a, b = a[apart], b[apart]
            hit = linked(a, b)
            if hit.any():
                yield a[hit], b[hit]
        shift += 1


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the same components as ``pairs``, holding a bounded number of them at a time."""
    a, b, held = [], [], 0
    for x, y in pairs:
        a, b, held = [*a, x], [*b, y], held + len(x)
        if held > HELD_PAIRS:
            root = roots(n, np.concatenate(a), np.concatenate(b))
            child = np.flatnonzero(root != np.arange(n))
            a, b, held = [child], [root[child]], 0
    root = roots(n, np.concatenate(a), np.concatenate(b)) if a else np.arange(n)
    child = np.flatnonzero(root != np.arange(n))
    return child, root[child]
