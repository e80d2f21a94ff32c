"""Near-duplicate vectors: random-hyperplane hashing, exact cosine checks, connected components.

Each of ``TABLES`` hash tables describes a vector by the signs of ``BITS``
random projections, so two vectors at a small angle share a cell of some table:
at cosine 0.98 a link is missed with a probability below 0.00001. Vectors that
share a cell are compared exactly. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fieldstone.llm.components import components
from fieldstone.llm.neighbours import in_blocks, linked_pairs, spanning_links, whole_groups
from fieldstone.llm.scratch import Scratch

TABLES, BITS, SEED = 16, 10, 20011


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of float64."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def hash_codes(vectors: np.ndarray) -> np.ndarray:
    """One code per vector and table; the planes depend only on the number of dimensions."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * BITS))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return (signs @ (1 << np.arange(BITS))).astype(np.int32)


def _with_codes(batches):
    for batch in batches:
        size = batch.column("size").to_numpy()
        for n in np.unique(size):
            part = batch.filter(pa.array(size == n))
            codes = hash_codes(_matrix(part.column("vector")))
            out = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, TABLES), pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], out], names=["id", "label", "copies", "vector", "codes"])


def _compare(threshold: float):
    """For each group the links of its vectors: ``id``, linked vectors found here first, and a forest link."""
    def run(batches):
        for table in whole_groups(batches, ["cell", "first", "second"]):
            first, second, own, cell = (table[c].to_numpy() for c in ("first", "second", "own", "cell"))
            ids, copies, which = (table[c].to_numpy() for c in ("id", "copies", "table"))
            change = (cell[1:] != cell[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            group = np.concatenate([[0], np.cumsum(change)])
            size = table["size"].to_numpy()
            width = int(size.max())
            vectors = np.zeros((len(ids), width))
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            vectors[np.arange(width) < size[:, None]] = flat
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            codes = _matrix(table["codes"])
            n_links = np.zeros(len(ids), np.int64)

            def linked(a, b):
                return np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold

            def counted():
                for a, b in linked_pairs(group, own, first != second, linked):
                    earlier = (codes[a] == codes[b]) & (np.arange(TABLES) < which[a][:, None])
                    new = ~earlier.any(axis=1)
                    np.add.at(n_links, a[new], copies[b[new]])
                    np.add.at(n_links, b[new], copies[a[new]])
                    yield a, b

            child, root = spanning_links(len(ids), counted())
            to = np.full(len(ids), -1, np.int64)
            to[child] = root
            out = np.flatnonzero((n_links > 0) | (to >= 0))
            yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(n_links[out]),
                                              pa.array(ids[to[out]], mask=to[out] < 0)], names=["id", "n_links", "to"])

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null, they have the
    same number of dimensions, and their cosine in double precision reaches
    ``threshold``. Null and zero vectors and those with a null or non-finite
    component link with nothing. Rows that repeat an id and its vector count as
    further vectors. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-dedup")
    number = vectors.schema[embedding].dataType.elementType
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"),
                          F.transform(embedding, lambda x: x + F.lit(0).cast(number)).alias("vector"))  # no negative zero
    sound = F.coalesce(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    rows = scratch.store(rows.withColumn("vector_key", F.when(sound, F.xxhash64("label", "vector"))), "rows")
    distinct = (rows.where("vector_key is not null").groupBy("label", "vector_key")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
                .select("id", "label", "copies", "vector", F.size("vector").alias("size")))
    schema = StructType([*distinct.schema.fields[:-1], StructField("codes", ArrayType(IntegerType()))])
    hashed = scratch.store(distinct.mapInArrow(_with_codes, schema), "hashed")
    members = (hashed.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
               .withColumn("cell", F.xxhash64("label", "size", "table", "code")).drop("label", "code"))
    sizes = scratch.store(members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")), "sizes")
    keys = ["cell", "first", "second"]
    found = scratch.store(in_blocks(members, sizes).repartition(*keys).sortWithinPartitions(*keys)
                          .mapInArrow(_compare(threshold), "id long, n_links long, to long"), "found")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    roots = components(found.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")), scratch)
    per_vector = scratch.store(
        hashed.select("id", "copies").join(counts, "id", "left").join(roots, "id", "left")
        .select(F.col("id").alias("first_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component")), "per-vector")
    firsts = scratch.store(rows.where("vector_key is not null").groupBy("vector_key").agg(F.min("id").alias("first_id")), "firsts")
    known = scratch.store(firsts.join(per_vector, "first_id").drop("first_id"), "known")
    component = F.coalesce("component", "id")
    return (rows.drop("vector").join(known, "vector_key", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
