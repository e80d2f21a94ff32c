"""Mixing a corpus so that each source gets a target share of its words.

Documents are repeated or thinned, never cut: a source whose target is ``rate``
times its size contributes each of its documents ``floor(rate)`` times, and once
more with a probability equal to the remaining fraction. That draw is a hash of
the document, so the same input always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.llm.scratch import Scratch, unused_name
from fieldstone.operators.ordering import positions_within

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3.0
SEED = 1307


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], scratch: Scratch, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` of each source, from ``source`` and ``size`` of each document.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the corpus's size by weight. No target exceeds ``max_repeats`` times its
    source's size; what is over goes to the others by weight until all fit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    ranked = positions_within(totals, [], ["unnamed", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = scratch.store(ranked.select("source", "source_size", weight.alias("weight"),
                                          (max_repeats * F.col("source_size")).alias("most")), "sources")
    level, capped = 0.0, -1
    while True:
        over = F.lit(level) * F.col("weight") >= F.col("most")
        total, fixed, open_weight, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("most")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count(F.when(over, 1))).first()
        if n == capped or not open_weight:
            break
        level, capped = (total - fixed) / open_weight, n
    target = F.least(F.lit(level) * F.col("weight"), F.col("most"))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(max_repeats))).otherwise(1.0)
    return scratch.store(sources.select("source", "source_size", target.alias("target"), rate.alias("rate")), "targets")


def draw_key(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """The hash that decides a document's extra copy."""
    return F.xxhash64(doc_id, text, F.lit(seed))


def copies(rate: Column, key: Column) -> Column:
    """How often a document with this hash is taken at this rate."""
    chance = F.pmod(key, F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sizes(docs: DataFrame, weights: list[int], doc_id: str = "doc_id", text: str = "text",
              source: str = "source") -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes from it.

    A null text has size 0. Repeated rows share one draw. An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.store(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                      word_count(F.col(text)).alias("size"),
                                      draw_key(F.col(doc_id), F.col(text)).alias("key")), "sizes")
    targets = source_targets(sizes, weights, scratch)
    return (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("rate"), F.col("key"))).alias("taken")))


def mix(docs: DataFrame, weights: list[int], doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's rate and its draw say."""
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    targets = source_targets(sizes, weights, scratch).select(F.col("source").alias("target_source"), "rate")
    times = copies(targets["rate"], draw_key(docs[doc_id], docs[text]))
    copy = unused_name(docs, "copy")
    return (docs.join(targets, docs[source].eqNullSafe(targets["target_source"])).where(times > 0)
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1).cast("long"), times)).alias(copy)).drop(copy))
