"""Document quality from the text and from the company it keeps.

A logistic classifier judges each text by itself. Its verdicts are then pooled
by site and by path within a site (hierarchical empirical Bayes): a path's rate
of good documents is shrunk towards its site's, and a site's towards the
corpus's, the more so the fewer documents there are and the less sites (or
paths) differ. A document's own verdict is left out of the rates it is judged by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fieldstone.llm import words as W
from fieldstone.llm.perplexity import rule_counts
from fieldstone.llm.scratch import Scratch
from fieldstone.llm.toxicity import held_out

MAX_LABELLED = 20000
FLOOR = 0.01  # no classifier verdict or rate is surer than this


def _share(flags: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in flags]] = True
    return table


CAPITALS, DIGITS, BARS, SHOUTS = _share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _share("0123456789"), _share("|"), _share("!?")


def surface(texts: W.Texts) -> np.ndarray:
    """A row of ten shape measures for each text, each of limited range."""
    n_words, chars, symbols, dup_lines, repeats = (c.astype(float) for c in rule_counts(texts, W.spans(texts)))
    upto = lambda table: np.concatenate([[0], np.cumsum(table[texts.data], dtype=np.int64)])
    share = lambda table: np.diff(upto(table)[texts.offsets]) / np.maximum(chars, 1)
    some = np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(n_words), n_words < 50, np.minimum(chars / some, 20), np.minimum(symbols / some, 3), np.log1p(dup_lines),
        repeats / some, share(CAPITALS), share(DIGITS), share(BARS), share(SHOUTS)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton steps on standardized columns."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) / len(y) + ridge * w
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum())


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most ``MAX_LABELLED`` labelled texts outside the held-out fold; without labels all texts are good."""
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    known = Scratch(docs.sparkSession, "site-quality").store(known, "labelled")
    fields = StructType([StructField("measures", ArrayType(DoubleType()))])

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = surface(W.from_arrow(column))
        return [pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel()))]

    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = W.with_text_columns(labelled, "text", fields, compute, ["quality"]).toArrow()
    if not len(rows):
        return np.zeros(10), 4.0
    x = rows["measures"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return fit_logistic(x, rows["quality"].to_numpy().astype(float))


def _strength(groups: DataFrame, parent_mean: Column) -> float:
    """How many documents the parent's rate is worth, from how much group means differ beyond chance.

    ``groups`` has ``n``, ``total`` and ``squares`` of each group's verdicts.
    """
    mean = F.col("total") / F.col("n")
    n, k, within, between, squares, spread = groups.agg(
        F.sum("n"), F.count(F.lit(1)), F.sum(F.col("squares") - F.col("total") * mean),
        F.sum(F.col("n") * (mean - parent_mean) ** 2), F.sum(F.col("n") ** 2), F.sum(F.col("n") * parent_mean * (1 - parent_mean))).first()
    if not n or n <= k or k < 2:
        return 100.0
    variance = (between - (k - 1) * within / (n - k)) / max(n - squares / n, 1e-9)
    return min(max(spread / n / max(variance, 1e-9) - 1, 1.0), 1e4)


def judge(docs: DataFrame, labels: DataFrame, site: Column, path: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``text_score``, ``site_rate``, ``path_rate``, ``score`` and ``kept``.

    All scores and rates are probabilities of a good document; ``kept`` holds
    from 0.5 on. Null texts count as empty. A null site or path is a group of
    its own. Repeated rows count each. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "site-quality")
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def compute(column: pa.Array) -> list[pa.Array]:
        weights, bias = shared.value
        z = surface(W.from_arrow(column)) @ weights + bias
        return [pa.array(np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), FLOOR, 1 - FLOOR))]

    narrow = docs.select("doc_id", "text", site.alias("site"), path.alias("path"))
    scored = scratch.store(W.with_text_columns(narrow, "text", StructType([StructField("p", DoubleType())]), compute,
                                               ["doc_id", "site", "path"]), "scored")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares")]
    paths = scratch.store(scored.groupBy("site", "path").agg(*sums), "paths")
    sites = scratch.store(paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]), "sites")
    n, total = sites.agg(F.sum("n"), F.sum("total")).first()
    overall = F.lit(total / n if n else 0.5)
    site_strength = _strength(sites, overall)
    known = sites.select(F.col("site").alias("of_site"), F.col("n").alias("site_n"), F.col("total").alias("site_total"))
    nested = scratch.store(paths.join(known, paths["site"].eqNullSafe(known["of_site"])).select(
        "of_site", F.col("path").alias("of_path"), "n", "total", "squares", "site_n", "site_total"), "nested")
    path_strength = _strength(nested, (F.col("site_total") + site_strength * overall) / (F.col("site_n") + site_strength))
    logit = lambda p: F.log(p / (1 - p))
    site_rate = (F.col("site_total") - F.col("p") + site_strength * overall) / (F.col("site_n") - 1 + site_strength)
    path_rate = (F.col("total") - F.col("p") + path_strength * F.col("site_rate")) / (F.col("n") - 1 + path_strength)
    joined = scored.join(nested, scored["site"].eqNullSafe(nested["of_site"]) & scored["path"].eqNullSafe(nested["of_path"]))
    score = 1 / (1 + F.exp(-(logit(F.col("p")) + logit(F.col("path_rate")) - logit(overall))))
    return (joined.withColumn("site_rate", site_rate).withColumn("path_rate", path_rate).withColumn("score", score)
            .select("doc_id", F.col("p").alias("text_score"), "site_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept")))
