"""Toxicity scores by non-negative positive-unlabelled learning.

Only some toxic documents are ever confirmed, and a document without such a
mark is not thereby harmless. The classifier therefore learns from confirmed
toxic texts and from unlabelled ones, with the non-negative risk estimator of
Kiryo et al. ("Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017): the unlabelled texts' risk as negatives, less the share that the class
prior says is due to toxic ones among them, held at zero or above.

A text is described by the words and word beginnings it contains, whatever its
length. Fitting uses samples of at most ``MAX_CONFIRMED`` and
``MAX_UNLABELLED`` documents; scoring covers every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldstone.llm import words as W
from fieldstone.llm.scratch import Scratch

MAX_CONFIRMED, MAX_UNLABELLED = 4000, 8000
MAX_FEATURES, MIN_EVIDENCE = 4096, 8.0
PREFIXES = (4, 5)
STEPS, RATE, DECAY = 400, 0.1, 1e-4
FOLDS = 5

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[0x80:] = NOT_LETTERS[ord("a"):ord("z") + 1] = False


def features(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct lower-case words and word beginnings of each text, and the text's index."""
    lower = W.Texts(W.LOWER[texts.data], texts.offsets)
    found = W.spans(lower, NOT_LETTERS)
    hashes, rows = [W.hash_spans(lower.data, found.starts, found.ends)], [found.row]
    for n in PREFIXES:
        long = found.ends - found.starts > n
        hashes.append(W.mix(W.hash_spans(lower.data, found.starts[long], found.starts[long] + n) + np.uint64(n)))
        rows.append(found.row[long])
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    _, first = np.unique(hashes ^ W.mix(rows.astype(np.uint64)), return_index=True)
    return hashes[first], rows[first]


@dataclass
class Classifier:
    """Weights of known feature hashes (sorted), and a bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: W.Texts) -> np.ndarray:
        """The probability-like score of each text; one without known features gets the bias's."""
        hashes, rows = features(texts)
        total = np.full(len(texts), self.bias)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[place] == hashes
            total += np.bincount(rows[known], weights=self.weights[place[known]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _telling(hashes: np.ndarray, positive: np.ndarray, n_positive: int, n_unlabelled: int) -> np.ndarray:
    """Sorted hashes of the features that confirmed texts have far more often than unlabelled ones."""
    known, which = np.unique(hashes, return_inverse=True)
    here = np.bincount(which, weights=positive, minlength=len(known))
    there = np.bincount(which, weights=~positive, minlength=len(known))
    lift = np.log((here + 0.1) / (n_positive + 0.1)) - np.log((there + 1) / (n_unlabelled + 1))
    evidence = np.where(lift > np.log(2), here * lift, 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return np.sort(known[best[evidence[best] >= MIN_EVIDENCE]])


def fit(hashes: np.ndarray, rows: np.ndarray, positive: np.ndarray, prior: float) -> Classifier:
    """Fit a logistic classifier by the non-negative risk.

    ``hashes`` and ``rows`` list each text's features; ``positive`` says which
    texts are confirmed, the others are unlabelled.
    """
    n_positive, n_unlabelled = int(positive.sum()), int((~positive).sum())
    if not n_positive or not n_unlabelled:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -40.0)
    chosen = _telling(hashes, positive[rows], n_positive, n_unlabelled)
    place = np.minimum(np.searchsorted(chosen, hashes), max(0, len(chosen) - 1))
    use = chosen[place] == hashes if len(chosen) else np.zeros(len(hashes), bool)
    row, column = rows[use], place[use]
    weights, bias = np.zeros(len(chosen) + 1), np.log(prior / (1 - prior))
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    as_positive = np.where(positive, prior / n_positive, 0.0)
    as_negative = np.where(positive, -prior / n_positive, 1 / n_unlabelled)
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(row, weights=weights[column], minlength=len(positive))
        p = 1 / (1 + np.exp(-z))
        corrected = (as_negative * np.logaddexp(0, z)).sum()
        if corrected >= 0:
            slope = as_negative * p - as_positive * (1 - p)
        else:  # the estimate fell below zero, which no true risk does: step back from it
            slope = -as_negative * p
        gradient = np.append(np.bincount(column, weights=slope[row], minlength=len(chosen)), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Classifier(chosen, weights[:-1], float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def feature_rows(texts: DataFrame) -> DataFrame:
    """``mark`` and the feature hashes of each row of ``texts(mark, text)``."""
    def run(batches):
        for batch in batches:
            for part in W.slices(batch, 1):
                hashes, rows = features(W.from_arrow(part.column(1)))
                order = np.argsort(rows, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["mark", "hashes"])

    return texts.select("mark", "text").mapInArrow(run, "mark boolean, hashes array<long>")


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on bounded samples of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` of held-out documents are not read. The class
    prior is the share of toxic documents among the labelled ones; unlabelled
    texts are drawn from all documents outside the held-out fold.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    spread = F.xxhash64("doc_id")
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    confirmed = known.where("toxic = 1").select("doc_id").distinct().orderBy(spread, "doc_id").limit(MAX_CONFIRMED)
    others = docs.select("doc_id").where(~held_out(F.col("doc_id"))).distinct().orderBy(F.hash("doc_id"), "doc_id").limit(MAX_UNLABELLED)
    sample = scratch.store(confirmed.withColumn("mark", F.lit(True)).unionByName(others.withColumn("mark", F.lit(False))), "sample")
    rows = scratch.store(feature_rows(docs.join(F.broadcast(sample), "doc_id")), "features").toArrow()
    marks = rows["mark"].to_numpy().astype(bool)
    lists = rows["hashes"].combine_chunks()
    size = np.diff(lists.offsets.to_numpy()) if len(rows) else np.zeros(0, int)
    prior = min(max(share or 0.0, 1e-3), 0.5)
    return fit(lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(marks)), size), marks, prior)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The score depends on the text alone; null and empty texts get the lowest
    one. Without confirmed examples every score is near 0. Repeated rows repeat
    in the result.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.scores(W.from_arrow(column)))]

    scored = W.with_text_columns(docs, "text", StructType([StructField("score", DoubleType())]), compute, ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
