"""Drawing the documents that resemble a target text collection, by importance resampling.

Texts are compared through hashed word sequences: every run of one to
``longest`` words falls into one of ``BUCKETS`` buckets by its CRC. How much
more often the targets use a bucket than the corpus does is the bucket's gain,
and a document's weight is the sum over its features. Adding Gumbel noise to
the weights and taking the highest scores draws documents without replacement
with probabilities that follow the weights. The noise comes from the document's
id, so a rerun draws the same ones.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from fieldstone.llm import words as W
from fieldstone.llm.scratch import Scratch
from fieldstone.operators.ordering import positions_within

BUCKETS, LONGEST = 10_000, 1
MIN_WORDS, PERCENT, SEED = 20, 10, 2024
SCALE = 1000  # gains and noise are kept as thousandths, so that sums do not depend on their order
OTHER = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # ASCII characters that separate words, once capitals are lower-cased
STRETCH = 1 << 20


def _stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """A long text in parts that end between words."""
    between, start = re.compile(f"[{OTHER}]"), 0
    while start < len(text):
        cut = between.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def hashed_features(text: str, splitter: pre_tokenizers.PreTokenizer, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``longest`` words.

    The splitter gives words with offsets. A run is cut out between the start
    of its first word and the end of its last, from the words joined by spaces.
    """
    n_words, before, found = 0, [], []
    for part in _stretches(text.encode().lower().decode()):
        fresh = [word for word, _ in splitter.pre_tokenize_str(part)]
        words = [w.encode() for w in before + fresh]
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
        starts = ends - [len(w) for w in words]
        for width in range(1, longest + 1):
            first = max(len(before), width - 1)
            pairs = zip(starts[first - width + 1:len(words) - width + 1].tolist(), ends[first:].tolist())
            found.append(np.fromiter((zlib.crc32(line[a:b]) % buckets for a, b in pairs), np.int64))
        n_words += len(fresh)
        before = (before + fresh)[-(longest - 1):] if longest > 1 else []
    return n_words, np.concatenate(found) if found else np.zeros(0, np.int64)


def histograms(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` its ``n_words``, ``n_features`` and the buckets they fall into with counts."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        splitter = pre_tokenizers.Split(Regex(f"[^{OTHER}]+"), behavior="removed", invert=True)
        for batch in batches:
            for part in W.slices(batch, 1):
                found = [hashed_features(text or "", splitter, longest, buckets) for text in part.column(1).to_pylist()]
                used = [np.unique(f, return_counts=True) for _, f in found]
                upto = pa.array(np.cumsum([0, *[len(b) for b, _ in used]]), pa.int32())
                flat = [np.concatenate([np.zeros(0, np.int64), *[u[i] for u in used]]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([len(f) for _, f in found], pa.int64()),
                     pa.ListArray.from_arrays(upto, pa.array(flat[0], pa.int32())), pa.ListArray.from_arrays(upto, pa.array(flat[1]))],
                    names=["doc_id", "n_words", "n_features", "buckets", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, buckets array<int>, counts array<long>")


def bucket_totals(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all rows. A task adds up its own, so at most one row a task and bucket is shuffled."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    summed = hashed.select("buckets", "counts").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in summed.collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed share in the target to that in the corpus, in thousandths."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, from the first 32 bits of a digest of seed and id."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def resample(docs: DataFrame, targets: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST,
             buckets: int = BUCKETS, seed: int = SEED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score``, and its ``rank`` if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    by score and then by smaller id; others have no rank. ``targets`` needs the
    column ``text``. Null texts count as empty and weigh 0. Rows that repeat an id and text
    score alike and take ranks of their own. Without targets, or with an
    empty table of documents, the result is still defined: all targets' shares are then equal.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashed = scratch.store(histograms(named, longest, buckets), "hashed")
    wanted = histograms(targets.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets)))

    def run(batches):
        for batch in batches:
            upto = np.concatenate([[0], np.cumsum(batch.column("buckets").value_lengths().to_numpy())])
            added = gain.value[batch.column("buckets").flatten().to_numpy()] * batch.column("counts").flatten().to_numpy()
            weight = np.diff(np.concatenate([[0], np.cumsum(added)])[upto])
            drawn = np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight), pa.array(weight + drawn)],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    id_type = named.schema["doc_id"].dataType.simpleString()
    scored = hashed.mapInArrow(run, f"doc_id {id_type}, n_words long, n_features long, weight long, score long")
    scored = scored.withColumn("short", F.col("n_words") < min_words).withColumn("behind", -F.col("score"))
    places = positions_within(scored, [], ["short", "behind", "doc_id"], name="place", start=1)
    drawn = hashed.where(F.col("n_words") >= min_words).count() * percent // 100
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
