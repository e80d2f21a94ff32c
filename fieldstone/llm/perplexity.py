"""Quality rules for documents: repetition and length counts, and perplexity bands for symbols and words.

Two models see each text, and it must lie in its language's band for both.
The word model gives a word the Kneser-Ney continuation probability: how many
different words precede it in its language's texts. Junk made of plausible
letters has words that nothing else uses. Each word of the corpus keeps a sketch
of 64 bytes of the words before it, so the size of what is shuffled follows the
vocabulary and not the text. Frequent words are sent to every task, all others are joined.

The symbol model also judges texts that are not written in words. It is an interpolated modified Kneser-Ney model over n-grams
of ``ORDER`` text symbols. UTF-8 bytes are folded into 64 symbols (letters
without case for lower case, one symbol for capitals, one for digits, one for
each common sign), so a corpus of any size has at most 64**ORDER = 2**24
different n-grams. That bound is what allows the whole model, a sorted array
of n-gram codes with their log probabilities, to be sent to every task. Every
text of the corpus is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from fieldstone.llm import words as W
from fieldstone.llm.scratch import Scratch, unused_name

ORDER, BITS = 4, 6
CODES = 1 << (ORDER * BITS)
EMITTED = 1 << 18  # counters that a task returns at a time
SIGNS = ".,;:!?'\"-()#*$%&|<>/@=_+"  # each has a symbol of its own
SYMBOL_FILTER = np.zeros(256, bool)
SYMBOL_FILTER[[ord(c) for c in "#*$%&|<>"]] = True
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
BAND_WIDTH = 6.0
TEXT_START = np.uint64(1 << 6)  # stands before a text's first word
LEVELS, FULL = 8, 56  # masks of a word's neighbour sketch, and the bits at which one counts as full
FREQUENT_SHARE = 1 << 22  # a word is frequent from this part of all words on, so at most this many are

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = StructType([*[StructField(c, LongType()) for c in COUNTS], StructField("log_perplexity", DoubleType()),
                       StructField("frequent_log_p", DoubleType()), StructField("rare", ArrayType(LongType()))])
PERPLEXITIES = ["log_perplexity", "log_word_perplexity"]


def _symbols() -> np.ndarray:
    """The symbol of each byte: 0 separators, then letters, capitals, digits, signs, other bytes."""
    table = np.zeros(256, np.int32)
    for b in range(256):
        c = chr(b)
        if b >= 0x80:
            table[b] = 55 + b % 8 if b < 0xC0 else 63
        elif c.islower():
            table[b] = 1 + b - ord("a")
        elif c.isupper():
            table[b] = 27
        elif c.isdigit():
            table[b] = 28
        elif c in SIGNS:
            table[b] = 29 + SIGNS.index(c)
        elif not W.SEPARATORS[b]:
            table[b] = 54
    return table


SYMBOL = _symbols()


def ngram_codes(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code of the n-gram that starts at each byte, and where these bytes are; none spans two texts."""
    symbol = SYMBOL[texts.data]
    count = max(0, len(symbol) - ORDER + 1)
    code = np.zeros(count, np.int32)
    for k in range(ORDER):
        code = (code << BITS) | symbol[k:k + count]
    inside = np.ones(count, bool)
    for k in range(1, ORDER):
        cut = texts.offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(inside)
    return code[at], at


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``code``, ``n``: how often each n-gram occurs in all texts. A task adds up its own before the shuffle."""
    def counted(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, CODES, EMITTED):
            used = np.flatnonzero(totals[i:i + EMITTED])
            yield pa.RecordBatch.from_arrays([pa.array(used + i, pa.int32()), pa.array(totals[used + i], pa.int64())], names=["code", "n"])

    def run(batches):
        totals, symbols = np.zeros(CODES, np.uint32), 0
        for batch in batches:
            for part in W.slices(batch, 0):
                codes, _ = ngram_codes(W.from_arrow(part.column(0)))
                if symbols + len(codes) >= 1 << 32:
                    yield from counted(totals)
                    totals[:], symbols = 0, 0
                np.add.at(totals, codes, 1)
                symbols += len(codes)
        yield from counted(totals)

    return docs.select(text).mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Sorted n-gram codes and the log probability of each one's last symbol after the others."""

    codes: np.ndarray
    log_p: np.ndarray
    unseen: float

    def table(self) -> np.ndarray:
        """Log probability by code, for constant-time lookups."""
        out = np.full(CODES, self.unseen, np.float32)
        out[self.codes] = self.log_p
        return out


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, kept inside (0, count)."""
    return _discounts_from([int((n == k).sum()) for k in range(1, 5)])


def _discounts_from(low: list[int]) -> np.ndarray:
    """The discounts, given how many counts are 1, 2, 3 and 4."""
    t = [max(1, k) for k in low]
    y = t[0] / (t[0] + 2 * t[1])
    raw = [k - (k + 1) * y * t[k] / t[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *[min(max(d, 0.1), k - 0.1) for k, d in zip((1, 2, 3), raw)]])


def fit(codes: np.ndarray, counts: np.ndarray) -> Model:
    """The interpolated model from n-gram counts; lower orders count distinct left neighbours."""
    order = np.argsort(codes)
    codes, counts = codes[order].astype(np.int64), counts[order].astype(np.float64)
    if not len(codes):
        return Model(codes, np.zeros(0, np.float32), -BITS * float(np.log(2)))
    levels = [(codes, counts)]
    for k in range(ORDER - 1, 0, -1):
        short, n = np.unique(levels[-1][0] & ((1 << (k * BITS)) - 1), return_counts=True)
        levels.append((short, n.astype(np.float64)))
    lower_codes, lower_p = np.zeros(1, np.int64), np.full(1, 2.0 ** -BITS)
    for k, (grams, n) in zip(range(1, ORDER + 1), reversed(levels)):
        _, context, = np.unique(grams >> BITS, return_inverse=True)
        d = _discounts(n)[np.minimum(n, 3).astype(int)]
        total = np.bincount(context, n)
        spare = np.bincount(context, d) / total
        below = lower_p[np.searchsorted(lower_codes, grams & ((1 << ((k - 1) * BITS)) - 1))]
        lower_codes, lower_p = grams, (n - d) / total[context] + spare[context] * below
    return Model(codes, np.log(lower_p).astype(np.float32), float(np.log(lower_p.min())))


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count every text on the cluster and fit the model; at most 2**24 counts reach the driver."""
    counts = count_ngrams(docs, text).toArrow()
    return fit(counts["code"].to_numpy(), counts["n"].to_numpy())


def word_keys(texts: W.Texts, found: W.Spans, lang: np.ndarray) -> np.ndarray:
    """A hash of each word and its text's language, given as a hash for each text."""
    return W.mix(W.hash_spans(texts.data, found.starts, found.ends) ^ lang.view(np.uint64)[found.row]).view(np.int64)


def neighbour_bits(before: np.ndarray) -> list[np.ndarray]:
    """One bit for each hash in ``LEVELS`` masks; mask k takes only one in 4**k of all hashes."""
    bit = np.uint64(1) << (before & np.uint64(63))
    level = np.zeros(len(before), np.int64)
    for k in range(1, LEVELS):
        level += (before >> np.uint64(6)) & np.uint64((1 << 2 * k) - 1) == 0
    return [np.where(level >= k, bit, np.uint64(0)) for k in range(LEVELS)]


def distinct_neighbours() -> Column:
    """The number of different hashes behind the masks, from the first level that is not nearly full.

    A mask with b of its 64 bits set has seen about -64 ln(1 - b / 64) hashes.
    Small numbers are nearly exact; from a hundred on the error is about 15 %.
    """
    guess = None
    for k in range(LEVELS):
        bits = F.bit_count(f"level_{k}")
        seen = -64.0 * 4 ** k * F.log(1 - F.least(bits, F.lit(63)) / 64)
        guess = F.when(bits <= FULL, seen) if guess is None else guess.when(bits <= FULL, seen) if k < LEVELS - 1 else guess.otherwise(seen)
    return F.greatest(F.round(guess), F.lit(1)).cast("long")


def count_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``word``, ``uses``, ``n``: how often each word of a language occurs, and after about how many different words."""
    masks = [f"level_{k}" for k in range(LEVELS)]

    def run(batches):
        for batch in batches:
            for part in W.slices(batch, 0):
                texts = W.from_arrow(part.column(0))
                found = W.spans(texts)
                word = word_keys(texts, found, part.column(1).to_numpy())
                before = np.full(len(word), TEXT_START)
                before[1:] = np.where(found.row[1:] == found.row[:-1], W.mix(word[:-1].view(np.uint64)), TEXT_START)
                order = np.argsort(word)
                first = np.flatnonzero(np.diff(word[order], prepend=~word[order[:1]]))
                merged = [np.bitwise_or.reduceat(bits[order], first) if len(first) else bits for bits in neighbour_bits(before)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[order[first]]), pa.array(np.diff(first, append=len(word))), *[pa.array(m.view(np.int64)) for m in merged]],
                    names=["word", "uses", *masks])

    listed = docs.select(text, F.xxhash64(lang).alias("lang")).mapInArrow(run, "word long, uses long, " + ", ".join(f"{m} long" for m in masks))
    return (listed.groupBy("word").agg(F.sum("uses").alias("uses"), *[F.bit_or(m).alias(m) for m in masks])
            .select("word", "uses", F.least(distinct_neighbours(), F.col("uses")).alias("n")))


@dataclass
class WordModel:
    """Log probabilities of all words: frequent ones as sorted arrays, others as a table ``word, log_p``, or ``once`` if not in it."""

    words: np.ndarray
    log_p: np.ndarray
    rare: DataFrame
    once: float


def train_words(docs: DataFrame, scratch: Scratch, text: str = "text", lang: str = "lang") -> WordModel:
    """Count the words of every text and give each its probability among the words of all languages.

    A language's share of the corpus moves the scores of all its texts alike, and its band with them.
    """
    words = scratch.store(count_words(docs, text, lang), "words")
    of = lambda k: F.count(F.when(F.col("n") == k, 1))
    uses, total, kinds, *low = words.agg(F.sum("uses"), F.sum("n"), F.count(F.lit(1)), *[of(k) for k in range(1, 5)]).first()
    d = _discounts_from(low)
    spare = (d[1] * low[0] + d[2] * low[1] + d[3] * (kinds - low[0] - low[1])) / max(kinds, 1)
    once, share = float(1 - d[1] + spare), float(total or 1)
    discount = F.when(F.col("n") == 1, float(d[1])).when(F.col("n") == 2, float(d[2])).otherwise(float(d[3]))
    priced = words.withColumn("log_p", F.log((F.col("n") - discount + float(spare)) / share))
    frequent = F.col("uses") * FREQUENT_SHARE >= (uses or 0)
    sent = priced.where(frequent).select("word", "log_p").toArrow().sort_by("word")
    return WordModel(sent["word"].to_numpy(), sent["log_p"].to_numpy(), priced.where(~frequent & (F.col("n") > 1)).select("word", "log_p"),
                     float(np.log(once / share)))


def rule_counts(texts: W.Texts, spans: W.Spans) -> list[np.ndarray]:
    """For each text the columns ``COUNTS``."""
    rows, data = len(texts), texts.data
    lead = ((data & 0xC0) != 0x80) & ~W.SEPARATORS[data]
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    between = lambda total: total[texts.offsets[1:]] - total[texts.offsets[:-1]]
    n_words = W.per_row(spans.row, None, rows)

    newline = np.ones(256, bool)
    newline[:] = False
    newline[0x0A] = True
    lines = W.spans(texts, newline)
    worded = upto(lead)
    full = worded[lines.ends] > worded[lines.starts]
    starts, ends, row = lines.starts[full], lines.ends[full], lines.row[full]
    _, first = np.unique(W.hash_spans(data, starts, ends) ^ W.mix(row.astype(np.uint64)), return_index=True)
    n_dup = W.per_row(row, None, rows) - W.per_row(row[first], None, rows)

    three = W.runs(W.hash_spans(data, spans.starts, spans.ends), 3)
    at = np.flatnonzero(spans.row[2:] == spans.row[:-2])
    _, which, n = np.unique(three[at] ^ W.mix(spans.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[n[which] > 1]
    repeated = np.zeros(len(spans.row), bool)
    for k in range(3):
        repeated[at + k] = True
    return [n_words, between(upto(lead)), between(upto(SYMBOL_FILTER[data])), n_dup,
            W.per_row(spans.row[repeated], None, rows)]


def log_perplexity(texts: W.Texts, table: np.ndarray) -> pa.Array:
    """Mean negative log probability of a text's symbols; null for a text shorter than an n-gram."""
    codes, at = ngram_codes(texts)
    row = np.searchsorted(texts.offsets, at, side="right") - 1
    n = np.bincount(row, minlength=len(texts))
    total = np.bincount(row, weights=table[codes], minlength=len(texts))
    return pa.array(-total / np.maximum(n, 1), mask=n == 0)


def measure(docs: DataFrame, keep: list[str], scratch: Scratch) -> DataFrame:
    """The columns ``keep`` with the rule counts and both log perplexities of each whole ``text``.

    The models are trained on all of ``docs(text, lang)``.
    """
    context = docs.sparkSession.sparkContext
    words = train_words(docs, scratch)
    shared, frequent = context.broadcast(train(docs)), context.broadcast((words.words, words.log_p))
    cache: dict[str, np.ndarray] = {}

    def run(batches):
        if "table" not in cache:
            cache["table"] = shared.value.table()
        known, log_p = frequent.value
        for batch in batches:
            for part in W.slices(batch, 0):
                texts = W.from_arrow(part.column(0))
                found = W.spans(texts)
                word = word_keys(texts, found, part.column(1).to_numpy())
                at = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
                hit = known[at] == word if len(known) else np.zeros(len(word), bool)
                score = np.bincount(found.row[hit], log_p[at[hit]], len(texts)).astype(float)
                upto = np.concatenate([[0], np.cumsum(W.per_row(found.row[~hit], None, len(texts)))])
                rare = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(word[~hit]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[2:], *[pa.array(c) for c in rule_counts(texts, found)], log_perplexity(texts, cache["table"]),
                     pa.array(score), rare], names=[*part.schema.names[2:], *MEASURES.fieldNames()])

    key = F.xxhash64(F.col("lang").isNull(), "lang", "text").alias("version")
    source = docs.select(F.col("text").alias("__text"), F.xxhash64("lang").alias("__lang"), key, *keep)
    seen = scratch.store(source.mapInArrow(run, StructType([*source.schema.fields[2:], *MEASURES.fields])), "seen")
    # The mean over a text's rare words is the same however often the text occurs.
    means = (seen.select("version", F.explode("rare").alias("word")).join(words.rare.hint("merge"), "word", "left")
             .groupBy("version").agg(F.avg(F.coalesce("log_p", F.lit(words.once))).alias("rare_log_p")))
    total = F.col("frequent_log_p") + F.coalesce(F.size("rare") * F.col("rare_log_p"), F.lit(0.0))
    return (seen.join(means.hint("merge"), "version", "left")
            .withColumn("log_word_perplexity", F.when(F.col("n_words") > 0, -total / F.col("n_words")))
            .select("version", *keep, *COUNTS, *PERPLEXITIES))


def bands(measured: DataFrame, lang: str = "lang", width: float = BAND_WIDTH) -> DataFrame:
    """``lang`` and, for each perplexity, the lowest and highest that a document of a language may have.

    A band reaches ``width`` times the distance from the median to the
    outer quartiles on either side, so its place follows the bulk of a
    language's documents and not a fixed share of them.
    """
    quartiles = [F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 2000).alias(c) for c in PERPLEXITIES]
    ends = [limit for c in PERPLEXITIES for q in [F.col(c)] for limit in (
        (q[1] - width * F.greatest(q[1] - q[0], F.lit(0.01))).alias(f"low_{c}"),
        (q[1] + width * F.greatest(q[2] - q[1], F.lit(0.01))).alias(f"high_{c}"))]
    return measured.groupBy(F.col(lang).alias("band_lang")).agg(*quartiles).select("band_lang", *ends)


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang") -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``kept`` (neither that nor outside a band of its language)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~failed
    for c in PERPLEXITIES:
        kept = kept & F.coalesce(F.col(c).between(F.col(f"low_{c}"), F.col(f"high_{c}")), F.lit(True))
    joined = measured.join(F.broadcast(limits), measured[lang].eqNullSafe(limits["band_lang"]), "left")
    return joined.withColumn("base_failed", failed).withColumn("kept", kept).drop(*limits.columns)


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document with its rule counts, log perplexities, ``base_failed`` and ``kept``.

    Null texts count as empty and fail by length. Documents without a
    language form a language of their own. Repeated rows are judged alike.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    measured = scratch.store(measure(narrow, ["doc_id", "lang"], scratch).drop("version"), "measured")
    return judge(measured, scratch.store(bands(measured), "bands"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    Each row is judged by its own text and language, so repeated ids or rows need no care.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    narrow = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    measured = scratch.store(measure(narrow, ["lang"], scratch), "measured")
    version = unused_name(docs, "version")
    poor = judge(measured, scratch.store(bands(measured), "bands")).where(~F.col("kept")).select(F.col("version").alias(version)).distinct()
    marked = docs.withColumn(version, F.xxhash64(F.col(lang).isNull(), lang, text))
    return marked.join(poor.hint("merge"), version, "left_anti").select(*docs.columns)
