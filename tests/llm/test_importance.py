"""Importance resampling compared with a plain computation over all texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fieldstone.llm import importance
from tests.llm.rows import documents, prose


def buckets_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    features = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in features]


@pytest.mark.parametrize("longest, stretch", [(1, 1 << 20), (3, 50)])
def test_scores_and_ranks_equal_brute_force(spark, monkeypatch, longest, stretch):
    monkeypatch.setattr(importance._stretches, "__defaults__", (stretch,))
    docs = documents(spark, ["Ünïcode ÄÖ Words\x00and nul", "x1y2 3z " * 30])
    targets = [prose(40, 3), None, "", "boats BOATS waited"]
    got = importance.resample(docs, spark.createDataFrame([(t, 1) for t in targets], "text string, doc_id int"), longest=longest).collect()
    hashed = {r.doc_id: buckets_of(r.text, longest) for r in docs.collect()}
    corpus, target = Counter(b for _, f in hashed.values() for b in f), Counter(b for t in targets for b in buckets_of(t, longest)[1])
    s, t = corpus.total() + 10_000, target.total() + 10_000
    want = {}
    for doc_id, (_, features) in hashed.items():
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want[doc_id] = (len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((-want[d][2], d) for d, (n, _) in hashed.items() if n >= 20)
    ranks = {d: i + 1 for i, (_, d) in enumerate(long[:len(long) // 10])}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == {d: (*w, ranks.get(d)) for d, w in want.items()}
    assert len(ranks) > 2


def test_repeated_rows_rank_apart_and_no_documents_give_none(spark):
    rows = [(7, prose(30, 1))] * 30
    targets = spark.createDataFrame([], "text string")
    ranks = [r.rank for r in importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), targets).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3]
    assert importance.resample(spark.createDataFrame([], "doc_id long, text string"), targets).count() == 0
