"""Periodic runs of words, compared with a search over all periods and starts."""

import hashlib
import random
import re
from fractions import Fraction

from fieldstone.llm import periodicity
from tests.llm.rows import documents


def runs_by_comparison(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_texts():
    """Invented texts of few different words, with repeats of many periods, cut short, nested and side by side."""
    draw, texts = random.Random(3), []
    for _ in range(60):
        words = []
        for _ in range(draw.randint(1, 8)):
            unit = [f"w{draw.randrange(draw.choice([2, 3, 40]))}" for _ in range(draw.randint(1, 90))]
            repeated = unit * draw.randint(1, 6)
            words += repeated[:draw.randint(1, len(repeated))]
        texts.append(" ".join(words))
    return [*texts, "a " * 5, "a " * 6, "a b " * 4, "ab " * 5000]


def test_runs_equal_brute_force(spark):
    docs = documents(spark, repeating_texts())
    collapsed = periodicity.collapse_runs(docs)
    got = {r.doc_id: r for r in collapsed.collect()}
    digests = {r.doc_id: r for r in periodicity.run_digests(collapsed).collect()}
    assert len(got) == len(digests) == docs.count()
    periods = set()
    for doc_id, text, *_ in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_comparison(words) if len(words) < 5000 or len(set(words)) == 1 else None
        row, digest = got[doc_id], digests[doc_id]
        if runs is None:
            runs = [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs, doc_id
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.collapsed_text.encode()).hexdigest()
        periods |= {p for _, _, p in runs}
    assert len([p for p in periods if p > periodicity.COMPARED_LAGS]) > 10


def test_equal_hashes_of_unequal_stretches_are_compared_by_word(monkeypatch):
    import numpy as np
    words = np.arange(400, dtype=np.uint64) % 100  # one run of period 100
    words[250] += 1
    monkeypatch.setattr(periodicity.W, "ODD", np.uint64(0))  # every hash of a stretch now depends on the first word alone
    found = periodicity._extended(words, np.array([0]), np.array([100]))
    assert len(found.start) == 0


def test_no_documents(spark):
    assert periodicity.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
