"""Vectors, packing, learnt scores and surrogates, on rows that the tests build."""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fieldstone.llm import embeddings, packing, site_quality, surrogates, toxicity
from fieldstone.llm.jobs import RANK_FILE, tokenizer_file
from fieldstone.llm.scratch import Scratch
from tests.llm.rows import documents, prose


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((12, 16))
    rows = [[float(x) for x in base[i % 12] + 0.05 * draw.standard_normal(16)] for i in range(150)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], []]
    table = [(i, v, None if i % 41 == 40 else i % 2) for i, v in enumerate(rows)]
    good = {i: np.array(v) for i, v, label in table if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = defaultdict(set)
    for a, x in good.items():
        for b, y in good.items():
            if a != b and table[a][2] == table[b][2] and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[a].add(b)
    component = {i: i for i, _, _ in table}
    for _ in table:
        component = {i: min([c, *(component[j] for j in links[i])]) for i, c in component.items()}
    got = embeddings.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(links[i]), component[i], component[i] == i) for i, _, _ in table}


def test_best_fit_fills_sequences():
    draw = random.Random(5)
    counts = np.bincount([draw.randint(1, 64) for _ in range(3000)] + [64] * 3, minlength=65)
    plan = packing.best_fit(counts)
    used, seen = defaultdict(list), 0
    for i, (size, rank, first, offset) in enumerate(plan):
        until = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == size else counts[size]
        for k in range(until - rank):
            used[first + k].append((offset, size))
            seen += 1
    assert seen == counts.sum()
    for parts in used.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 64
    rooms = []  # best fit one by one, largest first
    for size in sorted(np.repeat(np.arange(65), counts), reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - size)
    assert len(used) <= len(rooms)


def test_packed_ids_round_trip(spark):
    from tokenizers import Tokenizer
    docs = documents(spark, ["<|endoftext|> is text here", "two  <|endoftext|>\n\nends<|endoftext|><|endoftext|> <|endoftext|>", "<|endof", "text|> cut",
                             "x y  z"])
    known = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = defaultdict(dict)
    places = defaultdict(list)
    for r in packing.pack(docs, tokenizer_file(RANK_FILE), with_ids=True).collect():
        pieces[r.doc_id][r.piece] = r.ids
        assert len(r.ids) == r.length <= 2048
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        assert r.start == sum(len(pieces[r.doc_id].get(k, [])) for k in range(r.piece)) or r.piece
        places[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        parts = [pieces[r.doc_id][k] for k in sorted(pieces[r.doc_id])]
        assert [i for p in parts for i in p] == known.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 2048 for p in parts[1:])
    for parts in places.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]


def test_toxicity_is_learnt_from_confirmed_examples(spark):
    insults = ["dolt", "twerp", "nitwit", "buffoon"]  # made up for the test: mild words that stand for abuse
    rows = [(i, prose(80, i) + (f" you {insults[i // 5 % 4]} " + prose(40, -i) if i % 5 == 1 else "")) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9998, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 1)) for i, _ in rows], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 1502
    held = [r for r in got if r.held_out and r.doc_id < 9000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == (r.doc_id % 5 == 1) for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and not any(r.predicted for r in got if r.doc_id > 9000)


def test_site_evidence_moves_borderline_documents(spark):
    rows = [(i, prose(120, i) if i % 2 else "BUY!! NOW!! | | $$$ " * 20, "good" if i % 2 else "bad", None) for i in range(600)]
    rows += [(1000, None, None, "x"), (1001, "", "new", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    got = {r.doc_id: r for r in site_quality.judge(docs, labels, F.col("source"), F.col("lang")).collect()}
    assert len(got) == 602
    assert all(got[i].kept == bool(i % 2) for i in range(600))
    assert got[1].site_rate > 0.9 > 0.1 > got[0].site_rate
    assert 0.3 < got[1001].site_rate < 0.7


MADE_UP_PEOPLE = [  # invented personal data
    "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, call +1 (212) 555-0147.", "Call +1 212 555 0147 at 10.20.30.40 now",
    "card 4111 1111 1111 1111 or 4111111111111111", "Mrs. Anna Smith met Mr Jones and г-н Петров", "version 1.2.3 of 2024", None, "",
]


def test_surnames_do_not_run_out(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {script: " ".join(["ba del"] * 8) for script in surrogates.SYLLABLES})  # 16 names of four
    people = spark.range(60).selectExpr("'name' kind", "concat('person', id) identity", "'neutral' gender")
    draws = []

    class Counted(Scratch):
        def store(self, df, name):
            draws.append(name)
            assert len(draws) < 40
            return super().store(df, name)

    got = surrogates.distinct_surrogates(people, "key", Counted(spark, "names")).collect()
    assert len({r.surrogate for r in got}) == 60


def test_shortened_names_and_numbers_keep_their_surrogate(spark):
    texts = ["Mr John Smith of +1 (017) 555-7713", "Mr Smith of (017) 555-7713", "Mr Jack Smith of +49 (017) 555-7713"]  # invented people
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    full, short, other = (r.text for r in sorted(surrogates.replace_personal_data(docs, "key").collect()))
    name, number = short.removeprefix("Mr ").split(" of ")
    assert name != "Smith" and number != "(017) 555-7713"
    assert re.fullmatch(rf"Mr \w+ {name} of \+1 {re.escape(number)}", full)
    assert re.fullmatch(rf"Mr \w+ {name} of \+49 {re.escape(number)}", other)
    assert full.split()[1] != other.split()[1]


def test_surrogates_keep_form_and_identity(spark):
    docs = documents(spark, MADE_UP_PEOPLE).withColumn("n_replaced", F.lit("kept"))
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    first = docs.count() - len(MADE_UP_PEOPLE)
    assert len(out) == docs.count()
    mail, phone, card, names, plain = (out[first + i].text for i in range(5))
    assert plain == MADE_UP_PEOPLE[4] and out[first + 5].text is None and out[first + 6].text == ""
    addresses = re.findall(r"\S+@[\w.]+\w", mail)
    assert len(addresses) == 2 and addresses[0] == addresses[1] != "ann.lee@mail.example.com"
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4}\.$", mail)
    digits = re.sub(r"\D", "", mail.split("call ")[1])
    assert digits != "12125550147" and digits in re.sub(r"\D", "", phone)
    long = re.findall(r"\d[\d ]{14,}\d", card)
    assert long[0].replace(" ", "") == long[1] != "4111111111111111" and long[0].count(" ") == 3
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ met Mr [A-Z][a-z]+ and г-н [А-Я][а-я]+", names) and "Smith" not in names
    assert names.split()[1] in surrogates.GIVEN["latin", "female"].split()
    assert {out[first].n_replaced, out[0].n_replaced} == {"kept"} and out[first].n_replaced_ == 3



def test_empty_tables(spark):
    docs = documents(spark).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (packing.pack(docs, tokenizer_file(RANK_FILE)), toxicity.toxicity_scores(docs, labels), embeddings.near_duplicates(vectors),
                   site_quality.judge(docs, labels, F.col("source"), F.col("lang")), surrogates.replace_personal_data(docs, "k")):
        assert result.collect() == []
