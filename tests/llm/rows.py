"""Small invented documents that the tests share; none of it is real data."""

import random

WORDS = "the river ran past old mills and quiet towns before it met the wide grey sea under low clouds while boats waited".split()


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "er", "ing"]) for _ in range(n))


def documents(spark, extra=()):
    """Exact and near copies, shared passages, odd white space, null and empty texts, one long text, a clashing column."""
    passage = prose(45, 900)
    texts = [prose(120, i) for i in range(30)]
    texts += [texts[0], texts[1] + " end", texts[2].replace("river", "brook", 1), texts[3].upper()]
    texts += [f"{prose(30, 40 + i)} {passage} {prose(10, 60 + i)}" for i in range(6)]
    texts += [None, "", " \t\n ", "one", "a\x0bb  c\r\nd", "é" * 400, "na na " * 60, prose(30000, 7), "line one\nline one\n\nline two"]
    rows = [(i, t, ["en", "fr", None][i % 3], f"s{i % 7}" if i % 9 else None, 0 if t is None else len(t), i) for i, t in enumerate([*texts, *extra])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long")
