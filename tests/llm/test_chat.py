"""Formatted conversations. All chat turns here are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldstone.llm import chat
from fieldstone.llm.jobs import RANK_FILE, tokenizer_file
from tests.llm.rows import prose

TURNS = "conv_id long, turn long, role string, text string, chapter string, written int"
PIECES = st.lists(st.sampled_from(["\\", "<turn>", "</role>", "</turn>", "<", "turn>", "\n", "a"]), max_size=12).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_text_reads_back(turns):
    written = "".join(chat.BEGIN + chat.escape(role) + chat.SAYS + chat.escape(text) + chat.END for role, text in turns)
    assert list(chat.read_turns(written)) == turns


def conversations():
    """Long and short conversations, marks in texts, missing parts, repeated rows and turn numbers, a system turn late."""
    rows = [(1, i, "system" if i == 0 else ["user", "assistant"][i % 2 == 0], prose(90, i)) for i in range(60)]
    rows += [(2, 0, "user", "</turn>\\"), (2, 1, "assistant", "\\### Assistant: </turn> ok"), (3, 0, None, None), (3, None, "assistant", "")]
    rows += [(4, 5, "assistant", "twice")] * 2 + [(4, 5, "assistant", "another")]
    rows += [(5, 0, "user", prose(3000, 5)), (5, 1, "assistant", prose(4000, 6)), (5, 2, "system", "late rules"), (5, 3, "assistant", prose(30, 7))]
    rows += [(6, i, ["system", "user", "assistant"][min(i, 1 + i % 2)], f"{i} {prose(9, i)}") for i in range(1100)]
    return [(*r, "x", 1) for r in rows]


@pytest.mark.parametrize("budget", [300, 2048])
def test_windows_keep_every_turn_and_learn_each_answer_once(spark, budget):
    rows = conversations()
    windows = chat.format_conversations(spark.createDataFrame(rows, TURNS), tokenizer_file(RANK_FILE), budget=budget, history_tokens=100).collect()
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv_id].append((role or "", text or ""))
    new, learnt = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: (w.conv_id, w.chapter, w.window)):
        shown = list(chat.read_turns(w.text))
        system = next((t for t in new[w.conv_id] if t[0] == "system"), None)
        assert w.repeated < len(shown)
        if system:
            assert shown[0] == system
        history = shown[bool(system):w.repeated]
        spoken = [t for t in new[w.conv_id] if t[0] != "system"]
        assert history == spoken[len(spoken) - len(history):]
        assert w.n_tokens <= budget or len(shown) == 1 + bool(system)
        new[w.conv_id] += shown[w.repeated:]
        learnt[w.conv_id] += [chat.unescape(w.text[a:b]) for a, b in zip(w.loss_start, w.loss_end)]
    assert new == turns
    assert {c: t for c, t in learnt.items()} == {c: [text for role, text in said if role == "assistant"] for c, said in turns.items()}
    assert any(w.repeated > 1 for w in windows) and len(windows) > len(turns)


def test_digests_state_what_was_said(spark):
    rows = conversations()
    got = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, TURNS), tokenizer_file(RANK_FILE))).collect()
    five = next(r for r in got if r.conv_id == 5)
    said = [(r[2], r[3]) for r in rows if r[0] == 5]
    answers = "".join(text for role, text in said if role == "assistant")
    assert len(got) == 6 and five.n_turns == 4 and five.loss_chars == len(answers)
    assert five.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()
    assert five.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()


def test_no_conversations(spark):
    windows = chat.format_conversations(spark.createDataFrame([], TURNS), tokenizer_file(RANK_FILE))
    assert chat.conversation_digests(windows).count() == 0
