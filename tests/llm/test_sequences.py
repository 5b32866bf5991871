"""Conversation tries, text scores and periodic runs against plain versions, on small made-up rows."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlens.llm import conversation_trie, language_model, periodic_runs


def plain_trie(turns, ids):
    """turns: (conv_id, turn, role, text), no two of a conversation with the same turn unless equal."""
    talks = {c: [] for c in ids}
    for c, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks[c].append((role or "", text or ""))
    members, ends, kids = {(): []}, {}, {}
    for c in sorted(talks):
        talk = tuple(talks[c])
        ends.setdefault(talk, []).append(c)
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(c)
            if d:
                kids.setdefault(talk[:d - 1], set()).add(talk[:d])
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in kids.get(node, ())]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, saved + sum(x for _, x in below))
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(kids.get(n, ())), *totals[n],
             hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("page", [conversation_trie.PAGE, 3])
def test_trie_against_a_plain_one(spark, monkeypatch, page):
    """Made-up chats: long common beginnings, a long chain, copies, null and repeated turns, a chat without turns."""
    monkeypatch.setattr(conversation_trie, "PAGE", page)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    turns = []
    for c in range(40):
        turns += [(c, t, "user" if t % 2 else "bot", f"é{rng.integers(0, 2) if t < 5 else c}") for t in range(int(rng.integers(1, 9)))]
    turns += [(100 + c, t, "user", "same") for c in range(9) for t in range(3)]
    turns += [(c, t, "bot", f"step {t}") for c, n in ((200, 70), (201, 70), (202, 33)) for t in range(n)]
    turns += [(300, None, None, "x"), (300, 0, "user", None), (300, 1, "user", "y"), (300, 1, "user", "y"), (-7, 5, "user", "late")]
    rows = spark.createDataFrame([(*r, "x") for r in [*turns, (None, 0, "user", "lost")]], "conv_id long, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in {400, *(r[0] for r in turns)}], "conv_id long")
    got = conversation_trie.prefix_trie(rows, ids).collect()
    want = plain_trie(turns, [r.conv_id for r in ids.collect()])
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


@pytest.mark.parametrize("head_words", [1 << 18, 5, 0])
def test_base_scores_against_plain_counts(spark, head_words):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice([f"W{i}" for i in range(60)], int(rng.integers(0, 30)))) for _ in range(60)]
    rows = [*enumerate(texts), (70, None), (71, ""), (72, " \t\n"), (None, "w1 only"), (73, "unknown_" * 9000), (73, "again"), (73, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int").repartition(4)
    got = language_model.text_scores(docs, head_words=head_words).collect()
    out = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    counts = Counter(w for words, held in zip(tokens, out, strict=True) if not held for w in words)
    total = counts.total()
    want = sorted((i or -1, held, len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w), 6))
                  for (i, _), w, held in zip(rows, tokens, out, strict=True))
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_model_learns_which_words_follow(spark):
    """After an even word comes its odd neighbour; held-out texts of that kind are far likelier than by counts alone."""
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{2 * k} w{2 * k + 1}" for k in rng.integers(0, 20, 25).tolist())) for i in range(200)], "doc_id long, text string")
    held = [r for r in language_model.text_scores(docs).collect() if r.held_out]
    assert held and all(r.score > r.base_score + 25 for r in held)


def test_model_probabilities_add_up_to_one():
    pairs = np.zeros((language_model.UNITS,) * 2)
    pairs[:9, :9] = np.arange(81).reshape(9, 9)
    table = language_model.train(pairs, steps=20)
    assert np.allclose((10**table).sum(1), 1) and (10**table[8, :9]).sum() > 0.9


def test_text_scores_of_nothing(spark):
    assert language_model.text_scores(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def plain_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q) and not any(words[i:i + length - r] == words[i + r:i + length] for r in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_against_a_plain_search():
    rng = np.random.default_rng(8)
    for _ in range(1500):
        letters = int(rng.integers(1, 5))
        words = rng.integers(0, letters, int(rng.integers(0, 50))).tolist()
        at, block = int(rng.integers(0, len(words) + 1)), rng.integers(0, letters, int(rng.integers(1, 12))).tolist()
        words[at:at] = block * int(rng.integers(0, 7))
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, int)).tolist())) == plain_runs(words)


def test_run_report(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    rows = [(1, "go " * 7 + "a b " * 4 + "end"), (2, None), (3, ""), (4, "x y z"), (4, "x y z"), (None, "go\tgo\ngo go go go"), (5, "p q r " * 9000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(1)
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert (got[1].start, got[1].length) == (7, 8) and got[1].runs_sha256 == hashlib.sha256(b"0,7,1\n7,8,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"go a b end").hexdigest()
    assert got[2][1:6] == got[3][1:6] == (0, None, None, None, None) and got[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].n_runs == 1 and (got[5].length, got[5].period) == (27000, 3)
    assert periodic_runs.run_report(spark.createDataFrame([], docs.schema)).isEmpty()
