"""Likelihoods equal a sum over all state paths, counts are exact, and held-out texts gain."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import hmm

from .conftest import ODD_TEXTS, make_docs, prose


def test_likelihood_equals_all_paths():
    random = np.random.default_rng(1)
    chances = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(random.random(shape))
    model = hmm.Hmm(chances(3), chances(3, 3), chances(3, 5).T.copy())
    sequences = [[0], [4, 1], [2, 2, 3, 0, 1], [1, 0, 4]]
    got = model.run_all(np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for value, seq in zip(got, sequences):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(seq)):
            p = model.start[path[0]] * model.emit[seq[0], path[0]]
            for a, b, kind in zip(path, path[1:], seq[1:]):
                p *= model.move[a, b] * model.emit[kind, b]
            total += p
        assert value == pytest.approx(math.log(total))


def test_each_round_of_training_explains_the_data_better():
    random = np.random.default_rng(2)
    lengths = random.integers(1, 30, 200)
    kinds = np.concatenate([random.integers(0, 4, n) + 4 * (i % 2) for i, n in enumerate(lengths)])
    model, before = hmm.Hmm.guess(np.bincount(kinds, minlength=8).astype(float), 3), -np.inf
    for _ in range(8):
        expected = model.nothing()
        total = model.run_all(kinds, lengths, expected).sum()
        assert total > before and expected["emit"].sum() == pytest.approx(lengths.sum())
        assert expected["move"].sum() == pytest.approx((lengths - 1).sum())
        model, before = model.improved(expected), total


def test_scores_of_two_languages(spark, monkeypatch):
    """Few words have a kind of their own here, so that counts of rare words matter."""
    monkeypatch.setattr(hmm, "FREQUENT", 30)
    random = np.random.default_rng(3)
    words = [[f"{letter}{i}{letter}" for i in range(60)] for letter in "qz"]
    texts = [" ".join(random.choice(words[i % 2], 40)) for i in range(300)] + ODD_TEXTS
    docs = make_docs(spark, texts)
    held = {i for i in range(len(texts)) if i % 5 == 1}
    rows = {r.doc_id: r for r in hmm.score(docs, F.col("doc_id") % 5 == 1, states=2, rounds=2).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        row = rows[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i in held, len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    unseen = [rows[i] for i in held if i < 300]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)


def test_no_rows_to_train_or_to_score(no_docs, odd_docs):
    assert hmm.score(no_docs, F.lit(False)).count() == 0
    rows = hmm.score(odd_docs, F.lit(True)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.train_tokens == 0 and r.n_known == 0 for r in rows)


def test_scores_do_not_depend_on_how_rows_are_spread(spark, monkeypatch):
    monkeypatch.setattr(hmm, "SAMPLE", 50)
    monkeypatch.setattr(hmm, "TOKENS_AT_A_TIME", 100)
    docs = make_docs(spark, [prose(i, 20 + i % 30) for i in range(120)])
    few, many = ({r.doc_id: r.score for r in hmm.score(docs.repartition(n), F.lit(False), states=2, rounds=1).collect()} for n in (2, 7))
    assert few == pytest.approx(many)
