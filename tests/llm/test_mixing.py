"""Targets follow the weights, and what is taken comes near them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pitchside.llm import mixing

from .conftest import make_docs, prose


def _targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight; as long as a target is above its limit, fix it there and share the rest anew."""
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if target[s] > most * sizes[s] + 1e-9]
        if not above:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [None, "a", "b", "b", "b", "ä", "Z"]
    return make_docs(spark, [prose(i, 1 + i * 7 % 60) for i in range(1500)], sources=[sources[i % 7] for i in range(1500)]).cache()


def test_taken_words_come_near_their_targets(docs):
    rows = mixing.draw(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    expected = _targets(sizes)
    assert len(rows) == 1500 and target.keys() == expected.keys()
    for source, words in expected.items():
        assert target[source] == pytest.approx(words)
        assert abs(taken[source] - words) <= 30


def test_reruns_agree_and_seeds_differ(docs):
    drawn = lambda seed: {(r.doc_id, r.copies) for r in mixing.draw(docs, seed=seed).collect()}
    assert drawn(1) == drawn(1) != drawn(2)


def test_mix_repeats_whole_rows(docs):
    times = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.select("doc_id").collect():
        times[r.doc_id] += 1
    assert times == {r.doc_id: r.copies for r in mixing.draw(docs).collect() if r.copies}


def test_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in mixing.draw(odd_docs).collect()}
    assert len(rows) == odd_docs.count() and rows[0].size == 0 and rows[2].size == 0 and rows[8].size == 1
    assert mixing.draw(no_docs).count() == 0 and mixing.mix(no_docs).count() == 0
