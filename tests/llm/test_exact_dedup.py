"""One row of each text stays: the one with the largest id."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from pitchside.llm import exact_dedup

from .conftest import ODD_TEXTS, make_docs


def _groups(texts, ids):
    groups = defaultdict(list)
    for i, text in zip(ids, texts):
        groups[text or ""].append(i)
    return groups


@pytest.mark.parametrize("max_filter_bits", [exact_dedup.MAX_FILTER_BITS, 1 << 15])
def test_copies_are_grouped_whole(spark, max_filter_bits):
    """A third of all rows share one text; a filter that is far too small changes nothing."""
    texts = ["hot"] * 1000 + [f"text {i % 1500}" for i in range(2000)] + ODD_TEXTS
    groups = _groups(texts, range(len(texts)))
    rows = exact_dedup.text_copies(make_docs(spark, texts), max_filter_bits=max_filter_bits).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.keep_id, row.group_size) == (max(groups[text]), len(groups[text]))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_kept_rows_keep_their_columns(odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in _groups(ODD_TEXTS, range(len(ODD_TEXTS))).values())


def test_repeated_rows_and_missing_ids(spark):
    docs = make_docs(spark, ["a", "a", "a", "b", "b"], ids=[3, 3, None, None, None])
    assert sorted((r.text, r.doc_id) for r in exact_dedup.drop_copies(docs).collect()) == [("a", 3), ("b", None)]
    assert {(r.keep_id, r.group_size) for r in exact_dedup.text_copies(docs).collect()} == {(3, 3), (None, 2)}


def test_no_rows(no_docs):
    assert exact_dedup.text_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0
