"""What is removed equals a search over all strings, and suffix arrays equal sorted suffixes."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm import suffix_dedup
from pitchside.llm.suffix_array import common_prefixes, suffix_array

from .conftest import ODD_TEXTS, make_docs, prose


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode), st.text("abc", max_size=15).map(lambda s: s.encode() * 4)))
def test_suffixes_are_sorted(data):
    order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert order == sorted(range(len(data)), key=lambda i: data[i:])
    if len(data) > 1:
        shared = common_prefixes(np.frombuffer(data, np.uint8), np.array(order), 12)
        for a, b in zip(order, order[1:]):
            same = next((n for n, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b))
            assert shared[b] == min(same, 12)


def _expected(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i:i + length]
            if piece in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(piece)
        out.append(bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    passage = prose(77, 60)
    own = [prose(i, 40) + passage + prose(i + 500, 40) for i in range(80)]  # one passage in most documents
    return [*ODD_TEXTS[:-3], "ab" * 400, "x" * 700, prose(3, 900), prose(3, 900)[:2000] + "!" + prose(3, 900)[2001:], *own, *own[:9], prose(4, 30) * 5]


@pytest.mark.parametrize("max_in_shard", [suffix_dedup.MAX_IN_SHARD, 10, 1])
def test_removed_bytes_equal_a_full_search(spark, texts, max_in_shard, monkeypatch):
    """With a low limit, common passages are split by the place of their anchor; with the lowest, down to single strings."""
    monkeypatch.setattr(suffix_dedup, "MAX_IN_SHARD", max_in_shard)
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(make_docs(spark, texts), 100).collect()}
    assert [bytes(rows[i].kept) for i in range(len(texts))] == _expected(texts, 100)
    for i, text in enumerate(texts):
        stretches = [(s.start, s.end) for s in rows[i].removed]
        assert sum(b - a for a, b in stretches) == len((text or "").encode()) - len(rows[i].kept)
        assert all(x[1] < y[0] for x, y in zip(stretches, stretches[1:]))


def test_rows_without_id_and_repeated_rows(spark):
    text = prose(8, 50)
    docs = make_docs(spark, [text, text, text, text], ids=[None, 4, 4, 9])
    assert sorted((r.doc_id or -1, len(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()) == [
        (-1, len(text.encode())), (4, len(text.encode())), (4, len(text.encode())), (9, 0)]


def test_no_rows(no_docs):
    assert suffix_dedup.remove_repeats(no_docs).count() == 0
