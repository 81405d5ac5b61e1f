"""Alignment of tokens against a plain search for common ends."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchside.llm import token_alignment
from pitchside.llm.queries import piece_file, tokenizer_file
from pitchside.session import materialize

from .conftest import ODD_TEXTS, make_docs

PARTS = st.sampled_from(["the ", " token", "'ll", "  ", "\n", "\x00", "<|endoftext|>", "</s>", "<0x0A>", "▁", "ñandú", "漢字", "🙂", "123", "\x85", "é"])


@pytest.fixture(scope="module")
def both():
    with open(tokenizer_file(), encoding="utf-8") as a, open(piece_file(), "rb") as b:
        return token_alignment.Tokenizers(a.read(), b.read())


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(tokenizer_file())
    a.encode_special_tokens = True  # their strings are then plain text
    return a, sentencepiece.SentencePieceProcessor(model_file=piece_file())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(PARTS, max_size=12).map("".join)))
def test_ids_equal_the_libraries(both, libraries, text):
    a, b = both.encode(text)
    if len(a):
        assert a == libraries[0].encode(" " + text, add_special_tokens=False).ids
        assert b == libraries[1].encode(text)
    else:
        assert text == "" or "▁" in text or libraries[1].decode(libraries[1].encode(text)) != text


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), min_size=1, max_size=12))
def test_overlapping_intervals_share_a_group(intervals):
    starts, ends = np.array([s for s, _ in intervals]), np.array([s + n for s, n in intervals])
    groups = token_alignment.coalesce(starts, ends)
    covered = {byte for s, e in zip(starts, ends) for byte in range(s, e - 1)}  # bytes that hold together with the next one
    for i in range(len(starts)):
        for j in range(len(starts)):
            together = all(byte in covered for byte in range(min(starts[i], starts[j]), max(ends[i], ends[j]) - 1))
            assert (groups[i] == groups[j]) == together


def _plainly(both, text):
    a, b = both.encode(text or "")
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in ((a, both.bytes_a), (b, both.bytes_b))]
    groups, links, done = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [e.index(end) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), done, upto)))
        links.append((a[upto[0] - 1], b[upto[1] - 1]))
        done = upto
    return len(a), len(b), ";".join(groups), links


def test_rows_equal_a_plain_search(spark, both):
    texts = [*ODD_TEXTS, "unbelievable naïveté, 漢字 🙂\r\n", "the the the cat", "▁ not given back"]
    docs = make_docs(spark, texts)
    aligned = materialize(token_alignment.align(docs, tokenizer_file(), piece_file()), "aligned")
    rows = {r.doc_id: r for r in token_alignment.add_link_counts(aligned).collect()}
    expected = [_plainly(both, t) for t in texts]
    counts, most = Counter(link for *_, links in expected for link in links), defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(links))
        assert list(zip(r.linked_a, r.linked_b)) == links
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)
    assert rows[len(texts) - 1].n_a == 0 and rows[0].n_links == 0


def test_no_rows(no_docs):
    aligned = materialize(token_alignment.align(no_docs, tokenizer_file(), piece_file()), "aligned")
    assert token_alignment.add_link_counts(aligned).count() == 0
