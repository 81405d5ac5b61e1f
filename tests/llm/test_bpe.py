"""Encoding equals the tokenizers library's, and decoding gives the text back."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchside.llm import bpe
from pitchside.llm.queries import tokenizer_file

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def both():
    return bpe.ByteBpe.from_file(tokenizer_file()), Tokenizer.from_file(tokenizer_file())


PARTS = st.sampled_from(["the ", " token", "'ll", "  ", "\n", "　", "\x1c", "aaaa", "<|endoftext|>", "<|end", "ñandú", "漢字", "🙂", "12345", "_", "\x00"])


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(PARTS, max_size=12).map("".join)))
def test_ids_and_text_equal_the_library(both, text):
    own, library = both
    ids = own.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == text


def test_odd_rows_round_trip(odd_docs, both):
    rows = bpe.decode(bpe.encode(odd_docs, tokenizer_file()), tokenizer_file()).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.token_ids == both[1].encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "") and row.copies == "x"


def test_invalid_bytes_decode_like_the_library(both):
    own, library = both
    ids = own.encode("🙂é")
    for part in (ids[1:], ids[:1], ids[::-1]):
        assert own.decode(part) == library.decode(part, skip_special_tokens=False)


def test_no_rows(no_docs):
    assert bpe.encode(no_docs, tokenizer_file()).count() == 0
