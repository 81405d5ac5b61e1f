"""Small document tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, copies string, start int, fingerprint string"


def make_docs(spark, texts, ids=None, sources=None):
    """Documents with extra columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), 7, "x", -1, "f") for i, t, s in zip(ids, texts, sources)], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up text without meaning."""
    draw = random.Random(seed)
    parts = ["ba", "no", "ti", "re", "lu", "ske", "mor", "and", "ein", "é"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


#: Null, empty, white space only, very short, repeated, long without a space, long.
ODD_TEXTS = [None, "", "  \n\t ", "a", "Same text here.", "Same text here.", None, "", "x" * 30_000, prose(1, 9_000), " é\x85🙂 naïve  "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs(spark, ODD_TEXTS, sources=[None, "a", "a", "b", "b", None, "c", "c", "a", "ü", "z"]).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
