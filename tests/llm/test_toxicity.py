"""Misspellings, quotation, and accuracy on labels that were held out. Texts are made up for the tests."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from pitchside.llm import toxicity

from .conftest import make_docs, prose


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@given(st.lists(st.text("abc", min_size=1, max_size=6), min_size=1, max_size=6), st.text("abc", max_size=7))
def test_misspelled_terms_are_one_edit_away(terms, word):
    trie = toxicity.Trie({t: 1.0 for t in terms})
    assert (trie.misspelled(word) > 0) == any(_edits(word, t) == 1 for t in terms)


def test_quotation_is_told_from_abuse():
    model = toxicity.Model({"grumbler": 3.0})
    abuse, quoted = model.sums("You are a grumbler, really."), model.sums('He wrote the word "grumbler" down.')
    assert abuse[1] == 3.0 and abuse[2] == 0.0 and quoted[1] == 0.0 and quoted[2] == 3.0
    assert model.sums("Such a grumblr!")[3] == 3.0


def test_quotation_covers_misspelled_terms():
    model = toxicity.Model({"grumbler": 3.0})
    abuse, quoted = model.sums("Such a grumblr!"), model.sums('He wrote the word "grumblr" down.')
    assert abuse[3] > 0 == abuse[2] and quoted[2] > 0 == quoted[3]


def test_learned_terms_find_held_out_texts(spark, no_docs):
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [prose(i, 60) + (f" zorkelig{'abc'[i % 3]} vompf{i % 5} " if t else " fine ") + prose(-i, 20) for i, t in enumerate(toxic)]
    docs = make_docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3] + [(None, 1), (7, None), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r.doc_id: r.toxicity for r in toxicity.add_score(docs, model).collect()}
    held = [i for i in range(400) if i % 3 == 0]
    assert sum((rows[i] >= 0.7) == toxic[i] for i in held) >= 0.95 * len(held)
    assert rows[400] == rows[401] < 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id in (400, 401, 1, 2)").count() == 4
    assert toxicity.add_score(no_docs, model).count() == 0
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 402


def test_texts_with_a_common_word_are_not_copies(spark):
    """Whichever word has the smallest hash, texts that share only that word count one by one."""
    word = spark.range(1_000_000).selectExpr("min_by(concat('w', id), xxhash64(concat('w', id)))").first()[0]
    docs = make_docs(spark, [f"{word} {prose(i, 40)}" + " zorkelig" * (i % 4 == 0) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert "zorkelig" in toxicity.fit(docs, labels).terms
