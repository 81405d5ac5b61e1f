"""Fingerprints depend on telling terms alone, and edits change a part of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside.llm import imatch

from .conftest import make_docs, prose


def test_equal_terms_have_equal_fingerprints(spark, odd_docs):
    texts = [prose(i, 120) for i in range(60)]
    words = texts[0].split()
    texts += [" ".join(reversed(words)) + " " + words[0].upper(), " ".join(words[:60]) + " " + prose(99, 60)]
    docs = make_docs(spark, texts)
    lexicon = imatch.build_lexicon(docs, min_share=0.03, max_share=0.9)
    rows = {r.doc_id: r.fingerprint for r in imatch.add_fingerprint(docs, lexicon).collect()}
    assert rows[0] == rows[60] and len({tuple(f) for f in rows.values()}) == 61
    pairs = spark.createDataFrame([(rows[0], rows[i]) for i in (60, 61, 1)], "a array<int>, b array<int>")
    same, edited, other = (r.near for r in pairs.select(imatch.likeness("a", "b").alias("near")).collect())
    assert same == 1.0 > edited > other >= 0.0


def test_lexicon_is_the_band_of_document_frequency(spark):
    docs = make_docs(spark, [f"all half{i % 2} rare{i} all" for i in range(40)] + [None, ""])
    expected = {r.h for r in spark.sql("select explode(array(xxhash64('half0'), xxhash64('half1'))) h").collect()}
    assert set(imatch.build_lexicon(docs, min_share=0.1, max_share=0.6)) == expected


def test_copies_of_a_text_count_once(spark):
    texts = [prose(i, 120) for i in range(60)]
    common, other = prose(99, 120), texts[0].split()
    docs = make_docs(spark, texts + [common] * 40)
    lexicon = imatch.build_lexicon(docs, min_share=0.03)
    assert lexicon == imatch.build_lexicon(make_docs(spark, [*texts, common]), min_share=0.03)
    edited = make_docs(spark, [common, " ".join(common.split()[:60] + other[:60])])
    a, b = (r.fingerprint for r in imatch.add_fingerprint(edited, lexicon).orderBy("doc_id").collect())
    near = spark.createDataFrame([(a, b)], "a array<int>, b array<int>").select(imatch.likeness("a", "b")).first()[0]
    assert near > 0.2


def test_odd_rows(odd_docs, no_docs):
    found = imatch.add_fingerprint(odd_docs, imatch.build_lexicon(odd_docs))
    rows = {r.doc_id: r.fingerprint for r in found.collect()}
    assert not any(rows[0]) and rows[0] == rows[1] == rows[2] and rows[4] == rows[5] and any(rows[8])
    empty = found.where("doc_id < 2").select(imatch.likeness("fingerprint", "fingerprint").alias("near"), imatch.as_text("fingerprint").alias("t"))
    assert {(r.near, r.t) for r in empty.collect()} == {(1.0, "0000" * imatch.SUBSETS)}
    assert imatch.build_lexicon(no_docs) == [] and imatch.add_fingerprint(no_docs, []).count() == 0
    assert found.where(F.col("copies") != "x").count() == 0
