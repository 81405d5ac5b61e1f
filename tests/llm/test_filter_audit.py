"""The audit equals applying the filters one after the other, in every order. Texts are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchside.llm import filter_audit

from .conftest import make_docs, prose


@given(st.lists(st.sets(st.integers(0, 300)), max_size=5))
def test_merge_counts_each_set_of_lists(sets):
    expected = Counter(sum(1 << i for i, ids in enumerate(sets) if x in ids) for x in set().union(*sets))
    assert filter_audit.count_by_holders([sorted(ids) for ids in sets]) == expected


def _audit(docs, labels):
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), filter_audit.too_few_words(20).alias("W"),
                       filter_audit.too_repetitive(50).alias("R"), filter_audit.holds_any("#|").alias("H"),
                       F.coalesce("text", F.lit("")).alias("digest"))
    marked = filter_audit.add_repeats(rows, "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.audit_orders(filter_audit.failure_sets(marked, [*"WRHE", "good"]), "WRHE", {"good_lost": 4})


def _one_after_another(docs, good):
    parts, seen = defaultdict(dict), set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        text = r.text or ""
        words = text.split()
        fails = {"W": len(words) < 20, "R": 2 * len(set(words)) < len(words), "H": "#" in text or "|" in text, "E": text in seen}
        seen.add(text)
        parts[r.source or ""][r.doc_id] = {k for k, v in fails.items() if v}
    out, by_filter = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("WRHE"):
            left = dict(rows)
            for step, name in enumerate(order, 1):
                gone = {i for i, fails in left.items() if name in fails}
                left = {i: fails for i, fails in left.items() if i not in gone}
                by_filter[part, name] += len(gone)
                failing = sum(name in fails for fails in rows.values())
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone),
                                                   sum(fails == {name} for fails in rows.values()), len(gone & good))
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filters_in_every_order(spark):
    texts = [None, "", "a b #", "a " * 50, *(prose(i % 7, 15 + i % 11) + "|" * (i % 3 == 0) for i in range(60))]
    ids = [i * 40_000 for i in range(len(texts))]  # over many ranges of ids
    docs = make_docs(spark, texts, ids=ids, sources=[None if i % 5 == 0 else "hot" if i % 2 else "" for i in range(len(texts))])
    good = set(ids[::3])
    labels = spark.createDataFrame([(i, True) for i in good], "doc_id long, good boolean")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    rows = _audit(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in rows} == _one_after_another(docs, good)
    assert len(rows) == 2 * 24 * 4
    again = {tuple(r) for r in _audit(docs.union(docs), labels).collect()}  # rows that share an id count once
    assert again == {tuple(r) for r in rows}


def test_no_rows_and_nothing_failing(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert _audit(no_docs, labels).count() == 0
    clean = _audit(make_docs(spark, [prose(1, 30)]), labels)
    assert {(r.kept, r.removed, r.shapley) for r in clean.collect()} == {(1, 0, 0)}
