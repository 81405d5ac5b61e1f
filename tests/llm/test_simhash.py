"""Fingerprints and groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchside.llm import simhash
from pitchside.llm.components import components

from .conftest import ODD_TEXTS, make_docs, prose


def _fingerprint(text: str, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values, near):
    roots = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if near(values[i], values[j]) and roots[i] != roots[j]:
                    roots[i] = roots[j] = min(roots[i], roots[j])
                    changed = True
    return roots


def test_groups_equal_all_pairs(spark):
    texts = ODD_TEXTS + [prose(i % 9, 300) + (f" tail{i}" if i % 2 else "") for i in range(60)]
    prints = [_fingerprint(t) for t in texts]
    roots = _roots(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    rows = {r.doc_id: r for r in simhash.near_copies(make_docs(spark, texts)).collect()}
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == roots
    kept = simhash.drop_near_copies(make_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))


@pytest.mark.parametrize("distance, max_part", [(0, 40), (1, 40), (2, 40), (2, 2), (2, 2000)])
def test_links_connect_all_near_fingerprints(spark, distance, max_part):
    draw = random.Random(5)
    values = {0}
    while len(values) < 150:  # a dense cloud, and some far away
        values.add(draw.choice(sorted(values)) ^ 1 << draw.randrange(64) if draw.random() < 0.8 else draw.getrandbits(64))
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, max_part).collect()
    linked = {(r.a, r.b) for r in links}
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in linked)
    by_links = _roots(signed, lambda a, b: (a, b) in linked or (b, a) in linked)
    assert by_links == _roots(values, lambda a, b: (a ^ b).bit_count() <= distance)


def test_near_pairs_of_scattered_fingerprints():
    draw = random.Random(8)
    values = [draw.getrandbits(64) for _ in range(400)]
    values += [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in values[:100]]
    pairs = {tuple(sorted(p)) for p in simhash.near_pairs(np.array(values, np.uint64), 2)}
    assert pairs == {(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [201, 300]


def test_no_rows(no_docs):
    assert simhash.near_copies(no_docs).count() == 0


def test_workers_get_long_texts_in_small_batches(spark):
    texts = spark.range(3_000, numPartitions=1).select(F.repeat(F.lit("word "), 2_000).alias("text"))  # 30 MB

    @F.arrow_udf("long")
    def batch_size(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([batch.nbytes] * len(batch))

    sizes = simhash.add_fingerprints(texts).select(batch_size("text").alias("size"))
    assert sizes.agg(F.max("size")).first()[0] < 8_000_000
