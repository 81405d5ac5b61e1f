"""Near-duplicates by SimHash, found through tables of distances to reference fingerprints.

Two fingerprints that differ in k bits are at most k apart in their distances to
any third one, a pivot. This is used twice:

* Pivots split the fingerprints into parts of bounded size. Those up to k - 1 above the
  median distance go to the near side, those from the median on to the far side. The
  few in between go to both, so every near pair shares a part.
* In each part, the distances to further pivots are written down in a table. Pairs whose
  largest difference in any column exceeds k are discarded, and the others verified.

Very many fingerprints around one point can't be split that way. Parts that stay
crowded are searched by a join instead: each fingerprint is listed under itself and
its 64 neighbours at one bit, and two within two bits share at least one of these.
Links only have to connect near fingerprints, so no group emits all its pairs;
connected components complete the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_bytes, fresh_name
from pitchside.llm.components import components
from pitchside.session import handle_long_texts, materialize

SEED = 42
#: Shingles whose bits are counted at a time, which bounds memory for very long texts.
BLOCK = 1 << 16
#: Fingerprints that are compared with each other in one task at most. Parts are split to a quarter of it on average.
MAX_PART = 2_000
#: Columns of the distance tables.
COLUMNS = 8
#: How often parts that are still crowded are split again, and by how many pivots.
MORE_SPLITS, MORE_PIVOTS = 1, 4
#: Share of random fingerprints on each side of a pivot, those on both included.
SIDE = 0.6


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of UTF-8 text: A-Z lower-cased, repeats included.

    A text with fewer words is one shingle. A text without words has fingerprint 0.
    """
    words = text.lower().split()  # on bytes, both concern ASCII only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1:] - 1 if len(words) >= shingle else ends[-1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each text's SimHash as a 64-bit integer (signed, as Spark has it); null counts as empty."""

    handle_long_texts(docs.sparkSession)
    @F.arrow_udf("long")
    def to_fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) for t in as_bytes(texts)], np.uint64)
            yield pa.array(values.view(np.int64))

    return docs.withColumn(name, to_fingerprint(text))


def _pivots(first: int, count: int) -> np.ndarray:
    """Reference fingerprints: fixed random 64-bit values, numbered from 0."""
    return np.array([xxhash.xxh64_intdigest(i.to_bytes(8, "little"), SEED) for i in range(first, first + count)], np.uint64)


def near_pairs(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints at most ``max_distance`` bits apart, found by pivots."""
    table = np.bitwise_count(prints[:, None] ^ _pivots(0, COLUMNS)).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    first = table[order, 0]
    # In the order of the first column, each one's partners follow it directly.
    partners = np.searchsorted(first, first + max_distance, side="right") - np.arange(1, len(order) + 1)
    a = np.repeat(np.arange(len(order)), partners)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(partners) - partners, partners)
    a, b = order[a], order[b]
    for column in table.T[1:]:
        near = np.abs(column[a] - column[b]) <= max_distance
        a, b = a[near], b[near]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
    roots, links = list(range(len(prints))), []
    for x, y in zip(a[near].tolist(), b[near].tolist()):
        ends = []
        for root in (x, y):
            while roots[root] != root:
                roots[root] = root = roots[roots[root]]
            ends.append(root)
        if ends[0] != ends[1]:  # not connected so far
            roots[ends[0]] = ends[1]
            links.append((x, y))
    return links


def _split(parts: DataFrame, first: int, count: int, max_distance: int) -> DataFrame:
    """Split parts (part, fingerprint) by ``count`` pivots, each at its median distance."""
    pivots = _pivots(first, count)
    if not count:
        return parts
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))) for p in pivots.view(np.int64).tolist()]
    medians = parts.agg(*(F.percentile_approx(d, 0.5).alias(f"m{i}") for i, d in enumerate(distances))).first()

    def to_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part, prints = (c.to_numpy() for c in batch.slice(at, 4096).columns)
                for pivot, median in zip(pivots, medians):
                    distance = np.bitwise_count(prints.view(np.uint64) ^ pivot).astype(np.int64)
                    near, far = distance < median + max_distance, distance >= median
                    part = np.concatenate((part[near] * 2, part[far] * 2 + 1))
                    prints = np.concatenate((prints[near], prints[far]))
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(prints)], ["part", "fingerprint"])

    return parts.select("part", "fingerprint").mapInArrow(to_sides, "part long, fingerprint long")


def _links_by_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints that share a value at most one bit away; at most 65 share one, however many there are."""
    steps = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -1 << 63) for b in range(64)))
    table = fingerprints.select("fingerprint", F.explode(steps).alias("step")).select(
        F.col("fingerprint").bitwiseXOR(F.col("step")).alias("shared"), "fingerprint")
    near = table.groupBy("shared").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    # The one at distance 0 is within one bit of all others; without it, any two are within two bits.
    hub = F.when(F.array_contains("near", F.col("shared")), F.col("shared")).otherwise(F.array_min("near"))
    return (near.select(hub.alias("a"), F.explode("near").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_links(fingerprints: DataFrame, max_distance: int = 2, max_part: int = MAX_PART) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` at most ``max_distance`` (0 to 2) bits apart."""
    if max_distance not in (0, 1, 2):
        raise ValueError("crowded parts can only be searched for pairs up to two bits apart")

    def compare(part: pa.Table) -> pa.Table:
        prints = part["fingerprint"].to_numpy()
        links = np.array(near_pairs(prints.view(np.uint64), max_distance), np.int64).reshape(-1, 2)
        return pa.table({"a": prints[links[:, 0]], "b": prints[links[:, 1]]})

    crowded = fingerprints.select(F.lit(0).cast("long").alias("part"), "fingerprint")
    count = max(0, math.ceil(math.log(max(1, crowded.count()) * 4 / max_part) / -math.log(SIDE)))
    first, links = COLUMNS, []
    for _ in range(1 + MORE_SPLITS):
        parts = materialize(_split(crowded, first, count, max_distance), "parts")
        first, count = first + count, MORE_PIVOTS
        large = materialize(parts.groupBy("part").count().where(F.col("count") > max_part).select("part"), "large_parts")
        links.append(parts.join(large, "part", "left_anti").groupBy("part").applyInArrow(compare, "a long, b long"))
        crowded = materialize(parts.join(large, "part", "left_semi"), "crowded")
        if crowded.isEmpty():
            break
    else:
        links.append(_links_by_neighbours(crowded.select("fingerprint").distinct(), max_distance))
    return reduce(DataFrame.unionByName, links).distinct()


def near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by links between near fingerprints: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest id that links reach, a document's own
    included. Texts with equal fingerprints are linked, those without words too.
    Null ids take part but never name a group.
    """
    rows = materialize(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle)
                       .select("doc_id", "fingerprint"), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(near_links(distinct, max_distance))
    grouped = materialize(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                          .select("fingerprint", "first_id", "root"), "grouped")
    smallest = materialize(grouped.where("root is not null").groupBy("root").agg(F.min("first_id").alias("root_id")), "smallest")
    named = materialize(grouped.join(smallest, "root", "left")
                        .select("fingerprint", F.coalesce("root_id", "first_id").alias("component_id")), "named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of each group of near copies the document with the smallest id, with all its columns.

    Rows without an id stay. Rows that share an id stay or go together.
    """
    gone = fresh_name("gone")
    others = materialize(near_copies(docs, shingle, max_distance, doc_id, text)
                         .where("doc_id <> component_id").select(F.col("doc_id").alias(gone)).distinct(), "near_copies")
    return docs.join(others, F.col(f"`{doc_id}`") == F.col(gone), "left_anti")
