"""Remove passages that occur earlier in the corpus, exact to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in
a document with a smaller id, or further up in the same one. To bring equal strings
together, each string is told by its anchor, the smallest hash of the short
substrings in it; equal strings have equal anchors at equal places.

1. Anchors that occur only once in the corpus can't be in a repeated string. A
   filter of fixed size screens most of them out.
2. For each anchor left, its surroundings are hashed: all that strings with this
   anchor can reach. Surroundings that were there before are repeated as a whole.
3. What remains are the borders of repeated passages: first surroundings whose anchor
   has others, too. Their texts are dealt to shards by anchor. Each shard gets a
   suffix array by induced sorting and the common prefixes of neighbours, which
   show the strings that start alike, and so which of them come first.

An anchor with many different surroundings (a passage in a great part of all documents)
would fill one shard. Its strings are split by where the anchor lies in them. Those of one
range of places share more bytes than the anchor, their core, and are dealt out by it;
again, stretches that were there before are repeated as a whole. A range of one place is
a single string, so splitting ends.

Texts are taken as UTF-8 bytes; null counts as empty. Rows without an id have no
place in the order: they stay whole and repeat nothing. Ids must tell texts apart;
rows that repeat in full come out alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_bytes
from pitchside.llm.suffix_array import common_prefixes, suffix_array
from pitchside.session import materialize

#: Bytes of the substrings that anchors are chosen from, a multiple of 8. Longer ones make more
#: anchors, shorter ones more that repeat by chance, without any string around them.
GRAM = 40
#: Bytes of text for each bit of the filter, and its largest size in bits (32 MB).
BYTES_PER_BIT, MAX_FILTER_BITS = 2, 1 << 28
#: Most different surroundings of one anchor or core that go to a shard, and bytes that are sorted at a time.
MAX_IN_SHARD, BLOCK = 200, 1 << 21
#: Parts that a range of places is split into.
SPLITS = 4


def _sliding(values: np.ndarray, width: int, smallest: bool) -> np.ndarray:
    """Extreme of each ``width`` neighbours, from running extremes of blocks of that width."""
    better, neutral = (np.minimum, 2**64 - 1) if smallest else (np.maximum, 0)
    blocks = np.full(-(-len(values) // width) * width, neutral, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    since = better.accumulate(blocks, axis=1).ravel()
    until = better.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return better(until[:count], since[width - 1:width - 1 + count])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the substrings that are the smallest in some string of ``length`` bytes."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    words = np.ndarray(len(text) - 7, "<u8", text, 0, (1,))
    count, width = len(text) - GRAM + 1, length - GRAM + 1
    hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, GRAM, 8):
        hashes = (hashes ^ hashes >> np.uint64(32)) + words[at:at + count]
        hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    lowest = _sliding(hashes, width, smallest=True)
    reached = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(_sliding(reached, width, smallest=False) == hashes)
    return places, hashes[places]


def _repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A bitmap of anchor hashes that occur more than once, and maybe some others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = 1 << 15
    while bits < min(MAX_FILTER_BITS, size // BYTES_PER_BIT):
        bits *= 2

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t, length)[1] for t in as_bytes(batch.column(0))]
            yield pa.record_batch([pa.array((np.concatenate(found) % np.uint64(bits)).astype(np.int64))], ["slot"])

    repeated = docs.select("text").mapInArrow(slots, "slot long").groupBy("slot").count().where("count > 1")
    bitmaps = repeated.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bitmap")).toArrow()
    out = np.zeros((bits >> 15, 4096), np.uint8)
    for bucket, bitmap in zip(bitmaps["bucket"].to_pylist(), bitmaps["bitmap"]):
        out[bucket - 1] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    return out.ravel()


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """(key, content, doc_id, place, end) of each anchor that may be repeated, with a hash of all it can reach."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, length))
    reach = length - GRAM

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = shared.value
        for batch in batches:
            rows, columns = [], [[], [], [], []]
            for row, text in enumerate(as_bytes(batch.column("text"))):
                places, hashes = anchors(text, length)
                slot = hashes % np.uint64(len(filter_) * 8)
                maybe = filter_[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
                places, hashes = places[maybe], hashes[maybe]
                starts, ends = np.maximum(places - reach, 0), np.minimum(places + length, len(text))
                contents = [xxhash.xxh3_64_intdigest(text[a:b], p - a)
                            for a, b, p in zip(starts.tolist(), ends.tolist(), places.tolist())]
                rows += [row] * len(places)
                for column, values in zip(columns, (hashes, np.array(contents, np.uint64), places, ends)):
                    column.append(values)
            anchor, content, place, end = (np.concatenate(c) for c in columns)
            yield pa.record_batch(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(place, pa.int32()), pa.array(end, pa.int32())], ["key", "content", "doc_id", "place", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(found, f"key long, content long, doc_id {kind}, place int, end int")


def _repeats_in_shard(ids: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(row, start, end) of the strings that also start earlier in these stretches of documents."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.unique(ids, return_inverse=True)[1][row] * (1 << 40) + starts[row] + within
    place[within > sizes[row] - length] = np.iinfo(np.int64).max  # no whole string starts here
    in_order = suffix_array(text)
    new = common_prefixes(text, in_order, length)[in_order] < length
    first = np.minimum.reduceat(place[in_order], np.flatnonzero(new))
    repeated = np.zeros(len(text), bool)
    repeated[in_order] = place[in_order] > first[np.cumsum(new) - 1]
    repeated &= place < np.iinfo(np.int64).max
    at = np.flatnonzero(repeated)
    runs = np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0)) + 1) if len(at) else []
    return [(int(row[r[0]]), int(starts[row[r[0]]] + within[r[0]]), int(starts[row[r[0]]] + within[r[-1]] + length)) for r in runs]


def _border_repeats(borders: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (doc_id, start, end) among the texts of (key, doc_id, start, text), shard by shard."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sorted_out(rows: pa.Table) -> pa.RecordBatch:
            ids, starts = rows["doc_id"].combine_chunks(), rows["start"].to_numpy()
            found = _repeats_in_shard(ids.to_numpy(zero_copy_only=False), starts, rows["text"].to_pylist(), length)
            row, start, end = zip(*found) if found else ((), (), ())
            return pa.record_batch([ids.take(pa.array(row, pa.int64())), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                   ["doc_id", "start", "end"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= BLOCK:
                rows = pa.Table.from_batches(waiting)
                last = rows["key"].to_numpy()
                whole = int(np.searchsorted(last, last[-1]))  # the last key may go on
                if whole:
                    for at in _cuts(last[:whole], rows["text"]):
                        yield sorted_out(rows.slice(*at))
                    waiting = rows.slice(whole).to_batches()
        if waiting and (rows := pa.Table.from_batches(waiting)).num_rows:
            for at in _cuts(rows["key"].to_numpy(), rows["text"]):
                yield sorted_out(rows.slice(*at))

    kind = borders.schema["doc_id"].dataType.simpleString()
    return (borders.repartition("key").sortWithinPartitions("key")
            .mapInArrow(shard, f"doc_id {kind}, start int, end int"))


def _cuts(key: np.ndarray, texts: pa.ChunkedArray) -> list[tuple[int, int]]:
    """(first row, rows) of parts of about BLOCK bytes that keep each key's rows together."""
    sizes = np.cumsum([len(t.as_buffer()) for t in texts.slice(0, len(key))])
    groups = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1))
    block = sizes[groups] // BLOCK
    firsts = groups[np.concatenate(([True], np.diff(block) > 0))].tolist()
    return [(a, b - a) for a, b in zip(firsts, [*firsts[1:], len(key)])]


def _told_apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose content was there before, and the first of each content where a key has several (``contents``).

    ``rows`` has key, content, doc_id, place and what else describes the content.
    """
    others = [c for c in rows.columns if c not in ("key", "content", "doc_id", "place")]
    known = materialize(rows.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "place", *others)).alias("first"), F.count("*").alias("times")), "contents")
    earlier = known.where("times > 1").select("key", "content", F.struct("first.doc_id", "first.place").alias("first"))
    repeated = rows.join(earlier, ["key", "content"]).where(F.struct("doc_id", "place") != F.col("first"))
    several = materialize(known.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1"), "several")
    return repeated, known.join(several, "key").select("key", "contents", "first.*")


def _split(borders: DataFrame, length: int, width: int) -> DataFrame:
    """Deal surroundings (doc_id, place, low, start, text) out by smaller ranges of ``width`` places.

    A string has its anchor (at ``place`` in the document) ``low`` bytes or more from its start. Each part keeps
    the text that its strings cover; its key is their core, the bytes that all of them share.
    """
    start, place, low = F.col("start"), F.col("place"), F.col("low")
    lowest = F.greatest(low, place + length - start - F.octet_length("text"))  # strings end within the text
    highest = F.least(low + width - 1, place - start)  # and start within it
    lows = F.transform(F.sequence(F.lit(0), F.lit(SPLITS - 1)), lambda part: low + part * width)
    parts = (borders.select("doc_id", "place", "start", "text", F.explode(lows).alias("low"))
             .withColumns({"lowest": lowest, "highest": highest}).where("lowest <= highest"))
    core = F.substring(F.col("text"), place - low - start + 1, F.lit(length - width + 1))
    text = F.substring(F.col("text"), place - F.col("highest") - start + 1, F.col("highest") - F.col("lowest") + length)
    return parts.select(F.xxhash64("low", core).alias("key"), F.xxhash64("highest", text).alias("content"), "doc_id", "place", "low",
                        (place - F.col("highest")).alias("start"), (place - F.col("lowest") + length).alias("end"), text.alias("text"))


def repeated_stretches(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, start, end) of stretches that lie in earlier strings of ``length`` bytes; they may overlap.

    ``docs`` has doc_id and text.
    """
    if length < GRAM:
        raise ValueError(f"strings must have {GRAM} bytes at least")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    width = length - GRAM + 1  # places that an anchor can have in a string
    start = F.greatest(F.col("place") - (width - 1), F.lit(0))
    repeated, borders = _told_apart(materialize(_surroundings(docs, length), "surroundings"))
    found = [repeated.select("doc_id", start.alias("start"), "end")]
    text = F.substring(F.col("text").cast("binary"), start + 1, F.col("end") - start)
    borders = materialize(borders.join(docs, "doc_id").select(
        "key", "contents", "doc_id", "place", F.lit(0).alias("low"), start.alias("start"), text.alias("text")), "borders")

    for_shards = [borders.where(F.col("contents") <= MAX_IN_SHARD)]
    while width > 1 and not (crowded := borders.where(F.col("contents") > MAX_IN_SHARD)).isEmpty():
        width = -(-width // SPLITS)
        repeated, borders = _told_apart(materialize(_split(crowded, length, width), "parts"))
        found.append(repeated.select("doc_id", "start", "end"))  # so their text isn't shuffled
        borders = materialize(borders, "borders")
        for_shards.append(borders.where(F.col("contents") <= MAX_IN_SHARD))
    in_shards = reduce(DataFrame.union, (b.select("key", "doc_id", "start", "text") for b in for_shards))
    return reduce(DataFrame.union, [*found, _border_repeats(in_shards, length)])


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches that a set of overlapping or touching ones makes."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((new[1:], [True]))]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """For each row: doc_id, text, removed (array of start and end in bytes) and kept, the bytes that are left.

    Strings are judged on the texts as given, not on what is left of them.
    """
    found = (repeated_stretches(docs, length).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    found = materialize(found, "stretches").withColumnRenamed("doc_id", "of_doc")

    @F.arrow_udf("struct<removed array<struct<start int, end int>>, kept binary>")
    def cut(texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array) -> pa.Array:
        starts, ends, counts, kept = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [], []
        for text, a, b in zip(as_bytes(texts), all_starts, all_ends):
            if not a.is_valid:
                counts.append(0)
                kept.append(text)
                continue
            first, last = _merged(a.values.to_numpy(), b.values.to_numpy())
            starts.append(first)
            ends.append(last)
            counts.append(len(first))
            kept.append(b"".join(text[x:y] for x, y in zip([0, *last.tolist()], [*first.tolist(), len(text)])))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(ends), pa.int32())],
                                           ["start", "end"])
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pairs), pa.array(kept, pa.binary())], ["removed", "kept"])

    rows = docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("of_doc"), "left")
    return rows.select("doc_id", "text", cut("text", "starts", "ends").alias("cut")).select("doc_id", "text", "cut.*")
