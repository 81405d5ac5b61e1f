"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes, a space and then the text. Their tokens are
intervals of byte offsets. All intervals are sorted by start, and a running
maximum of the ends shows where a group closes: where the next interval starts
at or after everything before it. Inside the groups, overlapping tokens are
expanded into pairs. Pairs that end at the same byte are links.

Of two linked tokens, one ends with the bytes of the other. So the number of
different linked id pairs is bounded by the two vocabularies, whatever the
corpus (a few hundred thousand), and their counts can be sent to every worker.

Null and empty texts have no tokens. Neither have texts that one of the
tokenizers doesn't give back byte for byte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.bpe import PIECES, ByteBpe
from pitchside.llm.columns import ROWS_AT_A_TIME, as_texts, list_array, share

#: Texts are aligned together until they hold this many characters.
CHARS_AT_A_TIME = 100_000
GROUP_BREAK, SIDE_BREAK, NEXT = b";", b"|", b","


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, from 0. Intervals that overlap, if only through others, share a group."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return groups


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all pairs of intervals that share a byte; each side is ordered and has no overlaps."""
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(starts_b, ends_a, "left") - first
    before = np.cumsum(n) - n
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(first - before, n)


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b). Tables are built once in each worker."""

    def __init__(self, definition_a: str, model_b: bytes):
        self.definition_a, self.model_b = definition_a, model_b

    def __getstate__(self):
        return {"definition_a": self.definition_a, "model_b": self.model_b}

    @cached_property
    def encoding_a(self) -> tiktoken.Encoding:
        """Ids as ranks, which equals the merge order; special tokens are unknown to it, so they are plain text."""
        return tiktoken.Encoding("a", pat_str=PIECES, special_tokens={},
                                 mergeable_ranks={b: i for i, b in enumerate(self.bytes_a) if b})

    @cached_property
    def encoder_b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model_b)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        """What each id stands for; nothing for special tokens."""
        known, special = ByteBpe(self.definition_a).bytes_of, {t["id"] for t in json.loads(self.definition_a)["added_tokens"]}
        return [b"" if i in special else known.get(i, b"") for i in range(max(known) + 1)]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        b = self.encoder_b
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(list(map(len, side)), np.int64) for side in (self.bytes_a, self.bytes_b))

    @cached_property
    def written(self) -> list[bytes]:
        """Each id of a, then of b, in decimals and with what follows it: inside its side of a group, and at the end of it."""
        return [str(i).encode() + end for side, close in ((self.bytes_a, SIDE_BREAK), (self.bytes_b, GROUP_BREAK))
                for i in range(len(side)) for end in (NEXT, close)]

    def encode(self, text: str) -> tuple[Sequence[int], Sequence[int]]:
        """Ids by a and by b; none if the text is empty or doesn't come back."""
        if text:
            whole, a, b = b" " + text.encode(), self.encoding_a.encode_ordinary(" " + text), self.encoder_b.encode(text)
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return (), ()

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """Align some texts at once: laid end to end, no group reaches from one into the next."""
        ids, sizes = [[], []], np.zeros((2, len(texts)), np.int64)
        for i, text in enumerate(texts):
            for side, own in enumerate(self.encode(text)):
                ids[side] += own
                sizes[side, i] = len(own)
        (a, b), of_text = (np.array(x, np.int64) for x in ids), [np.repeat(np.arange(len(texts)), n) for n in sizes]
        (ends_a, ends_b) = (np.cumsum(length[x]) for length, x in zip(self.lengths, (a, b)))
        starts_a, starts_b = ends_a - self.lengths[0][a], ends_b - self.lengths[1][b]

        groups = coalesce(np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b]))
        sides = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((sides, groups))  # stable: tokens stay in order
        group, side = groups[order], sides[order]
        closes = np.ones(len(order), np.int64)
        closes[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        written = self.written
        parts = [written[i] for i in (2 * np.concatenate([a, b + len(self.bytes_a)])[order] + closes).tolist()]
        cuts = np.concatenate([[0], np.cumsum(sizes.sum(0))]).tolist()

        at_a, at_b = overlaps(starts_a, ends_a, starts_b, ends_b)
        linked = ends_a[at_a] == ends_b[at_b]
        links, pairs = (np.bincount(of_text[0][at], minlength=len(texts)) for at in (at_a[linked], at_a))
        return pa.RecordBatch.from_pydict({
            "n_a": pa.array(sizes[0]), "n_b": pa.array(sizes[1]),
            "n_groups": pa.array(links),  # a group closes where two tokens end together
            "n_overlaps": pa.array(pairs),
            "groups": pa.array([b"".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string()),
            "linked_a": list_array(a[at_a[linked]], links, pa.int32()), "linked_b": list_array(b[at_b[linked]], links, pa.int32())})


def align(docs: DataFrame, byte_bpe_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers' tokens over each whole text.

    Returns doc_id, n_a, n_b, n_groups, n_overlaps (pairs of tokens that share a
    byte), groups (as text: ids of a, ``|``, ids of b, groups divided by ``;``) and
    the links' ids as two lists, linked_a and linked_b.

    The files are read here and sent to the workers once.
    """
    with open(byte_bpe_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        shared = share(docs.sparkSession, Tokenizers(definition.read(), model.read()))

    def to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = shared()
        for batch in batches:
            start, texts, chars = 0, [], 0
            for i, text in enumerate(as_texts(batch.column(1)), 1):
                texts.append(text)
                chars += len(text)
                if chars >= CHARS_AT_A_TIME or i == len(batch):
                    aligned = both.align(texts)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *aligned.columns],
                                                     ["doc_id", *aligned.schema.names])
                    start, texts, chars = i, [], 0

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(to_groups, "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups string, linked_a array<int>, linked_b array<int>")


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common each row's links are in all of ``aligned``, a written table with linked_a and linked_b.

    n_links; n_best: links whose id pair is linked as often as any pair with the
    same id of b; count_sum: the sum of how often each link's id pair is linked.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("l")).groupBy("l.linked_a", "l.linked_b").count()
    # One row for each linked id pair: bounded by the vocabularies, not by the corpus.
    table = pairs.toArrow()
    a, b, count = (table.column(i).to_numpy().astype(np.int64) for i in range(3))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, count)
    order = np.argsort(a << 32 | b)
    shared = share(aligned.sparkSession, ((a << 32 | b)[order], count[order], (count == most[b])[order]))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def sums(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for linked_a, linked_b in batches:
            starts = range(0, max(1, len(linked_a)), ROWS_AT_A_TIME)
            yield pa.concat_arrays([sums_of(*(x.slice(at, ROWS_AT_A_TIME) for x in (linked_a, linked_b))) for at in starts])

    def sums_of(linked_a: pa.Array, linked_b: pa.Array) -> pa.Array:
        known, count, best = shared()
        ids_a, ids_b = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (linked_a, linked_b))
        at = np.searchsorted(known, ids_a << 32 | ids_b)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(linked_a).to_numpy(zero_copy_only=False))])
        totals = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends]) for x in (best, count)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in totals], ["n_best", "count_sum"])

    return (aligned.withColumn("_sums", sums("linked_a", "linked_b"))
            .select(*aligned.columns, F.size("linked_a").cast("long").alias("n_links"), "_sums.n_best", "_sums.count_sum"))
