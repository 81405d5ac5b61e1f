"""Byte-level BPE encoding and decoding, exact to the merge rules.

A BPE encoding has a useful property: every prefix of a text has exactly one
possible last token, given that the tokens before it encode the rest of that
prefix. So a piece of text is encoded in one pass from left to right. An
automaton over the vocabulary lists the tokens that end at each position, the
first one that can stand beside the last token of the prefix before it is
stored, and following the stored tokens back from the end gives the ids.
No merge loop runs, and very long pieces cost time in proportion to length.

Null texts encode to an empty list; null id lists decode to an empty text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_texts, list_array, share
from pitchside.session import handle_long_texts

#: How byte-level vocabularies split text before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces never reach from a word into the white space after it, so text may be cut there.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Encoded chunks that a worker remembers, and the longest chunk worth remembering.
MAX_REMEMBERED = 150_000
MAX_REMEMBERED_CHARS = 60


def _byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabulary files write each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """The tables that encoding needs: merges, the vocabulary's automaton, and remembered results."""

    def __init__(self, spec: dict, bytes_of: dict[int, bytes]):
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
                or spec.get("normalizer") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.made_at = dict.fromkeys(model["vocab"].values(), -1)  # the merge that makes a token; -1 for single bytes
        self.halves, self.merge_at = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (model["vocab"][left], model["vocab"][right]), model["vocab"][left + right]
            self.merge_at[pair] = rank
            if self.made_at[whole] < 0:
                self.made_at[whole], self.halves[whole] = rank, pair
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.length_of = {i: len(b) for i, b in bytes_of.items()}
        self.automaton = ahocorasick.Automaton()
        for i in model["vocab"].values():
            if self._whole(i):
                self.automaton.add_word(bytes_of[i].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.remembered: dict[str, bytes] = {}

    def _whole(self, token: int) -> bool:
        """Whether the merges turn a token's own bytes into that token."""
        return self.made_at[token] < 0 or self._stays_apart(*self.halves[token], self.made_at[token])

    def _stays_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge earlier than ``before`` joins two neighbours across their border.

        Undoes the merges inside both tokens, latest first. At each moment the two
        parts that touch the border must not have an earlier merge of their own.
        Equal merges run from left to right, which decides ties.
        """
        while True:
            if self.merge_at.get((left, right), before) < before:
                return False
            made_left, made_right = self.made_at[left], self.made_at[right]
            if made_left > made_right:
                before, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                before, right = made_right + 1, self.halves[right][0]
            else:
                return True

    def _encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        last = [-1] * (len(text) + 1)  # the last token of each prefix
        length_of, compatible = self.length_of, self.compatible
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - length_of[token]
                if start:
                    if (before := last[start]) < 0:
                        continue
                    pair = before << 32 | token
                    if (fits := compatible.get(pair)) is None:
                        if len(compatible) > MAX_REMEMBERED:
                            compatible.clear()
                        fits = compatible[pair] = self._stays_apart(before, token)
                    if not fits:
                        continue
                last[end] = token
        ids, end = [], len(text)
        while end:
            ids.append(token := last[end])
            end -= length_of[token]
        ids.reverse()
        return ids

    def _encode_plain(self, text: str) -> list[bytes]:
        remembered, out = self.remembered, []
        for chunk in CHUNKS.findall(text):
            ids = remembered.get(chunk)
            if ids is None:
                ids = array("i", [i for piece in self.pieces.findall(chunk) for i in self._encode_piece(piece)]).tobytes()
                if len(chunk) <= MAX_REMEMBERED_CHARS:
                    if len(remembered) >= MAX_REMEMBERED:
                        remembered.clear()
                    remembered[chunk] = ids
            out.append(ids)
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if self.special_split is None or not any(s in text for s in self.special):
            return b"".join(self._encode_plain(text))
        out = []
        for i, part in enumerate(self.special_split.split(text)):
            out += [np.int32(self.special[part]).tobytes()] if i % 2 else self._encode_plain(part)
        return b"".join(out)


class ByteBpe:
    """A byte-level BPE vocabulary, given as the JSON text of a ``tokenizers`` file.

    Its tables are built on first use: once in each worker, and only those that it needs.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __getstate__(self):
        return {"definition": self.definition}

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        """What each token stands for, special tokens included."""
        spec, letters = json.loads(self.definition), _byte_letters()
        return ({i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
                | {t["id"]: t["content"].encode() for t in spec["added_tokens"]})

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(json.loads(self.definition), self.bytes_of)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encoder.encode(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array; a column named ``ids`` is replaced.

    The file is read here and sent to the workers once; its size doesn't depend on the data.
    """
    handle_long_texts(docs.sparkSession)
    shared = share(docs.sparkSession, ByteBpe.from_file(tokenizer_file))

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared().encoder
        for texts in batches:
            packed = [encoder.encode(x) for x in as_texts(texts)]
            yield list_array(np.frombuffer(b"".join(packed), np.int32), [len(p) // 4 for p in packed], pa.int32())

    return docs.withColumn(ids, to_ids(text))


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; a column named ``text`` is replaced."""
    handle_long_texts(docs.sparkSession)
    shared = share(docs.sparkSession, ByteBpe.from_file(tokenizer_file))

    @F.arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared()
        for lists in batches:
            yield pa.array([bpe.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [])
                            for x in lists], pa.string())

    return docs.withColumn(text, to_text(ids))
