"""Score texts with a hidden Markov language model that is trained on the corpus.

Hidden states follow one another along a text and say how likely each kind of word
is. The most frequent words are kinds of their own; all others share a kind by
their last two bytes, and their own counts divide the kind's probability. So the
model has a fixed size while every word of the corpus keeps its count.

Baum-Welch training runs over all documents: each task sums what it expects of
states, moves and words for its documents, the sums are added by kind across the
cluster, and a new model follows. The first guess comes from a bounded sample. The
scaled forward recursion gives the exact likelihood of each whole text.

Tokens are words with A-Z lower-cased, then one end. Null texts have the end only.
Words that training never saw share the probability that its single words leave.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_bytes, list_array, share
from pitchside.session import materialize

STATES, ROUNDS = 8, 3
#: Words with a kind of their own, and kinds for all others.
FREQUENT, ENDINGS = 50_000, 1_021
#: Documents and rounds behind the first guess.
SAMPLE, SAMPLE_ROUNDS = 2_000, 12
#: Tokens that are worked on at a time, and the longest stretch that training looks at as one sequence.
BLOCK, STRETCH = 1 << 19, 1 << 17
#: Tokens whose kinds are found before they are handed on.
TOKENS_AT_A_TIME = 200_000
#: Different words that a task counts before it hands them on.
MAX_COUNTED = 500_000
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words, then the end; on bytes, ``lower`` and ``split`` concern ASCII only."""
    return [*text.lower().split(), END]


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all rows; the end is the empty word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        hand_on = lambda: pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for one in as_bytes(batch.column(0)):
                counts.update(tokens(one))
                if len(counts) >= MAX_COUNTED:
                    yield hand_on()
                    counts.clear()
        yield hand_on()

    return docs.select(text).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: Column) -> Column:
    """The kind of a rare word, as workers number it."""
    return F.coalesce(F.conv(F.hex(F.substring(word, -2, 2)), 16, 10).cast("int") % ENDINGS, F.lit(0))  # the end has no bytes


class Hmm:
    """Chances of the first state (K), of moves (K x K), and of kinds of words in each state (kinds x K)."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def guess(cls, kind_counts: np.ndarray, states: int, seed: int = 7) -> Hmm:
        random = np.random.default_rng(seed)
        emit = (kind_counts[:, None] + 0.01) * np.exp(random.normal(0, 0.7, (len(kind_counts), states)))
        move = np.full((states, states), 0.02 / max(1, states - 1))
        np.fill_diagonal(move, 0.98)
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def run(self, kinds: np.ndarray, lengths: np.ndarray, expected: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log-likelihood of each sequence of kinds, given end to end in one array.

        All sequences advance together, longest first. With ``expected``, also adds
        the expected numbers of starts, moves and emissions to its arrays.
        """
        order = np.argsort(-lengths, kind="stable")
        steps = int(lengths[order[0]])
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), side="right")
        first = np.concatenate(([0], np.cumsum(active)))
        at = np.repeat(np.arange(steps), active)
        rank = np.arange(first[-1]) - first[at]
        seen = kinds[(np.cumsum(lengths) - lengths)[order][rank] + at]
        scale = np.empty(len(seen))
        if expected is not None:  # scoring alone needs no more than one step's chances at a time
            emitted = self.emit[seen]
            states = np.empty_like(emitted)
        for t in range(steps):
            here = slice(first[t], first[t + 1])
            now = self.emit[seen[here]] * (now[:active[t]] @ self.move if t else self.start)
            scale[here] = total = now.sum(1)
            now /= total[:, None]
            if expected is not None:
                states[here] = now
        likelihood = np.empty(len(lengths))
        likelihood[order] = np.bincount(rank, np.log(scale), len(lengths))
        if expected is not None:
            emitted /= scale[:, None]
            later = np.ones((active[-1], len(self.start)))
            for t in range(steps - 1, -1, -1):
                here = slice(first[t], first[t + 1])
                if t:
                    ahead = emitted[here] * later
                    before = np.ones((active[t - 1], len(self.start)))
                    before[:active[t]] = ahead @ self.move.T
                    expected["move"] += self.move * (states[first[t - 1]:first[t - 1] + active[t]].T @ ahead)
                states[here] *= later
                later = before if t else later
            expected["start"] += states[:active[0]].sum(0)
            for k in range(len(self.start)):
                expected["emit"][:, k] += np.bincount(seen, states[:, k], len(self.emit))
        return likelihood

    def run_all(self, kinds: np.ndarray, lengths: np.ndarray, expected: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """``run`` for any number of sequences, some at a time, like lengths together."""
        out, starts = np.empty(len(lengths)), np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        block = np.cumsum(lengths[order]) // BLOCK
        for part in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []:
            out[part] = self.run(np.concatenate([kinds[a:a + n] for a, n in zip(starts[part], lengths[part])]), lengths[part], expected)
        return out

    def nothing(self) -> dict[str, np.ndarray]:
        return {name: np.zeros_like(getattr(self, name)) for name in ("start", "move", "emit")}

    def improved(self, expected: dict[str, np.ndarray]) -> Hmm:
        """The model that explains the expected numbers best, smoothed by the corpus's shares of kinds."""
        overall = expected["emit"].sum(1) + 0.5
        emit = expected["emit"] + 20 * (overall / overall.sum())[:, None]
        move, start = expected["move"] + 0.1, expected["start"] + 0.1
        return Hmm(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _in_stretches(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All kinds end to end, and lengths of at most STRETCH."""
    kinds = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = np.asarray(lists.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    pieces = -(-lengths // STRETCH)
    if (pieces > 1).any():
        lengths = np.concatenate([[STRETCH] * (p - 1) + [n - STRETCH * (p - 1)] for n, p in zip(lengths, pieces)]).astype(np.int64)
    return kinds, lengths


def _expect(sequences: DataFrame, model: Hmm) -> dict[str, np.ndarray]:
    """Expected numbers over all rows: summed in each task, then by kind across tasks."""
    shared, states = share(sequences.sparkSession, model), len(model.start)
    names = [f"s{k}" for k in range(states)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = shared().nothing()
        for batch in batches:
            shared().run_all(*_in_stretches(batch.column(0)), expected)
        used = np.flatnonzero(expected["emit"].any(1))
        rows = np.vstack([expected["emit"][used], expected["move"], expected["start"]])
        keys = np.concatenate([used, np.arange(-states - 1, 0)])  # moves by state they leave, then starts
        yield pa.record_batch([pa.array(keys, pa.int32()), *(pa.array(rows[:, k]) for k in range(states))], ["kind", *names])

    added = (sequences.select("kinds").mapInArrow(sums, "kind int, " + ", ".join(f"{n} double" for n in names))
             .groupBy("kind").agg(*(F.sum(n).alias(n) for n in names))).toPandas()
    expected, kind, values = model.nothing(), added["kind"].to_numpy(), added[names].to_numpy()
    expected["emit"][kind[kind >= 0]] = values[kind >= 0]
    for k, row in zip(kind[kind < 0], values[kind < 0]):
        expected["start" if k == -1 else "move"][... if k == -1 else k + states + 1] = row
    return expected


def train(sequences: DataFrame, n_kinds: int, states: int = STATES, rounds: int = ROUNDS) -> Hmm:
    """Baum-Welch over rows of ``kinds`` (array of int). The hash of ``doc_id`` chooses the sample that starts it."""
    first = sequences.orderBy(F.xxhash64("doc_id"), F.xxhash64("kinds")).limit(SAMPLE).select("kinds").toArrow()["kinds"].combine_chunks()
    kinds, lengths = _in_stretches(first if isinstance(first, pa.Array) else pa.array([], pa.list_(pa.int32())))
    model = Hmm.guess(np.bincount(kinds, minlength=n_kinds).astype(float), states)
    if not len(lengths):
        return model
    for _ in range(SAMPLE_ROUNDS):
        expected = model.nothing()
        model.run_all(kinds, lengths, expected)
        model = model.improved(expected)
    for _ in range(rounds):
        model = model.improved(_expect(sequences, model))
    return model


def score(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id",
          states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows for which ``held_out`` is false, and score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (log10 probability by smoothed counts alone) and
    score (log10 probability by the model).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    counts = materialize(count_tokens(rows.where("not held_out")), "counts")
    total, distinct, single = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    # Words are taken by size class, largest first, so that only counts by class are gathered to decide.
    size = F.floor(F.log2("n") * 32)
    classes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    sizes = [c.size for c, words in zip(classes, accumulate(c["count"] for c in classes)) if words <= FREQUENT]
    is_rare = size < (sizes[-1] if sizes else float("inf"))
    top = sorted(counts.where(~is_rare).collect(), key=lambda r: r.word)  # in one order, however the rows are spread
    frequent = {bytes(r.word): i for i, r in enumerate(top)}
    top_logs = np.log10([r.n + 0.5 for r in top] or [0.5])
    shared = spark.sparkContext.broadcast((frequent, top_logs))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            start, kinds, lengths, sums, rare = 0, [], [], [], []
            for at, one in enumerate(as_bytes(batch.column("text")), 1):
                words = tokens(one)
                own = np.fromiter((known.get(w, -1) for w in words), np.int32, len(words))
                others = Counter(words[i] for i in np.flatnonzero(own < 0))
                sums.append(float(logs[own[own >= 0]].sum()))
                for i in np.flatnonzero(own < 0):
                    own[i] = FREQUENT + int.from_bytes(words[i][-2:]) % ENDINGS
                kinds.append(own)
                lengths.append(len(own))
                rare.append([{"word": w, "n": n} for w, n in others.items()])
                if sum(lengths) >= TOKENS_AT_A_TIME or at == len(batch):
                    done = batch.slice(start, len(lengths))
                    yield pa.record_batch(
                        [done.column("doc_id"), done.column("held_out"), list_array(np.concatenate(kinds), lengths, pa.int32()),
                         pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())])))],
                        ["doc_id", "held_out", "kinds", "frequent_sum", "rare"])
                    start, kinds, lengths, sums, rare = at, [], [], [], []

    id_type = rows.schema["doc_id"].dataType.simpleString()
    sequences = materialize(rows.mapInArrow(
        encoded, f"doc_id {id_type}, held_out boolean, kinds array<int>, frequent_sum double, rare array<struct<word binary, n int>>")
        .withColumn("row", F.monotonically_increasing_id()), "sequences")
    model = train(sequences.where("not held_out").select("doc_id", "kinds"), FREQUENT + ENDINGS, states, rounds)

    # A rare word's share of its kind; what single words leave goes to words never seen.
    others = counts.where(is_rare).withColumn("ending", _ending(F.col("word")))
    by_ending = materialize(others.groupBy("ending").agg(F.sum("n").alias("ending_n")), "endings")
    rare_total = by_ending.agg(F.sum("ending_n")).first()[0] or 0
    unseen = min(0.5, max(single, 0.5) / max(rare_total, 1.0))
    shares = others.join(F.broadcast(by_ending), "ending").select(  # at most ENDINGS rows
        "word", F.log10(F.col("n") + 0.5).alias("base"), F.log10(F.col("n") / F.col("ending_n") * (1 - unseen)).alias("share"))
    asked = sequences.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    looked_up = asked.join(shares, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("base").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum("times").alias("rare_all"),
        F.sum(F.col("times") * F.coalesce("base", F.lit(float(np.log10(0.5))))).alias("rare_base"),
        F.sum(F.col("times") * F.coalesce("share", F.lit(float(np.log10(unseen))))).alias("rare_share"))

    fitted = share(spark, model)

    @F.arrow_udf("double")
    def likelihood(lists: pa.Array) -> pa.Array:
        lengths = np.asarray(lists.value_lengths().to_numpy(zero_copy_only=False), np.int64)
        return pa.array(fitted().run_all(lists.flatten().to_numpy(zero_copy_only=False), lengths) / np.log(10))

    scored = sequences.select("row", "doc_id", "held_out", F.size("kinds").cast("long").alias("n_tokens"), "frequent_sum",
                              likelihood("kinds").alias("likelihood"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    per_token = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - zero("rare_all") + zero("rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + zero("rare_base") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("likelihood") + zero("rare_share")).alias("score"))
