"""Score texts for toxicity by a learned lexicon, misspellings and context.

The lexicon starts with common insults. From labelled documents, ``fit`` adds the
terms (words and beginnings of words) that toxic texts use far more often than
clean ones. They form a trie. A
Levenshtein automaton for one edit walks the trie alongside each word, which finds
misspelled terms without comparing the word with the whole lexicon. A window of
words around each hit tells quotation from abuse: a term in quotation marks or
beside a reporting word counts apart. A small logistic model weighs these sums.

Null and empty texts have no hits and get the score of a text without any.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_texts, fresh_name, share
from pitchside.session import handle_long_texts, materialize

#: Most labelled documents that ``fit`` learns from: those with the smallest hash of their id.
MAX_LABELLED = 10_000
#: Shortest term, and how surely it must go with toxic texts (log-likelihood ratio of its counts).
MIN_TERM, MIN_EVIDENCE, MAX_TERMS = 4, 24.0, 5_000
#: Smallest word hashes that near copies have in common.
KIN_HASHES = 4
#: Insults known before anything is learned, and their weight until labels say otherwise.
INSULTS = ("bastard", "bitch", "clown", "cretin", "degenerate", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "useless", "vermin", "worthless")
KNOWN_WEIGHT = 3.0
#: Shortest term of which misspellings count.
MIN_MISSPELLED = 5
#: Words before and after a hit that are its context, and the words there that announce a quotation.
WINDOW = 4
REPORTING = {"said", "says", "wrote", "word", "words", "term", "called", "quote", "quoted", "slur", "insult", "means"}
QUOTES = "\"'`“”„«»‘’"
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
MAX_REMEMBERED = 100_000


class Trie:
    """Terms by letter; each term has a weight."""

    def __init__(self, weights: dict[str, float]):
        self.root: dict = {}
        for term, weight in weights.items():
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = weight

    def beginning(self, word: str) -> float:
        """Weight of the longest term that the word begins with; 0 if there is none."""
        node, weight = self.root, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            weight = node.get("", weight)
        return weight

    def misspelled(self, word: str) -> float:
        """The largest weight of a term one edit away from the whole word; 0 if there is none.

        The automaton's states are (letters of the word read, edits made); it runs
        over the trie's branches only as long as one edit can still explain them.
        """
        best, size, states = 0.0, len(word), [(self.root, 0, 0)]
        while states:
            node, at, edits = states.pop()
            if "" in node and at + (1 - edits) >= size and (edits or at < size):
                best = max(best, node[""])
            if at < size and word[at] in node:
                states.append((node[word[at]], at + 1, edits))
            if not edits:
                if at < size:
                    states.append((node, at + 1, 1))  # a letter too many
                for letter, below in node.items():
                    if letter:
                        states.append((below, at, 1))  # a letter missing
                        if at < size and letter != word[at]:
                            states.append((below, at + 1, 1))  # another letter
        return best


@dataclass
class Model:
    """A learned lexicon with its weights, and the logistic model over a text's sums."""

    terms: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0] * 6)

    def __post_init__(self):
        self.trie = Trie(self.terms)
        self.long_terms = Trie({t: w for t, w in self.terms.items() if len(t) >= MIN_MISSPELLED})
        self.remembered: dict[str, tuple[float, float]] = {}

    def weigh(self, token: str) -> tuple[float, float]:
        """Weights of a token as a term, and as a misspelled one."""
        if (known := self.remembered.get(token)) is None:
            word = EDGES.sub("", token)
            exact = self.trie.beginning(word)
            known = exact, 0.0 if exact or len(word) < MIN_MISSPELLED - 1 else self.long_terms.misspelled(word)
            if len(self.remembered) >= MAX_REMEMBERED:
                self.remembered.clear()
            self.remembered[token] = known
        return known

    def sums(self, text: str) -> list[float]:
        """What the logistic model sees: 1, abuse, quotation, misspellings, densest window, length."""
        tokens = text.lower().split()
        hits = {t: w for t in set(tokens) if any(w := self.weigh(t))}
        abuse = quoted = misspelled = densest = 0.0
        if hits:
            best: dict[str, float] = {}
            places = [i for i, t in enumerate(tokens) if t in hits]
            for i in places:
                token = tokens[i]
                near = {EDGES.sub("", t) for t in tokens[max(0, i - WINDOW):i + WINDOW + 1]}
                is_quoted = token[0] in QUOTES or token.rstrip(".,;:!?")[-1:] in QUOTES or not REPORTING.isdisjoint(near)
                best[token] = max(best.get(token, 0.0), 0.0 if is_quoted else 1.0)
            for token, free in best.items():
                exact, close = hits[token]
                abuse, misspelled = abuse + exact * free, misspelled + close * free
                quoted += (exact + close) * (1 - free)
            reach, first = 100, 0
            for last, i in enumerate(places):
                while i - places[first] > reach:
                    first += 1
                densest = max(densest, last - first + 1.0)
        return [1.0, min(abuse, 40.0), min(quoted, 40.0), min(misspelled, 40.0), min(densest, 10.0), math.log1p(len(tokens))]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.weights, self.sums(text)))))))


def _logistic(rows: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method; the first column is constant."""
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (rows.shape[1] - 1))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - penalty @ weights
        weights += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
    return weights


def _learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms that go with toxic texts, and the logarithm of how much more often toxic texts have them."""
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"^[\W_]+|[\W_]+$", "")))
    beginnings = lambda w: F.transform(F.sequence(F.lit(MIN_TERM), F.least(F.length(w), F.lit(12))), lambda n: F.substring(w, F.lit(1), n))
    terms = F.array_distinct(F.flatten(F.transform(F.filter(words, lambda w: F.length(w) >= MIN_TERM), beginnings)))
    # Near copies of one text mostly share their smallest word hashes, and count once. One alone could be that of a common word.
    copies = F.xxhash64(F.slice(F.array_sort(F.transform(words, lambda w: F.xxhash64(w))), 1, KIN_HASHES))
    texts = materialize(labelled.select("toxic", terms.alias("terms"), copies.alias("kin")), "terms")
    totals = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count_distinct("kin").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return {}
    counts = (texts.select("toxic", "kin", F.explode("terms").alias("term")).distinct().groupBy("term")
              .agg(F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b")))
    share = n_toxic / (n_toxic + n_clean)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    both = F.col("a") + F.col("b")
    evidence = 2 * (part(F.col("a"), both * share) + part(F.col("b"), both * (1 - share)))
    ratio = F.log((F.col("a") + 0.5) / (n_toxic + 1)) - F.log((F.col("b") + 0.5) / (n_clean + 1))
    best = (counts.select("term", evidence.alias("evidence"), ratio.alias("ratio"))
            .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("ratio") >= math.log(6)))
            .orderBy(F.desc("evidence"), "term").limit(MAX_TERMS))
    return {r.term: r.ratio for r in best.collect()}


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
        insults: Iterable[str] = INSULTS) -> Model:
    """Learn from documents with a label: ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).

    At most ``max_labelled`` labels are used, those with the smallest hash of
    their id. Labels that are null or have no document don't count.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                           .join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled")
    model = Model(dict.fromkeys(insults, KNOWN_WEIGHT) | _learn_terms(labelled))

    @F.arrow_udf("array<double>")
    def to_sums(texts: pa.Array) -> pa.Array:
        return pa.array([model.sums(t) for t in as_texts(texts)], pa.list_(pa.float64()))

    rows = labelled.select(to_sums("text").alias("sums"), "toxic").collect()
    toxic = np.array([r.toxic for r in rows], float)
    if 0 < toxic.sum() < len(toxic):
        model.weights = _logistic(np.array([r.sums for r in rows]), toxic).tolist()
    else:  # nothing to tell apart
        model.weights = [30.0 if len(toxic) and toxic[0] else -30.0] + [0.0] * 5
    model.remembered.clear()
    return model


def add_score(docs: DataFrame, model: Model, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1; a column named ``score`` is replaced."""
    handle_long_texts(docs.sparkSession)
    shared = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def to_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared().score(t) for t in as_texts(texts)], pa.float64())

    return docs.withColumn(score, to_score(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Keep documents whose toxicity is below ``threshold``, with all their columns."""
    score = fresh_name("toxicity")
    return add_score(docs, fit(docs, labels), score=score).where(F.col(score) < threshold).drop(score)
