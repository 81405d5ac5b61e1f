"""Language of texts, and of each stretch of mixed-language texts.

Learning counts letters and short letter sequences (grams) in each language, on
Spark. Only the most frequent are kept, so the model's size doesn't depend on the corpus.

Labelling goes through a text word by word. The script of a word's first letter
narrows its candidates to the languages that use this script. The grams of the
word score each of them, and the Viterbi algorithm finds the best sequence of
languages, where every switch costs a fixed penalty. The text's language is the
one with the longest spans.

Texts that are null or hold no letter are ``und`` (undetermined), with score 0.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import as_texts, share

UNDETERMINED = "und"
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
GRAM = 3
#: Documents to learn from at most (chosen by a hash of their id), and grams kept.
MAX_DOCUMENTS = 10_000
MAX_GRAMS = 60_000
#: Logarithms of chances: what a switch of language costs, and a word in a script that the language doesn't use.
SWITCH_PENALTY = 10.0
OTHER_SCRIPT = -20.0
#: A language uses a script that holds at least this share of its letters.
MIN_SCRIPT_SHARE = 0.02
MAX_REMEMBERED = 200_000
MAX_REMEMBERED_CHARS = 40

#: First code point of each range of letters, and its script. A range ends where the next one starts.
SCRIPT_RANGES = [
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Odia"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x13A0, "other"), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x31F0, "Kana"), (0x3200, "other"),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB10, "other"),
    (0xFB50, "Arabic"), (0xFE00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"), (0x323B0, "other"),
]
STARTS = [start for start, _ in SCRIPT_RANGES]


def script_of(letter: str) -> str:
    return SCRIPT_RANGES[max(0, bisect_right(STARTS, ord(letter)) - 1)][1]


def grams_of(word: str) -> list[str]:
    """All sequences of GRAM characters of a word between two marks of its borders."""
    marked = f"<{word.lower()}>"
    return [marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1)]


class Model:
    """Scores of grams by language, and the languages that use each script."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """``counts``: for each gram, how often each language has it."""
        totals: Counter[str] = Counter()
        scripts: dict[str, Counter[str]] = defaultdict(Counter)
        for gram, by_language in counts.items():
            totals.update(by_language)
            if len(gram) == 1:
                scripts[script_of(gram)].update(by_language)
        self.languages = sorted(totals)
        letters = sum(scripts.values(), Counter())
        self.any_language = [True] * len(self.languages)
        uses = {script: [found[x] > MIN_SCRIPT_SHARE * letters[x] for x in self.languages] for script, found in scripts.items()}
        self.uses = {script: used for script, used in uses.items() if any(used)}  # another script tells nothing
        rest = [math.log(totals[x] + 0.5 * len(counts)) for x in self.languages]
        # Each letter lies in GRAM sequences, which are far from independent.
        self.gram_scores = {gram: tuple((math.log(found.get(x, 0) + 0.5) - r) / GRAM for x, r in zip(self.languages, rest))
                            for gram, found in counts.items()}
        self.remembered: dict[str, list[float]] = {}

    def word_scores(self, word: str) -> list[float]:
        """Logarithm of each language's chance against the likeliest one's."""
        known = list(filter(None, map(self.gram_scores.get, grams_of(word)))) or list(filter(None, map(self.gram_scores.get, word.lower())))
        scores = list(map(sum, zip(*known))) or [0.0] * len(self.languages)
        uses = self.uses.get(script_of(word[0]), self.any_language)
        best = max(s for s, used in zip(scores, uses) if used)
        return [s - best if used else OTHER_SCRIPT for s, used in zip(scores, uses)]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The likeliest languages of a text's stretches: (language, start, end), without gaps from the first word to the end."""
        remembered, every = self.remembered, range(len(self.languages))
        # For each language: the best sequence that ends in it, as its score and a chain of (earlier chain, start, language).
        values: list[float] = []
        chains: list[tuple] = []
        ahead = None  # the language that leads all others by the cost of a switch: it stays so while words favour it
        for found in WORDS.finditer(text) if self.languages else ():
            word = found.group()
            if (scores := remembered.get(word)) is None:
                scores = self.word_scores(word)
                if len(word) <= MAX_REMEMBERED_CHARS:
                    if len(remembered) >= MAX_REMEMBERED:
                        remembered.clear()
                    remembered[word] = scores
            if ahead is not None and scores[ahead] == 0:
                continue
            if not values:
                values, chains = scores, [(None, found.start(), x) for x in every]
            else:
                best = max(values)
                least, start, before = best - SWITCH_PENALTY, found.start(), chains[values.index(best)]
                for x in every:
                    if values[x] <= least:
                        values[x], chains[x] = least, (before, start, x)
                values = [a + b for a, b in zip(values, scores)]
            least = max(values) - SWITCH_PENALTY
            leading = [x for x in every if values[x] > least]
            ahead = leading[0] if len(leading) == 1 else None
        chain, end, out = chains[values.index(max(values))] if values else None, len(text), []
        while chain:
            chain, start, x = chain
            out.append((self.languages[x], start, end))
            end = start
        return out[::-1]

    def label(self, text: str) -> tuple[str, float, list[tuple[str, int, int]]]:
        """The language with the longest spans, its share of all spans, and the spans."""
        spans, lengths = self.spans(text), Counter()
        for language, start, end in spans:
            lengths[language] += end - start
        if not lengths:
            return UNDETERMINED, 0.0, []
        language = max(lengths, key=lengths.get)
        return language, lengths[language] / lengths.total(), spans


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        max_documents: int = MAX_DOCUMENTS, max_grams: int = MAX_GRAMS) -> Model:
    """Learn from documents whose language is known; others don't count.

    Of more than ``max_documents``, about that many are used.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                                                       F.pmod(F.xxhash64(doc_id), F.lit(1 << 32)).alias("draw"))
    chosen = known.where(F.col("draw") < int((1 << 32) * min(1.0, max_documents / max(1, known.count()))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter[str]] = defaultdict(Counter)
            for language, text in zip(batch.column(0).to_pylist(), as_texts(batch.column(1))):
                words[language].update(WORDS.findall(text))
            for language, found in words.items():
                grams: Counter[str] = Counter()
                for word, n in found.items():
                    for gram in (*word.lower(), *grams_of(word)):
                        grams[gram] += n
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()),
                                                  "gram": pa.array(grams.keys(), pa.string()), "n": pa.array(grams.values(), pa.int64())})

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    frequent = (counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_language"), F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "gram").limit(max_grams))
    return Model({row.gram: row.by_language for row in frequent.collect()})


def add_language(docs: DataFrame, model: Model, text: str = "text", language: str = "language") -> DataFrame:
    """Add a struct of each whole text's language: lang, score (0 to 1) and spans (lang, start, end) in code points.

    A column named ``language`` is replaced.
    """
    shared = share(docs.sparkSession, model)
    spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>")
    def to_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lang, score, found = zip(*map(shared().label, as_texts(texts))) if len(texts) else ((), (), ())
            found = [[dict(zip(("lang", "start", "end"), s)) for s in own] for own in found]
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(found, spans)],
                                             ["lang", "score", "spans"])

    return docs.withColumn(language, to_language(text))
