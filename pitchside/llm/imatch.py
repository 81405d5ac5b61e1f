"""Document fingerprints by I-Match: hashes of a document's telling terms.

Terms that very many documents have say little, and terms that hardly any has
are often misspellings. The lexicon keeps the band in between, by inverse
document frequency over all different texts of the corpus. Copies of a text count
once, or the terms of a very common text would all seem to say little. The lexicon
is split at random into subsets, and
a document's sorted, distinct terms in each subset are hashed. A small edit
changes the hashes of a few subsets only, so the share of equal hashes tells how
alike two documents are.

The lexicon has a size bound that doesn't depend on the corpus: if documents have
m distinct terms on average, at most m / ``min_share`` terms can each be in a
share of ``min_share`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import fresh_name
from pitchside.session import materialize

#: Shares of documents that terms of the lexicon are in, and the number of random subsets.
MIN_SHARE, MAX_SHARE = 0.01, 0.3
SUBSETS = 128


def terms(text: Column) -> Column:
    """Hashes of a text's distinct words in lower case, sorted; null has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def build_lexicon(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> list[int]:
    """Hashes of the terms in the chosen band of document frequency, counted over all different texts."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    # Only digests of repeated texts are joined, so that texts mostly needn't be shuffled.
    repeated = materialize(texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated")
    total = docs.count() - (repeated.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    weighed = texts.join(repeated, "digest", "left").select(F.explode(terms(F.col("text"))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    counts = weighed.groupBy("term").agg(F.round(F.sum("part")).alias("count"))
    band = counts.where(F.col("count").between(max(2, min_share * total), max(2, max_share * total)))
    return sorted(row.term for row in band.select("term").collect())


def add_fingerprint(docs: DataFrame, lexicon: list[int], text: str = "text", name: str = "fingerprint",
                    subsets: int = SUBSETS) -> DataFrame:
    """Add one number for each subset of the lexicon: a hash from 1 to 65535, or 0 without any of its terms.

    A text that has no term of the lexicon is described by all its terms; null
    counts as empty and has zeros only. A column called ``name`` is replaced.
    """
    every, known = fresh_name("terms"), fresh_name("known")
    in_lexicon = F.expr(f"filter({every}, t -> t in ({', '.join(f'{t}L' for t in lexicon)}))") if lexicon else F.col(every)
    hashes = F.transform(F.sequence(F.lit(0), F.lit(subsets - 1)), lambda s: F.filter(
        known, lambda t: F.pmod(t, F.lit(subsets)) == s))
    return (docs.withColumn(every, terms(F.col(text)))
            .withColumn(known, in_lexicon)
            .withColumn(known, F.when(F.size(known) > 0, F.col(known)).otherwise(F.col(every)))
            .withColumn(name, F.transform(hashes, lambda own: F.when(
                F.size(own) > 0, F.pmod(F.xxhash64(own), F.lit(65535)) + 1).otherwise(0).cast("int")))
            .drop(every, known))


def likeness(a: str, b: str) -> Column:
    """Share of subsets whose hashes agree, of those in which the richer text has terms; 1 if neither has any."""
    filled = lambda c: F.size(F.filter(c, lambda x: x != 0))
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) & (x == y)), lambda same: same))
    most = F.greatest(filled(a), filled(b))
    return F.when(most > 0, agree / most).otherwise(1.0)


def as_text(name: str) -> Column:
    """A fingerprint as hexadecimal text, four digits for each subset."""
    return F.lower(F.array_join(F.transform(name, lambda x: F.lpad(F.hex(x), 4, "0")), ""))
