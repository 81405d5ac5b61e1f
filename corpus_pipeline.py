"""Turn raw documents into token ids for training, in stages.

Each stage gets what its predecessor kept, written as Parquet and read again:

1. toxicity: documents that the learned filter rejects go;
2. exact dedup: of equal texts, the row with the largest id stays;
3. near dedup: of each group of near copies, the smallest id stays;
4. mixing: sources are repeated or thinned out to their target weights;
5. encoding: texts become token ids, which are checked by decoding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import bpe, exact_dedup, mixing, simhash, toxicity
from pitchside.llm.queries import tokenizer_file
from pitchside.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn from the folder's labels, and drop documents whose toxicity is 0.7 or more."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), threshold=0.7)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs, shingle=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    encoded = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
