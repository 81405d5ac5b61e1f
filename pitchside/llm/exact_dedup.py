"""Exact de-duplication that shuffles only rows whose text may occur twice.

Pass one hashes every text to a few bit positions and keeps the positions that
more than one row hit: a Bloom filter of what may be repeated. Pass two tests
every row against it. A row that misses is certainly unique and passes straight
through; only the others are shuffled by digest and compared exactly. False
hits cost a little shuffling and never change the result.

The filter is broadcast. Its size follows the number of rows up to
``max_filter_bits``; beyond that more unique rows are compared, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import fresh_name, text_or_empty
from pitchside.session import materialize

#: Independent hashes per text, and filter bits per row.
HASHES = 2
BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 29  # 64 MB


def _positions(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(digest), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def repeated_filter(digests: DataFrame, digest: str, max_filter_bits: int = MAX_FILTER_BITS) -> tuple[DataFrame, int]:
    """Bitmaps (bucket, bitmap) of the positions that more than one row hit, and the filter's length in bits."""
    bits = 1 << 15
    while bits < min(max_filter_bits, digests.count() * BITS_PER_ROW):
        bits *= 2
    hits = digests.select(F.explode(F.array(*_positions(digest, bits))).alias("position"))
    repeated = hits.groupBy("position").count().where("count > 1")
    bitmaps = (repeated.groupBy(F.expr("bitmap_bucket_number(position + 1)").alias("bucket"))
               .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(position + 1))").alias("bitmap")))
    return materialize(bitmaps, "repeated_filter"), bits


def may_repeat(rows: DataFrame, digest: str, repeated: tuple[DataFrame, int], flag: str) -> DataFrame:
    """Add whether a row's text may occur more than once; false only for certainly unique texts."""
    bitmaps, bits = repeated
    kept, found = rows.columns, F.lit(True)
    for i, position in enumerate(_positions(digest, bits)):
        at, bucket, bitmap = (fresh_name(x) for x in ("at", "bucket", "bitmap"))
        rows = (rows.withColumn(at, position + 1).withColumn(bucket, F.expr(f"bitmap_bucket_number({at})"))
                .join(F.broadcast(bitmaps.select(F.col("bucket").alias(bucket), F.col("bitmap").alias(bitmap))),
                      bucket, "left"))
        byte = F.expr(f"cast(conv(hex(substring({bitmap}, cast(bitmap_bit_position({at}) div 8 as int) + 1, 1)), 16, 10) as int)")
        found &= F.coalesce(F.getbit(byte, F.expr(f"cast(bitmap_bit_position({at}) % 8 as int)")) == 1, F.lit(False))
    return rows.select(*(F.col(f"`{c}`") for c in kept), found.alias(flag))


def text_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """For each row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest id stays. A null id is below all others. Rows that repeat
    in full share their id and so are marked alike.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                   F.sha2(text_or_empty(text), 256).alias("text_sha256")), "digests")
    flagged = may_repeat(rows, "text_sha256", repeated_filter(rows, "text_sha256", max_filter_bits), "maybe")
    unique = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    compared = flagged.where("maybe").drop("maybe")
    # Written first: the join then shuffles both sides itself and can split a very common text.
    groups = materialize(compared.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy_groups")
    repeated = compared.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return unique.unionByName(repeated).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Keep one row of each text, the one with the largest id, with all its columns.

    Whole rows are shuffled only where the text may occur more than once. Of
    rows that share text and id, one stays. Null texts count as empty.
    """
    digest, flag, keep = (fresh_name(x) for x in ("digest", "maybe", "keep"))
    hashed = docs.withColumn(digest, F.sha2(text_or_empty(text), 256))
    digests = materialize(hashed.select(digest, F.col(doc_id).alias(keep)), "digests")
    repeated = repeated_filter(digests, digest, max_filter_bits)
    flagged = may_repeat(hashed, digest, repeated, flag)
    stay = materialize(may_repeat(digests, digest, repeated, flag).where(flag)
                       .groupBy(digest).agg(F.max(keep).alias(keep)), "copies_kept")
    compared = flagged.where(flag).withColumnRenamed(digest, digest + "_own")
    survivors = (compared.join(stay, F.col(f"`{doc_id}`").eqNullSafe(F.col(keep)) & (F.col(digest + "_own") == F.col(digest)),
                               "left_semi")
                 .dropDuplicates([doc_id, digest + "_own"]))
    return flagged.where(~F.col(flag)).select(*docs.columns).unionByName(survivors.select(*docs.columns))
