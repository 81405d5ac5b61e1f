"""How document filters interact: what each one removes in every order of application.

For each part of a corpus and each filter, the ids of the failing documents are
kept as sorted lists, cut into ranges of ids so that no list is long. A k-way
merge walks the lists of one range together and gallops through stretches that
one list alone holds. It counts the ids by the set of lists that hold them, and
the size of any union or difference of lists is a sum of such counts. So one
merge answers for all orders, and only counts leave a range.

Documents are told apart by their id: rows that share one count once, and fail
what any of them fails. Rows without an id aren't counted. Null texts count as
empty, and a null part as the empty string.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.columns import WORD, text_or_empty
from pitchside.session import materialize

#: A list holds the ids of one range of 2 ** RANGE_BITS ids.
RANGE_BITS = 16
#: Rows of one text are spread over this many tasks.
SPREAD = 64


def too_few_words(least: int, text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)) < least


def too_repetitive(least_percent: int, text: str = "text") -> Column:
    """Whether different words are less than a percentage of all words."""
    words = F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)
    return F.size(F.array_distinct(words)) * 100 < F.size(words) * least_percent


def too_many_capitals(most_percent: int, text: str = "text") -> Column:
    """Whether the letters A-Z are more than a percentage of all characters."""
    return F.regexp_count(text_or_empty(text), F.lit("[A-Z]")) * 100 > F.length(text_or_empty(text)) * most_percent


def holds_any(characters: str, text: str = "text") -> Column:
    return F.length(text_or_empty(text)) > F.length(F.translate(text_or_empty(text), characters, ""))


def add_repeats(rows: DataFrame, digest: str, name: str, doc_id: str = "doc_id") -> DataFrame:
    """Add whether a row with a smaller id has the same digest.

    The smallest id is found in two steps and goes back the same way, so that a
    digest which a large share of the rows has never meets in one task.
    """
    share = F.pmod(F.xxhash64(doc_id), F.lit(SPREAD))
    in_share = materialize(rows.groupBy(digest, share.alias("_share")).agg(F.min(doc_id).alias("_least")), "least_ids")
    least = in_share.groupBy(digest).agg(F.min("_least").alias("_first"))
    first = materialize(in_share.select(digest, "_share").join(least, digest), "first_ids")
    return (rows.withColumn("_share", share).join(first, [digest, "_share"], "left")
            .withColumn(name, F.coalesce(F.col(doc_id) > F.col("_first"), F.lit(False))).drop("_share", "_first"))


def _gallop(ids: Sequence[int], at: int, bound: int) -> int:
    """The first position after ``at`` whose id is ``bound`` or more: doubled steps, then a binary search."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        step *= 2
    return bisect_left(ids, bound, at + step // 2, min(at + step, len(ids)))


def count_by_holders(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """Merge sorted id lists: how many ids each set of lists holds. Bit i of a key stands for list i."""
    counts: Counter[int] = Counter()
    at = [0] * len(lists)
    while heads := sorted((ids[at[i]], i) for i, ids in enumerate(lists) if at[i] < len(ids)):
        holders = [i for head, i in heads if head == heads[0][0]]
        run = 1
        if len(holders) == 1:
            ids, start = lists[holders[0]], at[holders[0]]
            run = (_gallop(ids, start, heads[1][0]) if len(heads) > 1 else len(ids)) - start
        counts[sum(1 << i for i in holders)] += run
        for i in holders:
            at[i] += run
    return counts


def failure_sets(rows: DataFrame, names: Sequence[str], part: str = "part", doc_id: str = "doc_id") -> DataFrame:
    """Per part: its number of ids (``documents``) and how many each set of marks holds.

    ``rows`` has a boolean column for each name. ``sets`` lists (holders, n), where
    bit i of ``holders`` says that ``names[i]`` holds; ids with no mark are in no set.
    """
    rows = rows.where(F.col(doc_id).isNotNull())
    low_bits = F.col(doc_id).bitwiseAND(F.lit((1 << RANGE_BITS) - 1)).cast("int")
    lists = rows.groupBy(part, F.shiftright(F.col(doc_id).cast("long"), RANGE_BITS)).agg(
        F.size(F.collect_set(low_bits)).cast("long").alias("documents"),
        F.array(*(F.sort_array(F.collect_set(F.when(F.col(name), low_bits))) for name in names)).alias("lists"))

    @F.arrow_udf("array<struct<holders: int, n: bigint>>")
    def merged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("holders", pa.int32()), ("n", pa.int64())]))
        for batch in batches:
            yield pa.array([[{"holders": h, "n": n} for h, n in count_by_holders(row.as_py()).items()] for row in batch], kind)

    counted = materialize(lists.select(part, "documents", merged("lists").alias("sets")), "failure_sets")
    sets = (counted.select(part, F.explode("sets").alias("s")).groupBy(part, "s.holders").agg(F.sum("s.n").alias("n"))
            .groupBy(part).agg(F.collect_list(F.struct("holders", "n")).alias("sets")))
    return (counted.groupBy(part).agg(F.sum("documents").alias("documents")).join(sets, part, "left")
            .withColumn("sets", F.coalesce("sets", F.array().cast("array<struct<holders: int, n: bigint>>"))))


def audit_orders(sets: DataFrame, filters: Sequence[str], lost: dict[str, int], part: str = "part") -> DataFrame:
    """One row per part, order of the filters and step, with what that step removes.

    ``sets`` comes from :func:`failure_sets`, whose first names are ``filters``.
    ``lost`` maps a column to the position of a further name; it counts the removed ids which have that mark.
    Columns: kept, removed, redundant (failing, but removed earlier), unique_fails
    (failing nothing else), the columns of ``lost``, and shapley (removed by the step's filter, summed over all orders).
    """
    bit, every = {name: 1 << i for i, name in enumerate(filters)}, (1 << len(filters)) - 1
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name], "earlier": sum(bit[x] for x in order[:i])}
             for order in permutations(filters) for i, name in enumerate(order)]
    grid = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")

    def total(condition, weight=lambda s: s["n"]) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(condition(s["holders"]), weight(s)).otherwise(0))

    # A document is removed by whichever of the filters it fails comes first: by each in an equal share of all orders.
    in_all_orders = lambda s: (s["n"] * factorial(len(filters)) / F.bit_count(s["holders"].bitwiseAND(every))).cast("long")
    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda h: h.bitwiseAND(own) != 0
    removed = lambda h: fails(h) & (h.bitwiseAND(earlier) == 0)
    return (sets.select(part, "documents", "sets", F.explode(grid).alias("g")).select(part, "documents", "sets", "g.*")
            .select(part, "filter_order", "step",
                    (F.col("documents") - total(lambda h: h.bitwiseAND(own.bitwiseOR(earlier)) != 0)).alias("kept"),
                    total(removed).alias("removed"),
                    total(lambda h: fails(h) & ~removed(h)).alias("redundant"),
                    total(lambda h: h.bitwiseAND(every) == own).alias("unique_fails"),
                    *(total(lambda h, at=at: removed(h) & (h.bitwiseAND(1 << at) != 0)).alias(name) for name, at in lost.items()),
                    total(fails, in_all_orders).alias("shapley")))
