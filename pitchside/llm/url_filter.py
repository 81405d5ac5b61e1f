"""Judge URLs by rules on host and path, kept as a sorted array of digests.

Each rule is a key ``host + path``. The 64-bit xxHash digests of all keys lie
sorted in a file that every worker maps into memory, so that workers on one
machine share the pages. A URL asks for each parent domain of its host with each
path length that rules have; binary search finds the digests of a whole batch at
once, and the stored keys decide where digests collide.

Null URLs and URLs without ``://`` have an empty host and path, and no rule.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.columns import add_struct_fields

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTable:
    """Sorted digests of rules, mapped into memory from the files of ``save``."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, keys: np.ndarray, verdicts: np.ndarray,
                 path_lengths: np.ndarray):
        self.digests, self.ends, self.keys, self.verdicts = digests, ends, keys, verdicts
        self.path_lengths = path_lengths.tolist()

    @staticmethod
    def save(rules: Iterable[tuple[str, str, str]], folder: str) -> list[str]:
        """Write (verdict, host, path) rules; of rules with equal keys the last one counts."""
        verdict_of = {host + path: verdict for verdict, host, path in rules for path in [path or "/"]}
        lengths = {len(k) - k.index("/") for k in verdict_of}
        entries = sorted((xxhash.xxh64_intdigest(k.encode()), k.encode(), v == "block") for k, v in verdict_of.items())
        parts = {
            "digests": np.array([d for d, _, _ in entries], np.uint64),
            "ends": np.cumsum([len(k) for _, k, _ in entries], dtype=np.int64),
            "keys": np.frombuffer(b"".join(k for _, k, _ in entries), np.uint8),
            "verdicts": np.array([b for _, _, b in entries], np.bool_),
            "path_lengths": np.array(sorted(lengths), np.int64),
        }
        stem, files = uuid.uuid4().hex, []
        for name, values in parts.items():
            files.append(os.path.join(folder, f"{stem}-{name}.npy"))
            np.save(files[-1], values)
        return files

    @classmethod
    def load(cls, files: list[str]) -> RuleTable:
        return cls(*(np.load(f, mmap_mode="r") if os.path.getsize(f) > 128 else np.load(f) for f in files))

    def key(self, i: int) -> bytes:
        return self.keys[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, bool] | None]:
        """The longest fitting rule of each URL: its key, and whether it blocks."""
        asked, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            while host:
                for length in self.path_lengths:
                    if length <= len(path):
                        asked.append((host + path[:length]).encode())
                        owner.append(i)
                host = host.partition(".")[2]
        found: list[tuple[str, bool] | None] = [None] * len(hosts)
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, asked), np.uint64, len(asked))
        first = np.searchsorted(self.digests, wanted, "left")
        beyond = np.searchsorted(self.digests, wanted, "right")
        for n in np.flatnonzero(first < beyond):
            for at in range(first[n], beyond[n]):
                if self.key(at) == asked[n]:
                    key, best = asked[n].decode(), found[owner[n]]
                    if best is None or len(key) > len(best[0]):
                        found[owner[n]] = key, bool(self.verdicts[at])
        return found


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> list[str]:
    """Give every executor the rule table's files; returns their names."""
    files = RuleTable.save(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(f) for f in files]


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict of each URL; columns of these names are replaced.

    ``rules`` are (verdict, host, path). A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest one wins, and ``default``
    holds where none fits.
    """
    names = ship_rules(pages.sparkSession, rules)
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, shape, 1), UPPER, LOWER)

    @F.arrow_udf("struct<host string, path string, rule string, verdict string>")
    def to_verdict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = RuleTable.load([SparkFiles.get(n) for n in names])
        for hosts, paths in batches:
            rows = table.longest(hosts.to_pylist(), paths.to_pylist())
            yield pa.StructArray.from_arrays(
                [hosts, paths, pa.array([r and r[0] for r in rows], pa.string()),
                 pa.array([default if r is None else "block" if r[1] else "allow" for r in rows], pa.string())],
                ["host", "path", "rule", "verdict"])

    return add_struct_fields(pages, to_verdict(host, F.regexp_extract(address, shape, 2)),
                             ["host", "path", "rule", "verdict"])
