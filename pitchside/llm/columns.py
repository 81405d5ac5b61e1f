"""Small helpers shared by the text operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROWS_AT_A_TIME = 64


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def word_count(name: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(name), F.lit(WORD)), F.lit(0)).cast("long")


def fresh_name(prefix: str = "c") -> str:
    """A column name that no caller's column has."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def add_struct_fields(df: DataFrame, value: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct column to ``df``; columns of the same names are replaced."""
    packed = fresh_name("packed")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    wide = df.withColumn(packed, value)
    return wide.select(*kept, *(F.col(packed)[f].alias(f) for f in fields))


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send an object to the workers once. The function returned gives each worker its own copy, which it keeps.

    The object's class goes along, since workers may not have this package.
    """
    sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get() -> Any:
        kept = sent.value
        if "value" not in kept:
            kept["value"] = pickle.loads(kept["pickled"])
        return kept["value"]

    return get


def as_texts(column: pa.Array) -> Iterator[str]:
    """Each text of a batch; null counts as empty. Only a few exist as Python objects at a time."""
    for at in range(0, len(column), ROWS_AT_A_TIME):
        for value in column.slice(at, ROWS_AT_A_TIME).to_pylist():
            yield value or ""


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """As ``as_texts``, in UTF-8."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for at in range(0, len(column), ROWS_AT_A_TIME):
        for value in column.slice(at, ROWS_AT_A_TIME).cast(kind).to_pylist():
            yield value or b""


def list_array(values: np.ndarray, lengths, kind: pa.DataType) -> pa.ListArray:
    """Lists of the given lengths, cut from one array of values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
