"""Match documents: one ``<root>/<match_path>/events.json`` file per saved match.

Built-in file sinks choose their own file names, so documents are written by a
Python data source whose writer runs on the executors: each task writes its
rows' files under a temporary name next to the target and renames it into
place, so a failed or retried task never leaves a partial ``events.json``.
The root must be a folder every executor can reach (a shared mount).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from pitchside.session import DOCUMENT_TASK_SIZE, task_sizes

DOCUMENT_NAME = "events.json"
FORMAT_NAME = "pitchside_documents"


class DocumentsWritten(WriterCommitMessage):
    def __init__(self, files: int):
        self.files = files


class MatchDocumentWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, iterator):
        import os
        import uuid

        files = 0
        for row in iterator:
            folder = os.path.join(self.root, row.match_path)
            os.makedirs(folder, exist_ok=True)
            target = os.path.join(folder, DOCUMENT_NAME)
            temporary = f"{target}.tmp-{uuid.uuid4().hex}"
            with open(temporary, "w", encoding="utf-8") as out:
                out.write(row.document)
            os.replace(temporary, target)
            files += 1
        return DocumentsWritten(files)

    def commit(self, messages):
        pass

    def abort(self, messages):
        pass


class MatchDocumentSource(DataSource):
    """Write-only source: rows of (match_path, document) become files under ``path``."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return "match_path string, document string"

    def writer(self, schema, overwrite):
        return MatchDocumentWriter(self.options["path"])


def write_match_documents(df: DataFrame, root: str) -> None:
    """Write each row's document to ``<root>/<match_path>/events.json``, replacing an old one.

    Rows must hold one document per match_path.
    """
    if "://" in root and not root.startswith("file:"):
        raise ValueError(f"documents are written with file calls; mount {root} as a shared folder")
    root = _local_root(root)
    spark = df.sparkSession
    # Ship the writer classes with the job, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(MatchDocumentSource)
    with task_sizes(spark, usual=DOCUMENT_TASK_SIZE):
        (df.select("match_path", "document").write.format(FORMAT_NAME)
         .mode("append").option("path", root).save())


def _local_root(root: str) -> str:
    """A local path from a path or a ``file:`` URI."""
    if root.startswith("file://"):
        return root[len("file://"):]
    return root[len("file:"):] if root.startswith("file:") else root


def list_document_files(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """Stored documents under ``root`` in one recursive listing: match_path, size, modified.

    Only files named exactly ``events.json`` count; temporary names do not.
    With ``with_content`` the document text is read too.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", DOCUMENT_NAME)
        .load(root)
    )
    prefix = _local_root(root).rstrip("/") + "/"
    path = F.regexp_replace("path", r"^file:(//)?", "")
    relative = F.substring(path, len(prefix) + 1, 1 << 30)
    match_path = F.expr(f"left(_rel, length(_rel) - {len(DOCUMENT_NAME) + 1})")
    out = files.select(relative.alias("_rel"), "length", "modificationTime",
                       *(["content"] if with_content else []))
    cols = [match_path.alias("match_path"), F.col("length").alias("size"),
            F.col("modificationTime").alias("last_modified")]
    if with_content:
        cols.append(F.col("content").cast("string").alias("document"))
    return out.select(*cols)
