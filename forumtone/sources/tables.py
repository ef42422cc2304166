"""Parquet scans of the staged input tables."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forumtone.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet reader, so callers
    select only what they use.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = schemas.SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def input_fingerprint(spark: SparkSession, base_dir: str, names) -> str:
    """A digest of the named tables' files: their number, total size and the
    table's modification time, from two file system calls each (no data read).

    Results stored for one fingerprint are reused only while the inputs stay
    the same; a rewritten table gives a new fingerprint.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in sorted(names):
        root = jvm.org.apache.hadoop.fs.Path(os.path.join(base_dir, f"{name}.parquet"))
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            entries.append(f"{name}:missing")
            continue
        total = fs.getContentSummary(root)
        changed = fs.getFileStatus(root).getModificationTime()
        entries.append(f"{root.toString()}|{total.getFileCount()}|{total.getLength()}|{changed}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the sentiment job as lazily scanned DataFrames."""

    comments: DataFrame
    submissions: DataFrame
    labels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Inputs":
        return cls(
            comments=read_table(spark, base_dir, "forum_comments"),
            submissions=read_table(spark, base_dir, "forum_submissions"),
            labels=read_table(spark, base_dir, "stance_labels"),
        )
