"""Record validation: rows the pipeline cannot use go to a quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comment_reason(body: str = "body", link_id: str = "link_id") -> Column:
    """First failing check of a comment row, NULL when it passes."""
    b, link = F.col(body), F.col(link_id)
    return (F.when(b.isNull(), F.lit("null_body"))
            .when(link.isNull(), F.lit("null_link"))
            .when(~link.startswith("t3_"), F.lit("bad_link")))


def split_comment_records(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows with id, retrieved_on and reason)."""
    flagged = comments.withColumn("__reason", comment_reason())
    valid = flagged.filter(F.col("__reason").isNull()).drop("__reason")
    quarantine = (flagged.filter(F.col("__reason").isNotNull())
                  .select("id", "retrieved_on", F.col("__reason").alias("reason")))
    return valid, quarantine


def write_validated_comments(comments: DataFrame, valid_path: str, quarantine_path: str,
                             overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to a valid table and failing rows to a quarantine table.

    The input is scanned once per output; both writes are plain Parquet.
    """
    spark = comments.sparkSession
    valid, quarantine = split_comment_records(comments)
    mode = "overwrite" if overwrite else "errorifexists"
    valid.write.mode(mode).parquet(valid_path)
    quarantine.write.mode(mode).parquet(quarantine_path)
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)
