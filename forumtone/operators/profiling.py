"""Data-quality profiles of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.config import STATE_NAMES
from forumtone.functions import keys
from forumtone.operators.versions import latest_versions


def orphan_comments_by_story(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per story id missing from the story dump, its number of comment ids.

    Comments are reduced to one latest crawl per id and counted per story key
    first (map-side combined), so a hot thread is one row before it meets the
    story ids. The story side is its distinct ids; a left join with a NULL
    check keeps the unmatched keys. An anti-join would be pushed below the
    count by the optimizer and shuffle every comment by story.
    """
    latest = latest_versions(comments.select("id", "retrieved_on", "link_id"))
    per_story = (latest.select(keys.story_key("link_id").alias("story_id"))
                 .groupBy("story_id").agg(F.count(F.lit(1)).alias("comments")))
    story_ids = (submissions.select(F.col("id").alias("known_id")).distinct()
                 .withColumn("__known", F.lit(True)))
    joined = per_story.join(story_ids, per_story.story_id == story_ids.known_id, "left")
    return joined.filter(F.col("__known").isNull()).select("story_id", "comments")


def state_flair_coverage(comments: DataFrame, names=STATE_NAMES) -> DataFrame:
    """Each distinct non-NULL flair with its comment count and acceptance by the state rule."""
    latest = latest_versions(comments.select("id", "retrieved_on", "author_flair_text"))
    counted = (latest.filter(F.col("author_flair_text").isNotNull())
               .groupBy(F.col("author_flair_text").alias("flair"))
               .agg(F.count(F.lit(1)).alias("comments")))
    return counted.withColumn("accepted", keys.is_state("flair", names))


def exact_repeat_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and distinct first-column keys.

    Each table is scanned once: rows are grouped by all columns (exact repeats
    collapse map-side), then a second small aggregation counts keys.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(key).agg(F.sum("__n").alias("__rows"),
                                           F.count(F.lit(1)).alias("__distinct"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum("__distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(key).cast("long").alias("distinct_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
