"""Declared schemas of the raw inputs and of the stored tables.

Inputs are read with these schemas, never with inference, so a missing field is
NULL and a type change fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("controversiality", T.IntegerType()),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("edited", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("community", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("input_id", T.StringType()),
    T.StructField("label_party_a", T.StringType()),
    T.StructField("label_party_b", T.StringType()),
    T.StructField("label_leader", T.StringType()),
])

MAP_SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("piece_no", T.IntegerType()),
    T.StructField("vertex_count", T.IntegerType()),
])

SCHEMAS = {
    "forum_comments": COMMENTS,
    "forum_submissions": SUBMISSIONS,
    "board_comments": COMMENTS,
    "board_submissions": SUBMISSIONS,
    "stance_labels": LABELS,
    "map_shapes": MAP_SHAPES,
}
