"""Hand labels: joining them to comment text, validating codes, deriving targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.config import LABEL_COLUMNS, STANCE_CODES, TARGET_LABEL_COLUMN
from forumtone.operators.versions import latest_versions

# Surrounding white space, Unicode spaces included, removed before a code is read.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode spaces included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, EDGE_SPACE, "")


def stance_code(c: Column | str) -> Column:
    """The trimmed code as an integer when it is exactly 1, 0, -1 or -99, else NULL."""
    trimmed = strip_spaces(c)
    return F.when(trimmed.isin(*STANCE_CODES), trimmed.cast("int"))


def labelled_comments(labels: DataFrame, comments: DataFrame,
                      label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Each label row whose id equals a comment id exactly, with that comment's
    latest body. Repeated label rows stay repeated.

    Comments are first narrowed to labelled ids by a semi-join, so only those
    are de-duplicated; the de-duplication and the final join share one
    partitioning by id.
    """
    wanted = labels.select(F.col("input_id").alias("id")).filter(F.col("id").isNotNull())
    candidates = comments.select("id", "retrieved_on", "body").join(wanted, "id", "left_semi")
    latest = latest_versions(candidates).select(F.col("id").alias("input_id"), "body")
    return labels.select("input_id", label_col).join(latest, "input_id", "inner")


def stance_targets(labelled: DataFrame, label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Valid stances with the 0/1 targets of the positive and negative heads.

    Positive: 1 for stance 1, else 0. Negative: 1 for stance -1, else 0. The
    unclear code -99 is 0 for both. Rows with other codes are dropped.
    """
    coded = labelled.withColumn("stance", stance_code(label_col)).filter(F.col("stance").isNotNull())
    return coded.withColumn("pos_target", (F.col("stance") == 1).cast("int")) \
                .withColumn("neg_target", (F.col("stance") == -1).cast("int"))


def _named_ids(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct comment ids that some label names, with or without spaces around."""
    named = labels.select(F.explode(F.array("input_id", strip_spaces("input_id"))).alias("id"))
    return comments.select("id").join(named, "id", "left_semi").distinct()


def label_rejection_reason(comment_ids: DataFrame, labels: DataFrame,
                           label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Every label row with ``reason``: NULL when usable, else the first failing check
    ('no_comment', 'null_code', 'unknown_code'), and ``stance`` when usable."""
    ids = _named_ids(comment_ids, labels).select(F.col("id").alias("input_id"), F.lit(True).alias("__known"))
    joined = labels.join(ids, "input_id", "left")
    trimmed = strip_spaces(label_col)
    reason = (F.when(F.col("__known").isNull(), F.lit("no_comment"))
              .when(F.col(label_col).isNull() | (trimmed == ""), F.lit("null_code"))
              .when(~trimmed.isin(*STANCE_CODES), F.lit("unknown_code")))
    return joined.withColumn("reason", reason) \
                 .withColumn("stance", F.when(F.col("reason").isNull(), trimmed.cast("int"))) \
                 .drop("__known")


def orphan_labels(labels: DataFrame, comments: DataFrame,
                  label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Label rows matching no comment id, flagged when trimming would match."""
    ids = _named_ids(comments, labels)
    orphans = labels.join(ids, labels.input_id == ids.id, "left_anti")
    trimmed = orphans.withColumn("__trimmed", strip_spaces("input_id"))
    known = ids.select(F.col("id").alias("__trimmed"), F.lit(True).alias("trimmed_match"))
    return (trimmed.join(known, "__trimmed", "left")
            .select("input_id", label_col,
                    F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match")))


def conflicting_label_ids(labels: DataFrame, label_columns=LABEL_COLUMNS) -> DataFrame:
    """Ids labelled more than once whose rows disagree in a label column.

    NULL counts as a value of its own. One row per id and disagreeing column,
    with the distinct non-NULL values ascending and whether a NULL occurs.
    """
    per_column = []
    for name in label_columns:
        per_column.append(labels.select(
            "input_id", F.lit(name).alias("label_column"), F.col(name).alias("value")))
    stacked = per_column[0]
    for extra in per_column[1:]:
        stacked = stacked.unionByName(extra)
    # Distinct values first (map-side combined), so a heavily repeated id
    # shrinks to its few distinct codes before they are listed.
    values = stacked.groupBy("input_id", "label_column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    grouped = values.groupBy("input_id", "label_column").agg(
        F.sum("n").alias("label_rows"),
        F.array_sort(F.collect_list("value")).alias("label_values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    distinct_values = F.size("label_values") + F.col("has_null").cast("int")
    return grouped.filter(distinct_values > 1)


def label_agreement(labels: DataFrame, label_columns=LABEL_COLUMNS) -> DataFrame:
    """For ids labelled more than once, how often their rows agree, per label column.

    NULL counts as a value of its own. Output per column: repeated_ids (ids
    with two or more rows), agreeing_ids (ids whose rows all hold one value)
    and agreement_share. A column no id repeats in gives no row.
    """
    stacked = None
    for name in label_columns:
        part = labels.select("input_id", F.lit(name).alias("label_column"),
                             F.col(name).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    values = stacked.groupBy("input_id", "label_column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_id = values.groupBy("input_id", "label_column").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
    repeated = per_id.filter(F.col("rows") > 1)
    return repeated.groupBy("label_column").agg(
        F.count(F.lit(1)).alias("repeated_ids"),
        F.sum((F.col("distinct_values") == 1).cast("long")).alias("agreeing_ids"),
    ).withColumn("agreement_share", F.col("agreeing_ids") / F.col("repeated_ids"))


def stance_code_counts(labels: DataFrame, label_columns=LABEL_COLUMNS) -> DataFrame:
    """Rows per stored value (untrimmed, NULL its own code) of each label column."""
    stacked = None
    for name in label_columns:
        part = labels.select(F.lit(name).alias("label_column"), F.col(name).alias("code"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("label_column", "code").agg(F.count(F.lit(1)).alias("rows"))
