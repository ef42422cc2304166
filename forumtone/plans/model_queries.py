"""Model tables: training summary, coefficients, validation, probabilities, scoring.

The vocabulary and heads come from ``jobs.trained_model``: trained once per
input folder and settings, saved under the checkpoint root and loaded again
by every later query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.config import DEFAULT_SEED
from forumtone.operators import heads
from forumtone.plans import jobs
from forumtone.session import fresh_work_folder
from forumtone.sources.tables import Inputs, read_table

TUNING_GRID = (0.01, 0.1, 1.0, 10.0)


def train_sentiment_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the vocabulary and both heads; one summary row per head."""
    model_path = os.path.join(fresh_work_folder(spark, "train"), "model")
    return jobs.train(spark, base_dir, model_path)


def fit_positive_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient of every vocabulary term in the positive head, and its intercept."""
    return heads.coefficient_table(spark, jobs.trained_model(spark, base_dir), "positive")


def fit_negative_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient of every vocabulary term in the negative head, and its intercept."""
    return heads.coefficient_table(spark, jobs.trained_model(spark, base_dir), "negative")


def cross_validate_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-fold AUC of each head and fold, with the mean over folds."""
    model = jobs.trained_model(spark, base_dir)
    folds = heads.fold_results_frame(spark, model.tuning)
    means = folds.groupBy("head", "reg_param").agg(F.avg("auc").alias("cv_auc"))
    return folds.join(means, ["head", "reg_param"]).select(
        "head", "fold", "held_rows", "auc", "cv_auc")


def tune_regularization(spark: SparkSession, base_dir: str, grid=TUNING_GRID) -> DataFrame:
    """Mean held-fold AUC of each head over a grid of L2 penalties, and the choice."""
    model = jobs.trained_model(spark, base_dir, reg_params=tuple(grid))
    rows = []
    for summary in model.summary:
        for reg in grid:
            value = summary["mean_auc"].get(str(float(reg)))
            rows.append((summary["head"], float(reg), value, float(reg) == summary["reg_param"]))
    return spark.createDataFrame(rows, "head STRING, reg_param DOUBLE, mean_auc DOUBLE, chosen BOOLEAN")


def heldout_auc_by_head(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """AUC of each head on the test half, with a vocabulary fitted on the train half only."""
    model = jobs.trained_model(spark, base_dir, seed, vocabulary_from="train")
    test = jobs.labelled_terms(Inputs.load(spark, base_dir), seed).filter(F.col("half") == "test")
    scored = heads.score_probabilities(test, model).persist()
    rows = []
    for head, prob in (("positive", "prob_pos"), ("negative", "prob_neg")):
        n, p, auc = heads.area_under_roc(scored, prob, heads.TARGETS[head])
        rows.append((head, n, p, auc))
    scored.unpersist()
    return spark.createDataFrame(rows, "head STRING, test_rows BIGINT, test_positives BIGINT, auc DOUBLE")


def head_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-1 probability of both heads for every comment to score."""
    model = jobs.trained_model(spark, base_dir)
    comments = read_table(spark, base_dir, "forum_comments")
    return jobs.probabilities(comments, model).select("id", "prob_pos", "prob_neg")


def top_weighted_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the largest and the k with the smallest coefficient per head."""
    model = jobs.trained_model(spark, base_dir)
    parts = []
    for head in heads.HEADS:
        coefs = heads.coefficient_table(spark, model, head).filter(F.col("term").isNotNull())
        parts.append(coefs.withColumn("head", F.lit(head)))
    coefs = parts[0].unionByName(parts[1])
    up = Window.partitionBy("head").orderBy(F.desc("coefficient"), F.asc("term"))
    down = Window.partitionBy("head").orderBy(F.asc("coefficient"), F.asc("term"))
    ranked = coefs.select("head", "term", "coefficient",
                          F.row_number().over(up).alias("up_rank"),
                          F.row_number().over(down).alias("down_rank"))
    top = ranked.filter(F.col("up_rank") <= k).select(
        "head", F.lit("up").alias("direction"), F.col("up_rank").alias("rank"), "term", "coefficient")
    bottom = ranked.filter(F.col("down_rank") <= k).select(
        "head", F.lit("down").alias("direction"), F.col("down_rank").alias("rank"), "term", "coefficient")
    return top.unionByName(bottom)


def decision_threshold_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of comments each head flags at thresholds 0.05, 0.10, ..., 0.95.

    One pass over the scored comments computes all 38 shares as aggregates;
    the result is then unpivoted to one row per head and threshold.
    """
    probs = head_probabilities(spark, base_dir)
    thresholds = [k / 20 for k in range(1, 20)]
    aggs = []
    for head, col in (("positive", "prob_pos"), ("negative", "prob_neg")):
        for i, t in enumerate(thresholds):
            aggs.append(F.avg((F.col(col) > F.lit(t)).cast("double")).alias(f"{head}_{i}"))
    wide = probs.agg(*aggs)
    stacked = [F.struct(F.lit(head).alias("head"), F.lit(t).alias("threshold"),
                        F.col(f"{head}_{i}").alias("flagged_share"))
               for head in heads.HEADS for i, t in enumerate(thresholds)]
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def score_comment_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every usable comment and write the scored table (no text) as Parquet."""
    model = jobs.trained_model(spark, base_dir)
    folder = fresh_work_folder(spark, "score")
    model_path = os.path.join(folder, "model")
    model.save(model_path)
    return jobs.score(spark, base_dir, model_path, os.path.join(folder, "scored"))


def score_with_saved_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the saved vocabulary and heads in a new session and score the corpus."""
    model = jobs.trained_model(spark, base_dir)
    model_path = os.path.join(fresh_work_folder(spark, "saved-heads"), "model")
    model.save(model_path)
    fresh = spark.newSession()
    loaded = heads.SentimentModel.load(model_path, fresh)
    comments = read_table(fresh, base_dir, "forum_comments")
    return jobs.probabilities(comments, loaded).select("id", "prob_pos", "prob_neg", "pos", "neg")
