"""The three stages of the sentiment job: train, score, report.

Each stage is an entry point of its own and reads or writes stored tables, so
that a failed stage reruns alone:

* ``train``: labelled comments -> vocabulary and both heads, saved.
* ``score``: comment corpus + saved model -> scored table (Parquet, no text).
* ``report``: scored table + stories -> six single-file CSV reports.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import config
from forumtone.config import DEFAULT_SEED, NUM_FOLDS, REG_PARAM, TARGET_LABEL_COLUMN
from forumtone.functions import keys, text
from forumtone.operators import corpus, heads, labels, reports, splits, vocabulary
from forumtone.operators.versions import latest_versions
from forumtone.sources import report_csv
from forumtone.sources.tables import Inputs, input_fingerprint, read_table
from forumtone.session import fresh_work_folder, work_folder


# ---------------------------------------------------------------- training


def labelled_terms(inputs: Inputs, seed: int = DEFAULT_SEED, num_folds: int = NUM_FOLDS,
                   label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Valid labelled rows with targets, term bag, half and fold."""
    labelled = labels.labelled_comments(inputs.labels, inputs.comments, label_col)
    targets = labels.stance_targets(labelled, label_col)
    # A labelled comment whose body is NULL has no terms: an all-zero row.
    with_terms = (text.with_terms(targets, "body").drop("body")
                  .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    return (with_terms
            .withColumn("half", splits.train_test_half("input_id", seed))
            .withColumn("fold", splits.fold_of("input_id", seed, num_folds)))


@dataclass
class TrainingRun:
    model: heads.SentimentModel
    data: DataFrame  # labelled rows with features, persisted


def train_heads(spark: SparkSession, inputs: Inputs, seed: int = DEFAULT_SEED,
                reg_params=(REG_PARAM,), num_folds: int = NUM_FOLDS,
                vocabulary_from: str = "all", label_col: str = TARGET_LABEL_COLUMN,
                keep_data: bool = False) -> TrainingRun:
    """Fit the shared vocabulary and both heads.

    The vocabulary comes from all labelled rows (``vocabulary_from='all'``) or
    the train half only (``'train'``). Each head is tuned by k-fold
    cross-validation over ``reg_params`` on the train half, then refit on the
    whole train half with the chosen penalty.
    """
    data = heads.persist(labelled_terms(inputs, seed, num_folds, label_col))
    vocab_rows = data if vocabulary_from == "all" else data.filter(F.col("half") == "train")
    vec = vocabulary.vectorizer(vocabulary.fit_vocabulary(vocab_rows))
    counts = data.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum((F.col("half") == "train").cast("long")).alias("train"),
        F.sum(F.when(F.col("half") == "train", F.col("pos_target"))).alias("train_pos"),
        F.sum(F.when(F.col("half") == "train", F.col("neg_target"))).alias("train_neg"),
    ).first()
    features = heads.persist(heads.sized_for_training(vec.transform(data)))
    features.count()
    data.unpersist()
    train = features.filter(F.col("half") == "train")
    head_targets = [(h, heads.TARGETS[h]) for h in heads.HEADS]
    tuning = heads.cross_validate_many(head_targets, train, reg_params, num_folds)
    chosen = {h: heads.choose_penalty([r for r in tuning if r.head == h], reg_params)
              for h in heads.HEADS}
    with ThreadPoolExecutor(max_workers=len(heads.HEADS)) as pool:
        models = pool.map(lambda h: heads.fit_head(train, heads.TARGETS[h], chosen[h][0]),
                          heads.HEADS)
        fitted = dict(zip(heads.HEADS, models))
    summary = []
    for head in heads.HEADS:
        best, means = chosen[head]
        summary.append({
            "head": head,
            "labelled_rows": int(counts["labelled"]),
            "vocabulary_size": len(vec.vocabulary),
            "train_rows": int(counts["train"] or 0),
            "train_positives": int(counts["train_pos" if head == "positive" else "train_neg"] or 0),
            "cv_auc": means[best],
            "reg_param": best,
            "mean_auc": {str(k): v for k, v in means.items()},
        })
    model = heads.SentimentModel(vec, fitted["positive"], fitted["negative"], summary, tuning)
    if not keep_data:
        features.unpersist()
    return TrainingRun(model, features)


def model_folder(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                 reg_params=(REG_PARAM,), vocabulary_from: str = "all",
                 label_col: str = TARGET_LABEL_COLUMN) -> str:
    """Stable folder of the model trained from ``base_dir`` with these settings.

    The key holds a fingerprint of the comment and label files and every
    setting of training and decisions, so a model and its scores are reused
    only while all of them stay the same.
    """
    inputs = input_fingerprint(spark, base_dir, ("forum_comments", "stance_labels"))
    settings = (seed, tuple(reg_params), vocabulary_from, label_col, config.NUM_FOLDS, config.MIN_DOC_FREQ,
                config.MAX_VOCABULARY, config.MAX_ITER, config.TOLERANCE, config.POSITIVE_THRESHOLD,
                config.NEGATIVE_THRESHOLD)
    key = f"{base_dir}|{inputs}|{settings}"
    return work_folder(spark, "models", hashlib.sha1(key.encode()).hexdigest()[:16])


def trained_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                  reg_params=(REG_PARAM,), vocabulary_from: str = "all",
                  label_col: str = TARGET_LABEL_COLUMN) -> heads.SentimentModel:
    """Load the saved model of these inputs and settings, training it first if needed.

    Training is seeded and repeatable, so a saved model equals a fresh one;
    each attempt saves into a new sub-folder and is used only once complete.
    """
    root = model_folder(spark, base_dir, seed, reg_params, vocabulary_from, label_col)
    for path in _subfolders(spark, root):
        if heads.SentimentModel.is_complete(path):
            return heads.SentimentModel.load(path)
    run = train_heads(spark, Inputs.load(spark, base_dir), seed, reg_params,
                      vocabulary_from=vocabulary_from, label_col=label_col)
    run.model.save(os.path.join(root, uuid.uuid4().hex[:12]))
    return run.model


def _subfolders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory())


def stored_scores(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                  label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """The scored table of ``base_dir`` under the model of one label column, written once.

    Reports read this table instead of re-scoring: the corpus is tokenized and
    scored once per input and model, like the score stage of a scheduled job.
    The folder is keyed by the model folder (itself keyed by the input
    fingerprint), and a version is used only once its write has completed.
    """
    model = trained_model(spark, base_dir, seed, label_col=label_col)
    root = _scored_root(spark, base_dir, seed, label_col)
    path = _complete_table(spark, root)
    if path is not None:
        return spark.read.parquet(path)
    path = os.path.join(root, uuid.uuid4().hex[:12])
    scored_comments(read_table(spark, base_dir, "forum_comments"), model).write.parquet(path)
    return spark.read.parquet(path)


def _scored_root(spark: SparkSession, base_dir: str, seed: int, label_col: str) -> str:
    return os.path.join(model_folder(spark, base_dir, seed, label_col=label_col), "scored")


def _complete_table(spark: SparkSession, root: str) -> str | None:
    """The first table under ``root`` whose write has completed."""
    return next((p for p in _subfolders(spark, root) if heads.path_exists(spark, os.path.join(p, "_SUCCESS"))), None)


def store_scores_together(spark: SparkSession, base_dir: str, label_cols, seed: int = DEFAULT_SEED) -> None:
    """Write the tables of ``stored_scores`` that are missing for several label columns.

    Most of the time of scoring goes into the terms of the comments, so all
    heads score them in one pass. Each label column's table is then cut out of
    the narrow result.
    """
    missing = [c for c in label_cols if _complete_table(spark, _scored_root(spark, base_dir, seed, c)) is None]
    models = {c: trained_model(spark, base_dir, seed, label_col=c) for c in missing}
    if not missing:
        return
    together = os.path.join(fresh_work_folder(spark, "scored-together"), "scored")
    scored_by_all(read_table(spark, base_dir, "forum_comments"), models).write.parquet(together)
    for label_col in missing:
        spark.read.parquet(together).select(*SCORED_KEYS, f"{label_col}.*").write.parquet(
            os.path.join(_scored_root(spark, base_dir, seed, label_col), uuid.uuid4().hex[:12]))


def training_summary(spark: SparkSession, model: heads.SentimentModel) -> DataFrame:
    rows = [(s["head"], s["labelled_rows"], s["vocabulary_size"], s["train_rows"],
             s["train_positives"], s["cv_auc"]) for s in model.summary]
    return spark.createDataFrame(
        rows, "head STRING, labelled_rows BIGINT, vocabulary_size BIGINT, train_rows BIGINT, "
              "train_positives BIGINT, cv_auc DOUBLE")


def train(spark: SparkSession, base_dir: str, model_path: str, seed: int = DEFAULT_SEED,
          overwrite: bool = False, label_col: str = TARGET_LABEL_COLUMN) -> DataFrame:
    """Train and save the vocabulary and both heads of one label column; return the training summary."""
    run = train_heads(spark, Inputs.load(spark, base_dir), seed, label_col=label_col)
    run.model.save(model_path, overwrite=overwrite)
    remember_model(spark, base_dir, run.model, seed, label_col)
    return training_summary(spark, run.model)


def remember_model(spark: SparkSession, base_dir: str, model: heads.SentimentModel,
                   seed: int = DEFAULT_SEED, label_col: str = TARGET_LABEL_COLUMN) -> None:
    """Keep a model trained with the default settings as the stored model of
    these inputs, so later queries load it instead of training again."""
    root = model_folder(spark, base_dir, seed, label_col=label_col)
    if not any(heads.SentimentModel.is_complete(p) for p in _subfolders(spark, root)):
        model.save(os.path.join(root, uuid.uuid4().hex[:12]))


# ----------------------------------------------------------------- scoring


def probabilities(comments: DataFrame, model: heads.SentimentModel,
                  pos_threshold: float = config.POSITIVE_THRESHOLD,
                  neg_threshold: float = config.NEGATIVE_THRESHOLD) -> DataFrame:
    """Both class-1 probabilities and decisions for the latest crawl of each comment to score.

    Every crawl is scored where it is read, and the latest is picked among the
    narrow results: no text crosses the network, at the cost of scoring the
    few repeated crawls.
    """
    crawls = text.with_terms(comments.select(*corpus.SCORING_COLUMNS))
    scored = heads.score_probabilities(crawls, model).withColumn("scorable", keys.is_scorable("body"))
    latest = latest_versions(scored.drop("body", "terms")).filter("scorable").drop("scorable")
    return heads.decisions(latest, pos_threshold, neg_threshold)


def scored_comments(comments: DataFrame, model: heads.SentimentModel,
                    pos_threshold: float = config.POSITIVE_THRESHOLD,
                    neg_threshold: float = config.NEGATIVE_THRESHOLD) -> DataFrame:
    """The scored table: one row per scored comment id, without text."""
    return _scored_columns(probabilities(comments, model, pos_threshold, neg_threshold), "pos", "neg")


SCORED_KEYS = ("id", "link_id", "created_utc", "author_flair_text", "c_score", "gilded")


def _scored_columns(latest: DataFrame, *decided: str) -> DataFrame:
    return latest.withColumns({"link_id": keys.story_key("link_id"), "c_score": F.col("score")}).select(
        *SCORED_KEYS, *decided)


def scored_by_all(comments: DataFrame, models: dict[str, heads.SentimentModel]) -> DataFrame:
    """The scored table under several models: for each name a struct of its ``pos`` and ``neg``."""
    rows = text.with_terms(comments.select(*corpus.SCORING_COLUMNS))
    for name, model in models.items():
        decided = heads.decisions(heads.score_probabilities(rows, model))
        rows = decided.withColumn(name, F.struct("pos", "neg")).drop("prob_pos", "prob_neg", "pos", "neg")
    latest = latest_versions(rows.withColumn("scorable", keys.is_scorable("body")).drop("body", "terms"))
    return _scored_columns(latest.filter("scorable"), *models)


def score(spark: SparkSession, base_dir: str, model_path: str, scored_path: str,
          overwrite: bool = False, pos_threshold: float = config.POSITIVE_THRESHOLD,
          neg_threshold: float = config.NEGATIVE_THRESHOLD) -> DataFrame:
    """Score the corpus with a saved model and write the scored table as Parquet."""
    model = heads.SentimentModel.load(model_path)
    comments = Inputs.load(spark, base_dir).comments
    mode = "overwrite" if overwrite else "errorifexists"
    scored_comments(comments, model, pos_threshold, neg_threshold).write.mode(mode).parquet(scored_path)
    return spark.read.parquet(scored_path)


# --------------------------------------------------------------- reporting


def report(spark: SparkSession, base_dir: str, scored_path: str, report_dir: str,
           overwrite: bool = False) -> DataFrame:
    """Write the six share reports as single-file CSV folders; return the long table."""
    return write_reports(spark.read.parquet(scored_path), Inputs.load(spark, base_dir).submissions,
                         report_dir, overwrite)


def write_reports(scored: DataFrame, submissions: DataFrame, report_dir: str,
                  overwrite: bool = False) -> DataFrame:
    """The six reports of a scored table, each written as a single-file CSV folder.

    All six come from one pass over the scored table (see ``report_suite``);
    the long result is kept in memory while the six small files are written.
    """
    stories = reports.latest_stories(submissions)
    suite = heads.persist(reports.report_suite(scored, stories))
    for name in reports.REPORT_ORDER:
        part = reports.suite_part(suite, name)
        report_csv.write_single_csv(part, os.path.join(report_dir, name), overwrite=overwrite,
                                    sort_by=("day",) if name == "day" else None)
    return suite


def end_to_end(spark: SparkSession, base_dir: str, out_dir: str, seed: int = DEFAULT_SEED,
               overwrite: bool = False) -> DataFrame:
    """Train, score and report in sequence; return the title report."""
    model_path = os.path.join(out_dir, "model")
    scored_path = os.path.join(out_dir, "scored")
    report_dir = os.path.join(out_dir, "reports")
    train(spark, base_dir, model_path, seed, overwrite)
    score(spark, base_dir, model_path, scored_path, overwrite)
    suite = report(spark, base_dir, scored_path, report_dir, overwrite)
    return reports.suite_part(suite, "title")
