"""The two sentiment heads: fitting, cross-validation, evaluation, scoring, storage.

Each head is an MLlib logistic regression on 0/1 vocabulary-term presence:
the positive head learns stance 1 against the rest, the negative head stance
-1 against the rest. Training data, gradients and scoring stay distributed;
only the vocabulary, the coefficients and the metrics reach the driver.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.config import (
    MAX_ITER,
    NEGATIVE_THRESHOLD,
    NUM_FOLDS,
    POSITIVE_THRESHOLD,
    REG_PARAM,
    TOLERANCE,
)
from forumtone.functions import keys

HEADS = ("positive", "negative")
TARGETS = {"positive": "pos_target", "negative": "neg_target"}
THRESHOLDS = {"positive": POSITIVE_THRESHOLD, "negative": NEGATIVE_THRESHOLD}


def logistic_regression(reg_param: float = REG_PARAM, max_iter: int = MAX_ITER,
                        tol: float = TOLERANCE, label_col: str = "label",
                        features_col: str = "features") -> LogisticRegression:
    """L2-penalised logistic regression on standardized features with intercept.

    Minimises mean log loss + reg_param/2 * sum((sigma_j * w_j)^2); features
    with zero variance get coefficient 0.
    """
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, tol=tol, fitIntercept=True, standardization=True)


def fit_head(train: DataFrame, target: str, reg_param: float = REG_PARAM,
             max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> LogisticRegressionModel:
    """Fit one head on rows with a ``features`` vector and a 0/1 ``target`` column."""
    data = train.select("features", F.col(target).cast("double").alias("label"))
    return logistic_regression(reg_param, max_iter, tol).fit(data)


def class_one_probability(model: LogisticRegressionModel, df: DataFrame, out: str) -> DataFrame:
    """Add the model's class-1 probability of each row's ``features`` as ``out``."""
    tmp = f"__{out}_vec"
    m = model.copy()
    m.setProbabilityCol(tmp).setRawPredictionCol("").setPredictionCol("")
    return m.transform(df).withColumn(out, keys.class_one_probability(tmp)).drop(tmp)


def area_under_roc(scored: DataFrame, score_col: str, label_col: str,
                   counts: tuple[int, int] | None = None) -> tuple[int, int, float | None]:
    """(rows, positives, AUC) of ``score_col`` against a 0/1 label; tied scores count half.

    AUC is None when only one class is present. MLlib's evaluator with no
    down-sampling sorts scores distributedly and integrates the exact ROC curve.
    ``counts`` (rows, positives), when already known, saves one pass.
    """
    if counts is None:
        row = scored.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col(label_col).cast("long")).alias("p")).first()
        counts = (int(row["n"]), int(row["p"] or 0))
    n, p = counts
    if p == 0 or p == n:
        return n, p, None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score_col).cast("double").alias(score_col),
                         F.col(label_col).cast("double").alias(label_col))
    return n, p, float(evaluator.evaluate(data))


@dataclass
class FoldResult:
    head: str
    reg_param: float
    fold: int
    held_rows: int
    auc: float | None


def fold_class_counts(train: DataFrame, target: str, fold_col: str = "fold") -> dict[int, tuple[int, int]]:
    """Per fold: (rows, rows with target 1), in one aggregation."""
    rows = train.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col(target).cast("long")).alias("p")).collect()
    return {int(r[fold_col]): (int(r["n"]), int(r["p"] or 0)) for r in rows}


def cross_validate_many(head_targets, train: DataFrame, reg_params=(REG_PARAM,),
                        num_folds: int = NUM_FOLDS, fold_col: str = "fold",
                        max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                        parallelism: int | None = None) -> list[FoldResult]:
    """Cross-validate several heads on the same folds, all fits in one pool."""
    counts = {target: fold_class_counts(train, target, fold_col) for _, target in head_targets}
    tasks = [(head, target, float(reg), k) for head, target in head_targets
             for reg in reg_params for k in range(num_folds)]

    def run(task):
        head, target, reg, k = task
        per_fold = counts[target]
        held_n, held_p = per_fold.get(k, (0, 0))
        if held_p == 0 or held_p == held_n:
            return FoldResult(head, reg, k, held_n, None)
        model = fit_head(train.filter(F.col(fold_col) != k), target, reg, max_iter, tol)
        held = train.filter(F.col(fold_col) == k).select("features", target)
        scored = class_one_probability(model, held, "score")
        n, _, auc = area_under_roc(scored, "score", target, (held_n, held_p))
        return FoldResult(head, reg, k, n, auc)

    workers = parallelism or max(1, min(len(tasks), 8))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(run, tasks))


def mean_auc(results: list[FoldResult]) -> float | None:
    values = [r.auc for r in results if r.auc is not None]
    return sum(values) / len(values) if values else None


def choose_penalty(results: list[FoldResult], reg_params) -> tuple[float, dict[float, float | None]]:
    """Highest mean held-fold AUC, the first in grid order on ties."""
    means = {float(r): mean_auc([x for x in results if x.reg_param == float(r)]) for r in reg_params}
    best, best_value = float(reg_params[0]), None
    for r in reg_params:
        value = means[float(r)]
        if value is not None and (best_value is None or value > best_value):
            best, best_value = float(r), value
    return best, means


FOLD_SCHEMA = T.StructType([
    T.StructField("head", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("held_rows", T.LongType()),
    T.StructField("auc", T.DoubleType()),
])


def fold_results_frame(spark: SparkSession, results: list[FoldResult]) -> DataFrame:
    rows = [(r.head, r.reg_param, r.fold, r.held_rows, r.auc) for r in results]
    return spark.createDataFrame(rows, FOLD_SCHEMA)


@dataclass
class SentimentModel:
    """The shared vocabulary and both heads, with their training figures."""

    vectorizer: CountVectorizerModel
    positive: LogisticRegressionModel
    negative: LogisticRegressionModel
    summary: list[dict] = field(default_factory=list)
    tuning: list[FoldResult] = field(default_factory=list)

    def head(self, name: str) -> LogisticRegressionModel:
        return self.positive if name == "positive" else self.negative

    # Storage layout: one folder per part, a JSON summary, and a marker written
    # last so that a half-written model is never loaded.
    def save(self, path: str, overwrite: bool = False, spark: SparkSession | None = None) -> None:
        spark = spark or SparkSession.getActiveSession()
        if _exists(spark, path) and not overwrite:
            raise FileExistsError(f"model folder exists: {path}")
        _mark(spark, path, "being written")
        for name, part in (("vocabulary", self.vectorizer), ("positive", self.positive),
                           ("negative", self.negative)):
            writer = part.write()
            if overwrite:
                writer = writer.overwrite()
            writer.save(os.path.join(path, name))
        mode = "overwrite" if overwrite else "errorifexists"
        fold_results_frame(spark, self.tuning).coalesce(1).write.mode(mode).parquet(
            os.path.join(path, "tuning"))
        summary = spark.createDataFrame([(json.dumps(self.summary),)], "summary STRING")
        summary.coalesce(1).write.mode(mode).text(os.path.join(path, "summary"))
        _mark(spark, path, "complete")

    @classmethod
    def load(cls, path: str, spark: SparkSession | None = None) -> "SentimentModel":
        spark = spark or SparkSession.getActiveSession()
        if not cls.is_complete(path, spark):
            raise ValueError(f"no complete model in {path}")
        vectorizer = CountVectorizerModel.load(os.path.join(path, "vocabulary"))
        positive = LogisticRegressionModel.load(os.path.join(path, "positive"))
        negative = LogisticRegressionModel.load(os.path.join(path, "negative"))
        summary = json.loads(spark.read.text(os.path.join(path, "summary")).first()[0])
        tuning = [FoldResult(r["head"], r["reg_param"], r["fold"], r["held_rows"], r["auc"])
                  for r in spark.read.parquet(os.path.join(path, "tuning")).collect()]
        return cls(vectorizer, positive, negative, summary, tuning)

    @staticmethod
    def is_complete(path: str, spark: SparkSession | None = None) -> bool:
        """Whether the last save into ``path`` ended."""
        spark = spark or SparkSession.getActiveSession()
        marker = os.path.join(path, "state")
        if not _exists(spark, os.path.join(marker, "_SUCCESS")):
            return False
        return [r[0] for r in spark.read.text(marker).collect()] == ["complete"]


def _mark(spark: SparkSession, path: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state STRING").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "state"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    return _exists(spark, path)


def score_probabilities(terms: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``prob_pos`` and ``prob_neg`` to rows with a ``terms`` array.

    Vectorizing and both heads are narrow transforms: no shuffle, the
    vocabulary and coefficients are shipped to the tasks. A row without any
    vocabulary term gets the intercept-only probability.
    """
    vec = model.vectorizer.copy()
    vec.setInputCol("terms").setOutputCol("features")
    feats = vec.transform(terms.withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    feats = class_one_probability(model.positive, feats, "prob_pos")
    feats = class_one_probability(model.negative, feats, "prob_neg")
    return feats.drop("features")


def decisions(scored: DataFrame, pos_threshold: float = POSITIVE_THRESHOLD,
              neg_threshold: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Add 0/1 ``pos`` and ``neg``: probability strictly above each threshold."""
    return (scored.withColumn("pos", keys.decide("prob_pos", pos_threshold))
                  .withColumn("neg", keys.decide("prob_neg", neg_threshold)))


def coefficient_table(spark: SparkSession, model: SentimentModel, head: str) -> DataFrame:
    """One row per vocabulary term with its coefficient, and one NULL-term row
    with the intercept. Model-sized, so built on the driver."""
    lr = model.head(head)
    vocab = model.vectorizer.vocabulary
    coefs = lr.coefficients.toArray().tolist()
    rows = [(t, float(w)) for t, w in zip(vocab, coefs)]
    rows.append((None, float(lr.intercept)))
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def sized_for_training(df: DataFrame) -> DataFrame:
    """Spread a training frame evenly, one partition per core of the cluster.

    Each optimizer iteration is one distributed aggregation over it.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused training frame in memory, spilling to disk; lost blocks are
    recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
