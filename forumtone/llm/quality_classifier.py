"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Labelled documents the classifier learns from at most: enough for stable
# covariances, and a bound on what is broadcast and collected.
SAMPLE = 20_000

_DIGIT, _UPPER, _LOWER = slice(48, 58), slice(65, 91), slice(97, 123)


def statistics(text: bytes) -> list[float]:
    """Statistics of one text, on log scales where they spread like a bell curve."""
    words, of = text.split(), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = len(words), max(len(text), 1)
    letters = of[_UPPER].sum() + of[_LOWER].sum()
    marks = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()
    ends = of[ord(".")] + of[ord(",")]
    rare = lambda count, total: np.log(count / max(total, 1) + 0.01)
    return [
        np.log1p(n),
        np.log(size / max(n, 1)),
        np.log1p(len(set(words))) / np.log(n + 2),
        rare(sum(map(operator.eq, words, words[1:])), n),
        rare(of[_UPPER].sum(), letters),
        rare(marks - ends, size),
        rare(ends, n),
        rare(of[_DIGIT].sum(), size),
    ]


@dataclass(frozen=True)
class Classifier:
    """Per class: mean, inverse Cholesky factor of the covariance, and a log constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        away = np.einsum("kij,nkj->nki", self.factors, rows[:, None, :] - self.means)
        density = self.constants - 0.5 * (away ** 2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> Classifier | None:
    """Fit both classes; their covariances shrink towards the pooled diagonal.

    Returns None if a class has no rows.
    """
    groups = [rows[labels == k] for k in (0, 1)]
    if not all(map(len, groups)):
        return None
    centred = [g - g.mean(axis=0) for g in groups]
    pooled = np.diag((np.concatenate(centred) ** 2).mean(axis=0) + 1e-6)
    factors, constants = [], []
    for g, c in zip(groups, centred):
        root = np.linalg.cholesky((1 - shrinkage) * c.T @ c / len(g) + shrinkage * pooled)
        factors.append(np.linalg.inv(root))
        constants.append(np.log(len(g) / len(rows)) - np.log(np.diag(root)).sum())
    return Classifier(np.array([g.mean(axis=0) for g in groups]), np.array(factors), np.array(constants))


def _texts(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select(*names, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and their documents' texts.

    At most ``sample`` labelled rows are used, drawn by a digest of the id.
    Rows with a null label are left out.
    """
    drawn = labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))], ["quality", "rows"])

    learnt = _texts(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "quality").mapInArrow(
        run, "quality int, rows array<double>").toPandas()
    if not len(learnt):
        return None
    return fit_discriminant(np.stack(learnt["rows"]), learnt["quality"].to_numpy())


def score(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Add ``score``, the probability that a text's quality is 1, to ``docs``.

    Only the text counts; a null one counts as empty. Without a model (no
    labels, or of one class only) every score is 1, so nothing is rejected.
    """
    if model is None:
        return docs.withColumn("score", F.lit(1.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics((text or "").encode()) for text in batch.column("text").to_pylist()]
            scores = model.scores(np.array(rows)) if rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    names = [name for name in docs.columns if name != "score"]
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(*names).mapInArrow(run, f"{schema}, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is likelier 1 than 0, with all their columns."""
    scored = score(docs.withColumnRenamed("score", "_score"), fit(docs, labels))
    return scored.where("score >= 0.5").drop("score").withColumnRenamed("_score", "score").select(*docs.columns)
