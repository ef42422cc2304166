"""URL verdicts: the longest matching rule, else logistic regression on character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

# Labelled URLs the model learns from at most; the table is small by design.
SAMPLE = 20_000

GRAM_CHARS, BUCKETS = 4, 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/en/``, that covers the host and begins the path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at = rule.index("/")
        covers = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _grams(df: DataFrame) -> DataFrame:
    """Add the character n-grams of ^host and path$, marked by the part they come from."""
    def of(part: Column, mark: str) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - (GRAM_CHARS - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(GRAM_CHARS))))

    return df.withColumn("_grams", F.concat(of(F.concat(F.lit("^"), "host"), "h:"), of(F.concat("path", F.lit("$")), "p:")))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Learn from labelled URLs: host, path and verdict (allow or block).

    Uses at most ``sample`` of them, drawn by a digest. Both verdicts weigh the
    same, however many rows each has; repeated rows count each time. Returns
    None unless both verdicts occur.
    """
    drawn = _grams(labelled.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(sample).select(
        "host", "path", (F.col("verdict") == "allow").cast("double").alias("label")).where("label IS NOT NULL")).cache()
    try:
        counts = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
        if len(counts) < 2:
            return None
        weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
        return Pipeline(stages=[
            HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True),
            LogisticRegression(featuresCol="_features", weightCol="_weight", regParam=0.01, maxIter=30,
                               rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction"),
        ]).fit(drawn.withColumn("_weight", weight))
    finally:
        drawn.unpersist()


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Judge every row's ``url``: adds host, path, rule, allow_score and verdict.

    A rule decides where one matches. Elsewhere the model does, which learns
    from ``labelled`` (host, path, verdict), or else from the URLs of ``pages``
    that rules decide. Without a model such URLs are allowed. Columns of
    ``pages`` with the names added are replaced.
    """
    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    split = pages.withColumns({"host": host, "path": path})
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = ruled.where("rule IS NOT NULL").select("host", "path", verdicts[F.col("rule")].alias("verdict"))
    model = fit(known if labelled is None else labelled)
    if model is None:
        scored = ruled.withColumn("allow_score", F.lit(1.0))
    else:
        scored = model.transform(_grams(ruled)).withColumn(
            "allow_score", vector_to_array("_probability")[1]).drop(
            "_grams", "_features", "_raw", "_probability", "_prediction")
    by_model = F.when(F.col("allow_score") >= 0.5, "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], by_model))
