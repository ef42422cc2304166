"""The shared vocabulary and 0/1 term-presence features."""

from __future__ import annotations

from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.config import MAX_VOCABULARY, MIN_DOC_FREQ
from forumtone.operators.corpus import document_frequency


def fit_vocabulary(docs: DataFrame, terms_col: str = "terms", min_docs: int = MIN_DOC_FREQ,
                   max_terms: int = MAX_VOCABULARY) -> DataFrame:
    """Terms held by at least ``min_docs`` rows, at most ``max_terms`` of them.

    Repeated rows count separately. When more terms qualify, the most frequent
    stay, ties broken by term, so the result is repeatable. The cap bounds the
    vocabulary, which is what makes it safe to ship to every task.
    """
    counts = document_frequency(docs, terms_col, min_docs)
    return counts.orderBy(F.desc("doc_freq"), F.asc("term")).limit(max_terms)


def vectorizer(vocabulary: DataFrame, input_col: str = "terms",
               output_col: str = "features") -> CountVectorizerModel:
    """A binary CountVectorizerModel over a vocabulary table.

    The vocabulary is collected to the driver: its size is bounded by the cap
    of ``fit_vocabulary``, like the coefficients of the heads. It goes back to
    the JVM as a whole: ``from_vocabulary`` hands over one term at a time,
    which takes 20 seconds for a full vocabulary.
    """
    terms = [r["term"] for r in vocabulary.select("term").orderBy("term").collect()]
    if not terms:
        raise ValueError("the vocabulary is empty")
    sc = vocabulary.sparkSession.sparkContext
    strings = sc._gateway.new_array(sc._jvm.java.lang.String, 0)
    model = CountVectorizerModel._create_from_java_class(
        "org.apache.spark.ml.feature.CountVectorizerModel",
        sc._jvm.java.util.Arrays.copyOf(_py2java(sc, tuple(terms)), len(terms), strings.getClass()))
    model._set(vocabSize=len(terms))
    return model.setInputCol(input_col).setOutputCol(output_col).setBinary(True)


def term_presence(docs: DataFrame, vocabulary: DataFrame, key: str,
                  terms_col: str = "terms") -> DataFrame:
    """(key, term) pairs of the vocabulary terms present in each row.

    Pairs are distinct if ``key`` is. The vocabulary side is broadcast: its row count is capped by
    ``fit_vocabulary``.
    """
    exploded = docs.select(key, F.explode(F.array_distinct(terms_col)).alias("term"))
    vocab = F.broadcast(vocabulary.select("term"))
    return exploded.join(vocab, "term", "left_semi").select(key, "term")


def present_terms(docs: DataFrame, vectorizer: CountVectorizerModel, output_col: str = "present") -> DataFrame:
    """Add the ascending numbers of the vocabulary terms that each row's ``terms`` hold; none for NULL."""
    vec = vectorizer.copy()
    vec.setInputCol("__terms").setOutputCol("__features")
    terms = F.coalesce("terms", F.array().cast("array<string>"))
    return (vec.transform(docs.withColumn("__terms", terms))
            .withColumn(output_col, F.unwrap_udt("__features")["indices"]).drop("__terms", "__features"))
