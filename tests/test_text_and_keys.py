"""Tokenizer, term bags and key expressions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.functions import keys, text
from forumtone.operators.labels import stance_code
from forumtone.operators.versions import latest_versions

# Made-up comment bodies covering links, marks, scripts, blanks and NULL.
TOKEN_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don't", "stop"]),
    ("See [the docs](http://x.y/z) at https://example.com/a?b now.",
     ["see", "the", "docs", "at", "now", "."]),
    ("A\n\tB\r\nC", ["a", "b", "c"]),
    ("--- ...", [".", ".", "."]),
    ("12:30 pm", ["12:30", "pm"]),
    ("?!", ["?", "!"]),
    ("Καλημέρα κόσμε", ["καλημέρα", "κόσμε"]),
    ("Привет, мир", ["привет", ",", "мир"]),
    (" x ", ["x"]),
    ("", []),
    ("\U0001F600", []),
    (None, None),
]


@pytest.fixture(scope="module")
def bodies(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("body", T.StringType())])
    return spark.createDataFrame([(i, b) for i, (b, _) in enumerate(TOKEN_CASES)], schema)


def test_tokens(bodies):
    got = {r.n: r.t for r in bodies.select("n", text.tokens("body").alias("t")).collect()}
    for i, (body, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, body


def test_ngram_columns_never_cross_clause_marks(spark):
    df = spark.createDataFrame([("a", "Good, bad movie. Really good movie")], "id string, body string")
    row = text.with_ngram_columns(df).collect()[0]
    assert row.cleaned == "good , bad movie . really good movie"
    assert row.unigrams == ["good", "bad", "movie", "really", "good", "movie"]
    assert row.bigrams == ["bad_movie", "really_good", "good_movie"]
    assert row.trigrams == ["really_good_movie"]


def test_term_bag_order_and_null(spark):
    df = spark.createDataFrame([("a", "x y z"), ("b", None), ("c", "!")], "id string, body string")
    got = {r.id: r.terms for r in text.with_terms(df).collect()}
    assert got["a"] == ["x", "y", "z", "x_y", "y_z", "x_y_z"]
    assert got["b"] is None
    assert got["c"] == []


def test_long_repeated_text_is_processed_whole(spark):
    body = "\n".join(["same line again"] * 3000)
    df = spark.createDataFrame([("a", body)], "id string, body string")
    row = text.with_ngram_columns(df).collect()[0]
    assert len(row.unigrams) == 9000
    assert len(row.bigrams) == 8999
    assert len(row.trigrams) == 8998


def test_story_key_and_day(spark):
    df = spark.createDataFrame(
        [("t3_abc123", 1514764799), ("t3", 1514764800), (None, 0)], "link_id string, t long")
    got = df.select(keys.story_key("link_id").alias("s"), keys.utc_day("t").alias("d")).collect()
    assert [r.s for r in got] == ["abc123", "", None]
    assert [r.d for r in got] == [datetime.date(2017, 12, 31), datetime.date(2018, 1, 1),
                                  datetime.date(1970, 1, 1)]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1514764800 - 1,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(keys.utc_day("t")).first()[0] == datetime.date(2017, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scoring_filter(spark):
    # Made-up bodies: a quote, sarcasm marks, and near misses.
    rows = [("&gt; quoted", "quote"), ("yeah right /s", "sarcasm"), ("and/so on", "sarcasm"),
            ("/S shouting", None), ("> literal", None), (None, "null_body"), ("plain", None)]
    df = spark.createDataFrame(rows, "body string, want string")
    for r in df.select("want", keys.exclusion_reason("body").alias("got"),
                       keys.is_scorable("body").alias("ok")).collect():
        assert r.got == r.want
        assert r.ok == (r.want is None)


def test_state_match_is_exact(spark):
    flairs = [("Ohio", True), ("ohio", False), (" Ohio", False), ("Ohio ", False), ("OH", False),
              ("District of Columbia", True), ("Puerto Rico", False), (None, False), ("", False)]
    df = spark.createDataFrame(flairs, "f string, want boolean")
    for r in df.select("want", keys.is_state("f").alias("got")).collect():
        assert r.got == r.want


def test_stance_codes(spark):
    codes = [("1", 1), ("0", 0), (" -1", -1), ("-99", -99), ("1.0", None), ("+1", None),
             ("?", None), ("x", None), ("", None), (None, None)]
    df = spark.createDataFrame(codes, "c string, want int")
    for r in df.select("want", stance_code("c").alias("got")).collect():
        assert r.got == r.want


def test_sqrt_index_null_below_zero(spark):
    df = spark.createDataFrame([(0.9,), (0.75,), (0.97,), (None,)], "s double")
    got = [r[0] for r in df.select(keys.sqrt_index("s", 0.95, 0.75)).collect()]
    assert got[0] == pytest.approx(1 - 0.25 ** 0.5)
    assert got[1] == pytest.approx(0.0)
    assert got[2] is None and got[3] is None


def test_latest_versions_picks_greatest_crawl(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 5, "only"),
            (None, 3, "no id"), ("c", 7, None), ("c", 4, "older")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    got = {r.id: (r.retrieved_on, r.body) for r in latest_versions(df).collect()}
    assert got == {"a": (2, "new"), "b": (5, "only"), None: (3, "no id"), "c": (7, None)}
    assert latest_versions(df).count() == 4


def test_tokens_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a", "x")], "id string, body string")
    plan = text.with_terms(df).select(F.size("terms"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_empty_term_groups_can_stay(spark):
    texts = ["", "one", "one two", None]
    rows = text.with_terms(spark.createDataFrame([(t,) for t in texts], "body string"), keep_empty=True).collect()
    assert [r.terms for r in rows] == [["", "", ""], ["one", "", ""], ["one", "two", "one_two", ""], None]


def test_trigrams_are_built_from_the_bigrams(spark):
    df = spark.createDataFrame([("a", "x y z")], "id string, body string")
    plan = text.with_terms(df).select("terms")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("zip_with(") == 2
