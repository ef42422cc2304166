"""Label tables: the labelled join, targets, vocabulary, features, splits and checks.

Each function takes the folder holding the input tables. The SQL constants
state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.config import DEFAULT_SEED, NUM_FOLDS
from forumtone.operators import corpus, labels, splits, vocabulary
from forumtone.plans import jobs
from forumtone.plans.corpus_queries import LATEST_COMMENT_VERSIONS_SQL
from forumtone.plans.text_queries import terms_cte
from forumtone.session import fresh_work_folder
from forumtone.sources.tables import Inputs, read_table

# Leading and trailing white space removed before a stance code is read.
_TRIM_SQL = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

LABELLED_COMMENT_JOIN_SQL = "WITH latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """)
SELECT l.input_id, l.label_leader, c.body
FROM stance_labels l JOIN latest c ON l.input_id = c.id
"""

_TARGETS_CTE = "latest AS (" + LATEST_COMMENT_VERSIONS_SQL + """),
coded AS (
  SELECT l.input_id, c.body, """ + _TRIM_SQL.format(c="l.label_leader") + """ AS code
  FROM stance_labels l JOIN latest c ON l.input_id = c.id),
targets AS (
  SELECT input_id, body, CAST(code AS INTEGER) AS stance,
         CAST(code = '1' AS INTEGER) AS pos_target, CAST(code = '-1' AS INTEGER) AS neg_target
  FROM coded WHERE code IN ('1', '0', '-1', '-99'))
"""

STANCE_TARGETS_SQL = "WITH " + _TARGETS_CTE + \
    "SELECT input_id, stance, pos_target, neg_target FROM targets"

# Labelled rows numbered, so that repeated label rows count separately.
_LABELLED_TERMS_CTE = _TARGETS_CTE + """,
numbered AS (SELECT row_number() OVER () AS rid, input_id, body FROM targets), """ + \
    terms_cte("numbered", "rid, input_id") + """,
vocab AS (
  SELECT term, count(*) AS doc_freq
  FROM (SELECT DISTINCT rid, unnest(terms) AS term FROM terms)
  GROUP BY term HAVING count(*) >= 10
  ORDER BY doc_freq DESC, term LIMIT 262144)
"""

LABEL_VOCABULARY_SQL = "WITH " + _LABELLED_TERMS_CTE + "SELECT term, doc_freq FROM vocab"

LABELLED_FEATURE_PRESENCE_SQL = "WITH " + _LABELLED_TERMS_CTE + """,
presence AS (SELECT DISTINCT input_id, unnest(terms) AS term FROM terms)
SELECT p.input_id, p.term FROM presence p JOIN vocab v ON p.term = v.term
"""

CORPUS_FEATURE_PRESENCE_SQL = "WITH " + _LABELLED_TERMS_CTE + """,
kept AS (
  SELECT * FROM latest
  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s')),
""" + terms_cte("kept", "id", "corpus_") + """,
presence AS (SELECT DISTINCT id, unnest(terms) AS term FROM corpus_terms)
SELECT p.id, p.term FROM presence p JOIN vocab v ON p.term = v.term
"""

SEEDED_TRAIN_TEST_SPLIT_SQL = "WITH " + _TARGETS_CTE + """
SELECT input_id,
       CASE WHEN CAST('0x' || substr(md5('split:42:' || input_id), 1, 8) AS BIGINT) % 2 = 0
            THEN 'train' ELSE 'test' END AS half
FROM targets
"""

CV_FOLD_ASSIGNMENT_SQL = "WITH " + _TARGETS_CTE + """
SELECT input_id, CAST(CAST('0x' || substr(md5('fold:42:' || input_id), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
FROM targets
WHERE CAST('0x' || substr(md5('split:42:' || input_id), 1, 8) AS BIGINT) % 2 = 0
"""

ORPHAN_LABELS_SQL = """
SELECT l.input_id, l.label_leader,
       """ + _TRIM_SQL.format(c="l.input_id") + """ IN (SELECT id FROM forum_comments) AS trimmed_match
FROM stance_labels l
WHERE l.input_id NOT IN (SELECT id FROM forum_comments)
"""

CONFLICTING_LABEL_IDS_SQL = """
WITH stacked AS (
  SELECT input_id, 'label_party_a' AS label_column, label_party_a AS value FROM stance_labels
  UNION ALL SELECT input_id, 'label_party_b', label_party_b FROM stance_labels
  UNION ALL SELECT input_id, 'label_leader', label_leader FROM stance_labels),
grouped AS (
  SELECT input_id, label_column, count(*) AS label_rows,
         list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))) AS label_values,
         bool_or(value IS NULL) AS has_null
  FROM stacked GROUP BY input_id, label_column)
SELECT input_id, label_column, label_rows, coalesce(label_values, []) AS label_values, has_null
FROM grouped
WHERE len(coalesce(label_values, [])) + CAST(has_null AS INTEGER) > 1
"""

VALIDATE_STANCE_LABELS_SQL = """
SELECT input_id, label_leader,
  CASE WHEN input_id NOT IN (SELECT id FROM forum_comments) THEN 'no_comment'
       WHEN label_leader IS NULL OR """ + _TRIM_SQL.format(c="label_leader") + """ = '' THEN 'null_code'
       ELSE 'unknown_code' END AS reason
FROM stance_labels
WHERE input_id NOT IN (SELECT id FROM forum_comments)
   OR label_leader IS NULL
   OR """ + _TRIM_SQL.format(c="label_leader") + """ NOT IN ('1', '0', '-1', '-99')
"""

STANCE_CODE_COUNTS_SQL = """
SELECT 'label_party_a' AS label_column, label_party_a AS code, count(*) AS rows FROM stance_labels GROUP BY 2
UNION ALL SELECT 'label_party_b', label_party_b, count(*) FROM stance_labels GROUP BY 2
UNION ALL SELECT 'label_leader', label_leader, count(*) FROM stance_labels GROUP BY 2
"""


LABEL_AGREEMENT_BY_COLUMN_SQL = """
WITH stacked AS (
  SELECT input_id, 'label_party_a' AS label_column, label_party_a AS value FROM stance_labels
  UNION ALL SELECT input_id, 'label_party_b', label_party_b FROM stance_labels
  UNION ALL SELECT input_id, 'label_leader', label_leader FROM stance_labels),
per_id AS (
  SELECT input_id, label_column, count(*) AS n_rows,
         count(DISTINCT coalesce(value, chr(0) || 'null')) AS distinct_values
  FROM stacked GROUP BY input_id, label_column)
SELECT label_column, count(*) AS repeated_ids,
       sum(CASE WHEN distinct_values = 1 THEN 1 ELSE 0 END) AS agreeing_ids,
       sum(CASE WHEN distinct_values = 1 THEN 1 ELSE 0 END) / count(*) AS agreement_share
FROM per_id WHERE n_rows > 1 GROUP BY label_column
"""


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs.load(spark, base_dir)


def labelled_comment_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label row matching a comment id exactly, with that comment's latest body."""
    inputs = _inputs(spark, base_dir)
    return labels.labelled_comments(inputs.labels, inputs.comments)


def stance_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid stances with the 0/1 targets of both heads; repeats stay."""
    inputs = _inputs(spark, base_dir)
    targets = labels.stance_targets(labels.labelled_comments(inputs.labels, inputs.comments))
    return targets.select("input_id", "stance", "pos_target", "neg_target")


def label_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms present in at least 10 labelled rows, at most 262,144 of them."""
    data = jobs.labelled_terms(_inputs(spark, base_dir))
    return vocabulary.fit_vocabulary(data)


def labelled_feature_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (input_id, vocabulary term) pairs of the labelled comments."""
    data = jobs.labelled_terms(_inputs(spark, base_dir)).persist()
    vocab = vocabulary.fit_vocabulary(data)
    return vocabulary.term_presence(data.dropDuplicates(["input_id"]), vocab, "input_id")


def corpus_feature_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (id, vocabulary term) pairs of the comments to score."""
    inputs = _inputs(spark, base_dir)
    vocab = vocabulary.fit_vocabulary(jobs.labelled_terms(inputs))
    terms = corpus.scoring_terms(inputs.comments).select("id", "terms")
    return vocabulary.term_presence(terms, vocab, "id")


def seeded_train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train or test half of every labelled row, a seeded function of the id."""
    targets = stance_targets(spark, base_dir)
    return targets.select("input_id", splits.train_test_half("input_id", seed).alias("half"))


def cv_fold_assignment(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                       num_folds: int = NUM_FOLDS) -> DataFrame:
    """Fold of every train-half labelled row, seeded and salted apart from the split."""
    targets = stance_targets(spark, base_dir)
    train = targets.filter(splits.train_test_half("input_id", seed) == "train")
    return train.select("input_id", splits.fold_of("input_id", seed, num_folds).alias("fold"))


def orphan_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows pointing at no comment, flagged when trimming the id would match."""
    inputs = _inputs(spark, base_dir)
    return labels.orphan_labels(inputs.labels, inputs.comments)


def conflicting_label_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids labelled more than once whose rows disagree in a label column."""
    return labels.conflicting_label_ids(read_table(spark, base_dir, "stance_labels"))


def validate_stance_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label rows unusable for training, with the first failing reason.

    Passing rows, with the trimmed code as an integer, are written to a valid
    labels table and failing rows to a quarantine table, in a fresh folder
    under the checkpoint root; the quarantine table is returned.
    """
    inputs = _inputs(spark, base_dir)
    checked = labels.label_rejection_reason(inputs.comments.select("id"), inputs.labels)
    folder = fresh_work_folder(spark, "validated-labels")
    checked = checked.persist()
    (checked.filter(F.col("reason").isNull()).drop("reason")
     .write.parquet(folder + "/valid"))
    (checked.filter(F.col("reason").isNotNull())
     .select("input_id", "label_leader", "reason").write.parquet(folder + "/quarantine"))
    checked.unpersist()
    return spark.read.parquet(folder + "/quarantine")


def label_agreement_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often ids labelled more than once agree, per label column."""
    return labels.label_agreement(read_table(spark, base_dir, "stance_labels"))


def stance_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored code of each label column, NULL a code of its own."""
    return labels.stance_code_counts(read_table(spark, base_dir, "stance_labels"))
