"""Each query with a SQL statement of its result equals DuckDB over the same tables.

Run on the sf0.01 tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, duck_views, spark_rows, table_dir
from forumtone.plans import corpus_queries as cq
from forumtone.plans import discussion_queries as dq
from forumtone.plans import label_queries as lq
from forumtone.plans import merge_queries as mq
from forumtone.plans import report_queries as rq
from forumtone.plans import text_queries as tq

CASES = {
    "comment_tokens": (tq.comment_tokens, tq.COMMENT_TOKENS_SQL),
    "comment_term_bags": (tq.comment_term_bags, tq.COMMENT_TERM_BAGS_SQL),
    "latest_comment_versions": (cq.latest_comment_versions, cq.LATEST_COMMENT_VERSIONS_SQL),
    "latest_story_versions": (cq.latest_story_versions, cq.LATEST_STORY_VERSIONS_SQL),
    "scoring_frame": (cq.scoring_frame, cq.SCORING_FRAME_SQL),
    "scoring_exclusions": (cq.scoring_exclusions, cq.SCORING_EXCLUSIONS_SQL),
    "corpus_term_document_frequency": (cq.corpus_term_document_frequency,
                                       cq.CORPUS_TERM_DOCUMENT_FREQUENCY_SQL),
    "orphan_comments_by_story": (cq.orphan_comments_by_story, cq.ORPHAN_COMMENTS_BY_STORY_SQL),
    "state_flair_coverage": (cq.state_flair_coverage, cq.STATE_FLAIR_COVERAGE_SQL),
    "exact_repeat_counts": (cq.exact_repeat_counts, cq.EXACT_REPEAT_COUNTS_SQL),
    "validate_comment_records": (cq.validate_comment_records, cq.VALIDATE_COMMENT_RECORDS_SQL),
    "labelled_comment_join": (lq.labelled_comment_join, lq.LABELLED_COMMENT_JOIN_SQL),
    "stance_targets": (lq.stance_targets, lq.STANCE_TARGETS_SQL),
    "label_vocabulary": (lq.label_vocabulary, lq.LABEL_VOCABULARY_SQL),
    "labelled_feature_presence": (lq.labelled_feature_presence, lq.LABELLED_FEATURE_PRESENCE_SQL),
    "corpus_feature_presence": (lq.corpus_feature_presence, lq.CORPUS_FEATURE_PRESENCE_SQL),
    "seeded_train_test_split": (lq.seeded_train_test_split, lq.SEEDED_TRAIN_TEST_SPLIT_SQL),
    "cv_fold_assignment": (lq.cv_fold_assignment, lq.CV_FOLD_ASSIGNMENT_SQL),
    "orphan_labels": (lq.orphan_labels, lq.ORPHAN_LABELS_SQL),
    "conflicting_label_ids": (lq.conflicting_label_ids, lq.CONFLICTING_LABEL_IDS_SQL),
    "validate_stance_labels": (lq.validate_stance_labels, lq.VALIDATE_STANCE_LABELS_SQL),
    "stance_code_counts": (lq.stance_code_counts, lq.STANCE_CODE_COUNTS_SQL),
    "report_csv_round_trip": (rq.report_csv_round_trip, rq.REPORT_CSV_ROUND_TRIP_SQL),
    "scoring_exclusion_counts": (cq.scoring_exclusion_counts, cq.SCORING_EXCLUSION_COUNTS_SQL),
    "label_agreement_by_column": (lq.label_agreement_by_column, lq.LABEL_AGREEMENT_BY_COLUMN_SQL),
    "story_score_at_crawl": (dq.story_score_at_crawl, dq.STORY_SCORE_AT_CRAWL_SQL),
    # The merged table equals the latest crawl of every comment.
    "merge_comment_recrawls": (mq.merge_comment_recrawls, cq.LATEST_COMMENT_VERSIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_root, tables, name):
    folder = table_dir(data_root, tables)
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, folder))
    want = duck_rows(duck_views(folder), sql)
    assert sum(want.values()) > 0
    assert_same_rows(got, want)
