"""The scoring stream's batch handler under replay.

Structured Streaming re-runs a micro-batch whose commit did not reach the
checkpoint. Here every batch is processed twice with the same id; the stored
scored table and daily report must still equal batch scoring of all input.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import spark_rows, table_dir
from forumtone.operators import merge
from forumtone.plans import jobs, report_queries
from forumtone.sources.tables import read_table


def test_replayed_batches_give_batch_results(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    comments = read_table(spark, folder, "forum_comments")
    cuts = comments.approxQuantile("retrieved_on", [1 / 3, 2 / 3], 0.0)
    batches = [comments.filter(F.col("retrieved_on") <= cuts[0]),
               comments.filter((F.col("retrieved_on") > cuts[0]) & (F.col("retrieved_on") <= cuts[1])),
               comments.filter(F.col("retrieved_on") > cuts[1])]
    model = jobs.trained_model(spark, folder)
    root = tempfile.mkdtemp(prefix="forumtone-replay-")
    job = merge.ScoredComments(spark, model, root)
    job.merge_stories(read_table(spark, folder, "forum_submissions"), 0)
    for batch_id, batch in enumerate(batches):
        job.merge(batch, batch_id)
        job.merge(batch, batch_id)

    cols = ["id", "link_id", "created_utc", "author_flair_text", "c_score", "gilded", "pos", "neg"]
    expected = jobs.scored_comments(comments, model).select(*cols)
    assert spark_rows(job.scored_table().select(*cols)) == spark_rows(expected)
    assert spark_rows(job.daily_report()) == spark_rows(report_queries.shares_by_day(spark, folder))
    # A batch wrote its own rows only, and the compacted log gives the same table, replayed batch included.
    assert job.crawls.rows("batch = 2").count() <= batches[2].select("id").distinct().count()
    job.crawls = job.crawls.compact(os.path.join(root, "compacted"), before=2)
    job.merge(batches[2], 2)
    assert job.crawls.rows("batch < 2").count() == job.crawls.latest("batch < 2").count()
    assert spark_rows(job.scored_table().select(*cols)) == spark_rows(expected)
    assert spark_rows(job.daily_report()) == spark_rows(report_queries.shares_by_day(spark, folder))
