"""Reports and latest-crawl reduction with a hot story and a heavily repeated id.

One story holds a third of all comments and one comment id comes back in
hundreds of identical copies; results must still equal a direct computation.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest

from forumtone.config import STATE_NAMES
from forumtone.operators import reports
from forumtone.operators.versions import latest_versions


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(9000):
        story = "hot001" if i % 3 == 0 else f"s{rng.randint(0, 400):05d}"
        flair = rng.choice(["Ohio", "Texas", "ohio", None, "Puerto Rico", "Utah "])
        rows.append((f"c{i:06d}", story, 1514764800 + rng.randint(-40, 40) * 86400, flair,
                     rng.randint(-5, 50), rng.choice([0, 0, 0, 1, 2]), rng.randint(0, 1),
                     rng.randint(0, 1)))
    scored = spark.createDataFrame(
        rows, "id string, link_id string, created_utc long, author_flair_text string, "
              "c_score long, gilded long, pos int, neg int")
    # Stories: every story crawled twice, the later crawl carrying the title used;
    # one referenced story is missing, so its comments drop out.
    stories = []
    for k in range(0, 400):
        sid = f"s{k:05d}"
        stories.append((sid, 100, f"old {k}", 1))
        stories.append((sid, 200, f"title {k % 50}", k % 7))
    stories += [("hot001", 100, "live thread", 3), ("hot001", 300, "live thread", 9)]
    submissions = spark.createDataFrame(stories, "id string, retrieved_on long, title string, score long")
    return scored, reports.latest_stories(submissions), pd.DataFrame(rows, columns=scored.columns), stories


def brute(rows: pd.DataFrame, stories: list, report: str) -> dict:
    latest = {}
    for sid, ts, title, score in stories:
        if sid not in latest or ts > latest[sid][0]:
            latest[sid] = (ts, title, score)
    df = rows[rows["link_id"].isin(latest)].copy()
    df["title"] = df["link_id"].map(lambda s: latest[s][1])
    df["submission_score"] = df["link_id"].map(lambda s: latest[s][2])
    df["day"] = pd.to_datetime(df["created_utc"], unit="s").dt.date
    df["comment_score"] = df["c_score"]
    df["state"] = df["author_flair_text"].where(df["author_flair_text"].isin(STATE_NAMES))
    if report == "state":
        df = df[df["state"].notna()]
    g = df.groupby(report)[["pos", "neg"]].mean()
    return {k: (round(p, 12), round(n, 12)) for k, (p, n) in zip(g.index, g.values.tolist())}


@pytest.mark.parametrize("report", sorted(reports.REPORT_KEYS))
def test_reports_with_a_hot_story(skewed, report):
    scored, stories, rows, raw = skewed
    got = {r[0]: (round(r[1], 12), round(r[2], 12))
           for r in reports.share_report(scored, stories, report).collect()}
    assert got == brute(rows, raw, report)


def test_latest_versions_with_many_copies(spark):
    rows = [("hot", 5, "latest")] * 600 + [("hot", 4, "older")] * 300 + [("x", 1, "only")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string").repartition(8)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == [("hot", 5, "latest"), ("x", 1, "only")]
