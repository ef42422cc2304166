"""Reply chains, author bursts and error bounds against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from forumtone.operators import reports, threads


def test_chains_equal_brute_force(spark):
    rng = random.Random(2)
    parents = {"top": "t3_s", "a": "t1_b", "b": "t1_c", "c": "t1_a", "self": "t1_self", "lost": "t1_gone", "odd": "x1_top", "none": None}
    parents |= {f"deep{i}": f"t1_deep{i - 1}" if i else "t1_top" for i in range(70)}
    for i in range(400):
        parents[f"n{i}"] = rng.choice(["t3_s", *(f"t1_{p}" for p in parents)])

    def way(node):
        seen = []
        while node not in seen:
            seen.append(node)
            up = parents.get(node, "")
            if up is None or not up.startswith("t1_"):
                return ("complete", len(seen) - 1, node) if up and up.startswith("t3_") else ("broken", None, None)
            node = up[3:]
        return "cyclic", None, None

    chains = threads.reply_chains(spark.createDataFrame(list(parents.items()), "id string, parent_id string"))
    assert {r.id: (r.chain, r.depth, r.opening) for r in chains.collect()} == {n: way(n) for n in parents}

    scored = {n: (rng.randint(0, 1), rng.randint(0, 1)) for n in parents if rng.random() < 0.8}
    groups = defaultdict(list)
    for n, decisions in scored.items():
        chain, depth, opening = way(n)
        groups[chain, depth].append((decisions, scored.get(opening)))
    rows = threads.stance_by_depth(spark.createDataFrame([(n, *d) for n, d in scored.items()], "id string, pos int, neg int"), chains)
    found = {(r.chain, r.depth): r for r in rows.collect()}
    assert set(found) == set(groups)
    for key, members in groups.items():
        r, known = found[key], [(own, first) for own, first in members if first]
        assert r.comments == len(members) and r.pos_percentage == pytest.approx(np.mean([own[0] for own, _ in members]))
        for k, got in enumerate((r.pos_as_opening, r.neg_as_opening)):
            assert got == (pytest.approx(np.mean([own[k] == first[k] for own, first in known])) if known else None)
    assert threads.reply_chains(spark.createDataFrame([], "id string, parent_id string")).count() == 0


def test_bursts_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [("bot", 100 * i + rng.randint(0, 60), f"s{i % 7}", i % 2, 0) for i in range(2000)]
    rows += [("edge", t, "s1", 1, 1) for t in (0, 1800, 3600, 5401, 5401)] + [("[deleted]", 5, "s", 1, 1)]
    rows += [(f"u{rng.randint(0, 9)}", rng.randint(-50_000, 200_000), rng.choice([None, "s1", "s2"]), rng.randint(0, 1), 1) for _ in range(600)]
    want, own = [], defaultdict(list)
    for r in rows:
        own[r[0]].append(r)
    for author, comments in own.items():
        runs = []
        for c in sorted(comments, key=lambda c: c[1]):
            if runs and c[1] - runs[-1][-1][1] <= 1800:
                runs[-1].append(c)
            else:
                runs.append([c])
        want += [(author, run[0][1], run[-1][1], len(run), len({c[2] for c in run} - {None}), sum(c[3] for c in run) / len(run),
                  sum(c[4] for c in run) / len(run)) for run in runs if author != "[deleted]"]
    table = spark.createDataFrame(rows, "author string, created_utc long, link_id string, pos int, neg int")
    assert sorted(map(tuple, threads.author_bursts(table).collect())) == sorted(want)


def test_bounds_hold_what_drawing_authors_anew_gives(spark):
    rng = np.random.default_rng(1)
    authors = [(f"u{a}", rng.random(), int(rng.integers(1, 12))) for a in range(400)]
    rows = [(a, "s", 0, None, 1, 0, int(rng.random() < p), 1) for a, p, m in authors for _ in range(m)]
    scored = spark.createDataFrame(rows, "author string, link_id string, created_utc long, author_flair_text string, "
                                         "c_score long, gilded long, pos int, neg int")
    stories = spark.createDataFrame([("s", "title", 5)], "story_id string, title string, s_score long")
    found = reports.share_error_bounds(scored, stories).collect()
    assert {(r.report, r.key_value) for r in found} == {("title", "title"), ("day", "1970-01-01"), ("comment_score", "1"),
                                                        ("submission_score", "5"), ("gilded", "0")}
    own = defaultdict(list)
    for r in rows:
        own[r[0]].append(r[6])
    m, k = np.array([len(v) for v in own.values()]), np.array([sum(v) for v in own.values()])
    drawn = rng.multinomial(len(m), np.full(len(m), 1 / len(m)), size=4000)
    low, high = np.quantile((drawn @ k) / (drawn @ m), [0.025, 0.975])
    for r in found:
        assert r.comments == len(rows) and (r.neg_percentage, r.neg_low, r.neg_high) == (1, 1, 1)
        assert abs(r.pos_low - low) < 0.15 * (high - low) and abs(r.pos_high - high) < 0.15 * (high - low)
