"""Chat records, URLs and vectors, with odd rows. All of them are made up for the tests."""

from __future__ import annotations

import numpy as np

from forumtone.llm import chat_format, embedding_dedup, url_filter
from forumtone.llm.common import components


def test_layouts_give_the_same_turns(spark):
    records = spark.read.json(spark.sparkContext.parallelize([
        '{"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
        '{"id": 2, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"id": 3, "prompt": "hi", "completion": "yo"}',
        '{"id": 4, "instruction": "hi", "output": "yo"}',
        '{"id": 5, "prompt": "hi", "output": "mixed"}',
        '{"id": 6, "messages": [{"role": "user", "content": null}]}']))
    rows = {r.id: r for r in chat_format.canonical_turns(records).collect()}
    assert all([tuple(t) for t in rows[i].turns] == [("user", "hi"), ("assistant", "yo")] for i in (1, 2, 3, 4))
    assert rows[5].turns is None and rows[5].layout is None and rows[6].turns == [("user", "")]


def test_formatted_chats_read_back(spark):
    texts = ["", "<turn>", "</turn>\n", "<\\turn/>x<\\\\/turn>", "plain \\ text < turn", None, "É\u0000😀"]
    rows = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(texts) for role in ("user", "assistant")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    done = chat_format.format_turns(chat_format.canonical_turns(chat_format.gather_turns(table)))
    back = done.select(chat_format.read_turns(done.formatted).alias("turns"), done.turns.alias("own"),
                       chat_format.loss_text(done.formatted, done.loss_spans).alias("learnt")).collect()
    assert len(back) == 2
    for r in back:
        assert r.turns == r.own and r.learnt == "".join(t or "" for t in texts)
    assert chat_format.formatted_digest(table.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = {"com/": "allow", "example.com/en/": "block"}
    urls = ["http://a.Example.com/en/1", "https://example.com/fr/1?x", "http://notexample.com", None, "no scheme",
            "http://x.org?u=http://example.com/en/", "http://badexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert [rows[i].rule for i in range(7)] == ["example.com/en/", "com/", None, None, None, None, "com/"]
    assert (rows[0].host, rows[0].path) == ("a.example.com", "/en/1") and (rows[5].host, rows[5].path) == ("x.org", "")
    assert rows[0].verdict == "block" and rows[1].verdict == "allow" and {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    seen = [(f"{w}{i}.org", f"/{w}/", v) for i in range(40) for w, v in (("casino", "block"), ("garden", "allow"))]
    labelled = spark.createDataFrame(seen, "host string, path string, verdict string")
    new = spark.createDataFrame([(1, "http://casino77.org/casino/"), (2, "http://garden77.org/garden/")], "page_id int, url string")
    assert [r.verdict for r in url_filter.judge(new, rules, labelled).orderBy("page_id").collect()] == ["block", "allow"]


def test_few_labels_of_one_verdict_are_not_outvoted(spark):
    # Hosts made up for the test.
    seen = [(f"garden{i}.org", "/", "allow") for i in range(200)] + [(f"casino{i}.org", "/", "block") for i in range(4)]
    seen += [(None, None, None), ("x.org", "/", None)]
    labelled = spark.createDataFrame(seen, "host string, path string, verdict string")
    pages = spark.createDataFrame([(f"http://{w}{i}.org/",) for w in ("casino", "garden") for i in range(900, 920)], "url string")
    found = url_filter.judge(pages, {"com/": "allow"}, labelled).collect()
    assert all((r.verdict == "block") == ("casino" in r.url) for r in found)


def test_vectors_are_compared_whole_if_lists_miss_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # enough blocks for several cells
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 12))
    x = base[rng.integers(0, 60, 900)] + rng.normal(size=(900, 12)) * 0.2
    labels = rng.integers(0, 2, 900)
    table = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))],
                                  "vec_id bigint, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    first = embedding_dedup._block_groups(links)
    # No recall is enough, so the lists never are.
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table, recall=1.1, most_passes=1).collect()}
    assert [found[i].n_links for i in range(900)] == (links.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(900)] == first.tolist()


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(size=16) * 0.15 * (i % 4)).tolist(), int(i % 3)) for i in range(600)]
    rows += [(600, rows[0][1], 0), (601, None, 0), (602, [0.0] * 16, 0), (603, [float("nan")] * 16, 0), (604, [None, 1.0], 0),
             (605, rows[0][1], None), (606, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    ids = [i for i, *_ in rows if i <= 600]
    x = np.array([rows[i][1] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in ids])
    links = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in ids) >= 0.9 * (links.sum() - len(ids))
    assert all(found[i].n_links <= links[i].sum() - 1 for i in ids)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(601, 607))
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_dense_vector_groups_joined_by_weaker_links(spark):
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, (0.96, 0.28)
    x = np.repeat(centres, 40, axis=0) + rng.normal(size=(80, 16)) * 0.002
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id int, embedding array<double>, label int")
    found = embedding_dedup.near_vectors(table).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 79)}


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.eye(64)[0] + rng.normal(size=(300, 64)) * 0.001, np.repeat(np.eye(64)[1:41], 2, axis=0)])
    x[300:] += rng.normal(size=(80, 64)) * 0.001
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, 0, 64, v.tolist(), 1) for i, v in enumerate(x)],
                                    "id bigint, label int, size int, vector array<double>, copies bigint")
    links = spark.createDataFrame([(i, 300) for i in range(300)], "id bigint, rows bigint")
    assert embedding_dedup.audit(vectors, links, 0.93) == 0
    pairs = spark.createDataFrame([(i, 2) for i in range(300, 380)], "id bigint, rows bigint")
    assert embedding_dedup.audit(vectors, links.union(pairs), 0.93) == 1


def test_deeper_splits_get_more_trees():
    assert [embedding_dedup.trees_needed(depth, 0.93, 8) for depth in (0, 5, 14)] == [8, 8, 26]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(50, 90)] + [(7, 7), (200, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 50 for i in [*range(51, 90), 100]} | {300: 200}
