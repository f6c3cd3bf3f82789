"""The quality classifier by held-out accuracy, and exact vector search
against all inner products."""

import random

import numpy as np

from alertlake.llm import quality_model, vector_search


def test_classifier_tells_junk_it_has_not_seen(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good)))
    rows += [(1000, None, None), (1001, "", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality_model.train_model(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_documents(table, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows)
    assert np.mean([(scores[i] >= 0.5) == label for i, _, label in rows[200:400]]) > 0.95


def test_classifier_without_labels_still_scores(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality_model.score_documents(docs, quality_model.train_model(docs, none)).first()["score"] == 0.5


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-40, 40, (2000, 8)), np.tile(rng.integers(-40, 40, 8), (700, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None] * 4), (9020, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(3)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.search_vectors(table, table.where("vec_id % 20 = 0"), k=5).collect()}
    expected = {}
    for q in range(0, len(vectors), 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:5]
        expected |= {(q, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert found == expected


def test_ties_among_large_negative_scores():
    rng = np.random.default_rng(2)
    for _ in range(10):
        vectors = rng.integers(-3, 4, (300, 3)) + 30_000_000
        query = np.array([[-30_000_000] * 3])
        scores = (vectors @ query[0]).tolist()
        expected = sorted(zip((-s for s in scores), range(300)))[:20]
        (_, ids, found), _ = vector_search.BallTree(np.arange(300), vectors).search(np.array([-1]), query, 20, np.array([np.iinfo(np.int64).min]))
        assert sorted(zip((-found).tolist(), ids.tolist())) == expected
