"""The Merkle manifest, against one built in a loop."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from alertlake.llm.manifest import build_manifest, check_documents

SCHEMA = "doc_id bigint, source string, text string, place bigint"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def join_nodes(nodes):
    """The root, and for each node the others on its way there."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    proofs[i] += [nodes[other] for other in run if other != own]
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[i for own in run for i in below[own]] for run in runs]
    return nodes[0], proofs


def test_every_document_has_a_proof(spark):
    rng = random.Random(1)
    sources = ["large"] * 20 + ["é", "a", "", "b c", None] + [f"host{i}" for i in range(20)]
    ids = dict.fromkeys([*rng.sample(range(-2000, 3000), 700), 2**62, -(2**63), 2**40, 63, 64])
    rows = [(i, rng.choice(sources), None if i % 9 == 0 else f"Text É {i}", i % 7) for i in ids]
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: join_nodes([leaf(r) for r in groups[s]]) for s in order}
    root, above = join_nodes([trees[s][0] for s in order])
    expected = {
        row[0]: (leaf(row), trees[s][0], root, digest(*own, *upper))
        for s, upper in zip(order, above)
        for row, own in zip(groups[s], trees[s][1])
    }

    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    manifest = build_manifest(docs)
    later = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    checked = check_documents(manifest, later).collect()
    assert len(checked) == len(rows)
    for row in checked:
        proof = digest(*(side for step in row["steps"] for side in step))
        assert (row["leaf"], row["subroot"], row["root"], proof) == expected[row["doc_id"]]
        same = row["doc_id"] % 5 != 0 or row["doc_id"] % 9 == 0
        assert row["verified"] == same and (row["folded_root"] == root) == same


def test_repeated_and_missing_keys(spark):
    same, first, second = (1, "s", "same", 1), (2, "s", "one text", 1), (2, "s", "another", 1)
    docs = spark.createDataFrame([same, same, first, second, (None, "s", "no key", 1)], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["verified"]) for r in check_documents(build_manifest(docs), docs).collect())
    assert found == [(0, False), (1, True), (1, True), (2, False), (2, True)]
    empty = build_manifest(docs.where("false"))
    assert empty.root is None and not any(r["verified"] for r in check_documents(empty, docs).collect())
    assert check_documents(empty, docs.where("false")).count() == 0
    lone = build_manifest(docs.limit(1))
    assert [(r["leaf"], r["steps"]) for r in check_documents(lone, docs.limit(1)).collect()] == [(lone.root, [])]
