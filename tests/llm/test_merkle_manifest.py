"""Merkle proofs against a tree built row by row."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm.merkle_manifest import implied_root, record_digest, sibling_digests, with_proofs


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of some nodes and every node's siblings, lowest first."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(low, min(low + 16, len(nodes))) for low in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf].append("".join(nodes[i] for i in run if i != k))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], ["".join(p) for p in proofs]


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "d": 256, "e": 257, "f": 4097, "é": 2} | {f"s{i}": 1 for i in range(300)}
    made = [(i, group, None if i % 5 == 0 else f"text {i % 40}") for group, size in sizes.items() for i in range(size)]
    return [*made, made[1], (None, "b", "no key"), (None, "b", None)]


def test_roots_and_proofs_equal_a_tree_built_row_by_row(spark, rows):
    leaf = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in names}
    trees = {g: tree([leaf(r) for r in ordered[g]]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    want = [(*row, trees[g][0], root, digest(proof + up)) for g, up in zip(names, above) for row, proof in zip(ordered[g], trees[g][1])]

    table = spark.createDataFrame(rows, "node long, `the group` string, `position` string").repartition(5)
    table = table.withColumn("leaf", record_digest(F.col("node"), F.col("the group"), F.col("position")))
    proven = with_proofs(table, "leaf", "the group", "node")
    got = proven.select("node", "the group", "position", "merkle.subroot", "merkle.root", F.sha2(sibling_digests(F.col("merkle.proof")), 256)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    wrong = F.when(F.col("node") % 3 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    assert proven.where((implied_root(wrong, F.col("merkle.proof")) == F.col("merkle.root")) == F.coalesce(F.col("node") % 3 == 0, F.lit(False))).isEmpty()


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert with_proofs(empty, "leaf", "source", "doc_id").count() == 0
