"""Merkle proofs against a tree built run by run in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """The top of a list of digests, and for each the digests beside it on the way, level by level."""
    beside, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for sides, node in zip(beside, own):
            first = node - node % 3
            sides += nodes[first:node] + nodes[node + 1:first + 3]
        nodes, own = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [node // 3 for node in own]
    return nodes[0], beside


def _brute(rows):
    groups = defaultdict(list)
    for i, source, leaf in rows:
        groups[source].append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {name: _climb([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = _climb([tops[name][0] for name in names])
    return sorted((str(name), leaf, tops[name][0], root, _hash(*below, *above[n]))
                  for n, name in enumerate(names)
                  for (*_, leaf), below in zip(sorted(groups[name]), tops[name][1]))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 5, "": 1, "a": 100, "A": 9, "é": 10, "z": 2, "=": 3, "zz": 28}
    rows = [(i, source, _hash(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows += [rows[3], (None, "a", _hash("x")), (None, "a", _hash("y")), (4, "a", _hash("other"))]
    leaves = spark.createDataFrame([(*row, "caller's") for row in rows], "id long, source string, leaf string, root string")
    got = manifest.manifest(leaves.repartition(4), "source", "id")
    found = got.select("source", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof"),
                       manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((str(r.source), r.leaf, r.subroot, r.root, r.proof) for r in found) == _brute(rows)


def test_changed_leaf_does_not_lead_to_the_root(spark):
    leaves = spark.createDataFrame([(i, "a", _hash(str(i))) for i in range(7)], "id long, source string, leaf string")
    got = manifest.manifest(leaves, "source", "id")
    assert got.where(manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    assert manifest.manifest(leaves.limit(0), "source", "id").count() == 0
    alone = manifest.manifest(leaves.limit(1), "source", "id").first()
    assert alone.root == alone.subroot == alone.leaf and alone.proof == []


def test_leaf_digest_tells_rows_apart(spark):
    rows = [(1, "é", None), (1, None, "é"), (11, "", ""), (None, "-", "-"), (None, None, None)]
    got = spark.createDataFrame(rows, "a long, b string, c string").select(
        manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c")).alias("leaf")).collect()

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    assert [r.leaf for r in got] == [_hash(*map(written, row)) for row in rows]
