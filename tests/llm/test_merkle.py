"""Manifests against a tree built level by level."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwatch.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of some nodes, and for each the digests beside its path."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    beside[leaf] += [nodes[k] for k in run if k != node]
        nodes, below = ([sha(*[nodes[k] for k in run]) for run in runs],
                        [[leaf for k in run for leaf in below[k]] for run in runs])
    return nodes[0], beside


def expected(rows):
    null_first = lambda x: (x is not None, x.encode() if isinstance(x, str) else x or 0)
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (null_first(r[0]), r[2])):
        sources[row[1]].append(row)
    names = sorted(sources, key=null_first)
    trees = [tree([r[2] for r in sources[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted((row[2], subroot, root, sha(*own, *outer))
                  for name, (subroot, beside), outer in zip(names, trees, above)
                  for row, own in zip(sources[name], beside))


@pytest.mark.parametrize("count, sources, height", [(1, 1, 2), (60, 40, 1), (100, 2, 1), (100, 3, 8)])
def test_manifest(spark, count, sources, height):
    pick = random.Random(count)
    rows = [(i if i % 9 else None, pick.choice([None, "", "\u00e9", *map(str, range(sources))][-sources:]), sha(str(i)))
            for i in range(count)]
    leaves = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, leaf string, proof string")
    found = merkle.manifest(leaves, height=height).select(
        "leaf", "subroot", "root", merkle.proof_digest().alias("proof"), merkle.folded_root("leaf").alias("folded"))
    found = [tuple(r) for r in found.collect()]
    assert all(r[4] == r[2] for r in found)
    assert sorted(r[:4] for r in found) == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None, 2, "b\n"), (1, "a", None, 2, "b\n"), (None, None, "en", None, "")],
                                 "doc_id bigint, source string, lang string, n_chars bigint, text string")
    leaves = docs.select("doc_id", "source", merkle.leaf_digest().alias("leaf"))
    found = merkle.manifest(leaves).collect()
    one, two = sha("1:1", "1:a", "-", "1:2", "2:b\n"), sha("-", "-", "2:en", "-", "0:")
    assert sorted(r.leaf for r in found) == sorted([one, one, two])
    assert {r.root for r in found} == {sha(two, sha(one, one))}
    assert merkle.manifest(leaves.limit(0)).count() == 0
