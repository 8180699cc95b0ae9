"""Comparison of crowded buckets against all pairs of small random sets."""

import itertools

import numpy as np
import pytest

from shelfwatch.llm import near_dedup


def groups(n, links):
    part = list(range(n))
    for a, b in links:
        part = [part[a] if p == part[b] else p for p in part]
    return [part.index(p) for p in part]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("sides", [1, 2])
def test_joining_links_join_what_all_links_join(seed, sides):
    rng = np.random.default_rng(seed)
    template = rng.integers(1, 2**63, 200).astype(np.uint64)
    sets = []
    for _ in range(60):
        own = template[:rng.choice([10, 30, 200])].copy()
        changed = rng.random(len(own)) < rng.choice([0.0, 0.08, 0.2])
        own[changed] = rng.integers(1, 2**63, changed.sum()).astype(np.uint64)
        sets.append(np.unique(own))
    sizes, side = np.array([len(s) for s in sets]), rng.integers(0, sides, len(sets))
    sketches = near_dedup.registers(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets))
    expected = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
                if (sides == 1 or side[a] != side[b])
                and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    found = near_dedup.joining_links(sketches, np.concatenate(sets).view(np.int64), sizes,
                                     np.arange(len(sets)), side, 0.8)
    assert set(found) <= set(expected)
    assert len(found) < len(sets)
    assert groups(len(sets), found) == groups(len(sets), expected)


def test_crowded_buckets_are_compared_in_several_blocks(spark, monkeypatch):
    # Blocks of a few sets give the same classes as one block.
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[:i] + [f"own{i}"] + words[i + 1:]) for i in range(0, 60, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 200)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == whole
