"""Mined negatives against a full search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string, score string"


def full_search(rows, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None
            and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, (anchor, vector, label) in enumerate(rows):
        if anchor % 10:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for k, (i, v, other) in enumerate(rows) if k != n)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and 30 * -score <= 100 * -o[0] <= 90 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def vectors(count, size=8):
    pick = np.random.default_rng(count)
    # Few distinct values, so that scores tie, and a group of equal vectors.
    rows = [(i, (pick.integers(-3, 4, size) / 8).tolist(), int(pick.integers(3))) for i in range(count)]
    rows += [(count + i, [0.25] * size, i % 2) for i in range(count // 3)]
    return rows


@pytest.mark.parametrize("shard_rows", [1 << 16, 50])
def test_negatives_equal_a_full_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(H, "SHARD_ROWS", shard_rows)
    rows = vectors(300) + [(1000, None, 1), (1010, [math.nan] * 8, 1), (1020, [None] * 8, 1), (None, [0.5] * 8, 1),
                           (1030, [0.5] * 8, None), (1040, [math.inf] * 8, 1), (1050, [0.5, 0.25], 1), (1060, [], 2)]
    random.Random(1).shuffle(rows)
    given = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, H.mine(given, F.col("vec_id") % 10 == 0).collect())) == full_search(rows)


def test_no_rows_and_no_positives(spark):
    for rows in ([], [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2)]):
        given = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
        assert H.mine(given, F.col("vec_id") % 10 == 0).count() == 0


def test_search_skips_cells_that_cannot_matter():
    pick = np.random.default_rng(3)
    centres = pick.integers(-200, 200, (40, 16))
    data = np.repeat(centres, 200, 0) + pick.integers(-3, 4, (8000, 16))
    rows = pa.table({"vector": pa.array(data.tolist()), "row": np.arange(8000), "vec_id": np.arange(8000),
                     "label": ["a"] * 8000})
    shard = H.Shard(rows, H.fit_codebooks(data), 16)
    seen = []
    visit = shard.visit
    shard.visit = lambda anchor: (seen.append(len(r)) or (b, r) for b, r in visit(anchor))
    (found,) = H.search(shard, data[0], np.ones(8000, bool), [H.Goal(5, -np.inf, np.inf)])
    assert [s for s, _ in found] == sorted((data @ data[0]).tolist(), reverse=True)[:5]
    assert sum(seen) < 4000
