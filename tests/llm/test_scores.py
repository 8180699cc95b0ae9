"""Nearest examples against a full search, and what both classifiers get right on texts held out."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import queries, toxicity
from shelfwatch.llm.storage import table

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def area(scores, labels):
    """Share of pairs of a positive and a negative in which the positive scores higher."""
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


@pytest.mark.parametrize("job, column, folds, held, least", [
    (queries.toxicity_scores, "toxic", 4, 2, 0.93), (queries.quality_scores, "quality", 5, 0, 0.97)])
def test_held_out_texts(spark, job, column, folds, held, least):
    labels = {r.doc_id: r[column] for r in table(spark, FOLDER, "labels").collect() if r[column] is not None}
    found = {r.doc_id: r for r in job(spark, FOLDER).collect()}
    assert len(found) == table(spark, FOLDER, "documents").count()
    for doc, r in found.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    out = [(r.score, labels[doc]) for doc, r in found.items() if r.held_out and doc in labels]
    assert area(*zip(*out)) >= least


def test_nearest_examples_equal_a_full_search(spark):
    docs = table(spark, FOLDER, "documents").select("doc_id", "text")
    labels = table(spark, FOLDER, "labels").selectExpr("doc_id", "toxic AS label")
    index = toxicity.build_index(docs, labels)
    n = len(index.toxic)
    vectors = np.zeros((len(index.terms), n))
    vectors[index.common >= 0] = index.matrix
    term = np.repeat(np.arange(len(index.terms)), np.diff(index.posting_starts[index.top_starts]))
    vectors[term, index.examples] = index.shares
    norms = np.linalg.norm(vectors, axis=0)
    assert np.allclose(norms[norms > 0], 1, atol=1e-4)
    row, place = np.nonzero(vectors.T)
    for apart in (False, True):
        found = list(toxicity.nearest(index, row, place, vectors[place, row], n, apart=apart))
        cosines = vectors.T @ vectors
        if apart:
            np.fill_diagonal(cosines, -1)
        for (examples, cosine), full in zip(found, cosines, strict=True):
            assert np.allclose(cosine, full[examples], atol=3e-5)
            best = np.sort(full)[::-1][:toxicity.NEAREST]
            assert np.allclose(np.pad(cosine, (0, len(best) - len(cosine))), np.maximum(best, 0), atol=3e-5)


def test_every_term_of_a_text_counts():
    terms = np.sort(np.array([5 << 50, 7 << 50, (7 << 50) + 1, 9 << 55], np.uint64))
    wanted = np.array([7 << 50, 8 << 50, (7 << 50) + 1, 9 << 55, 1], np.uint64)
    assert toxicity._places(terms, toxicity._buckets(terms), wanted).tolist() == [1, -1, 2, 3, -1]
    counted = list(toxicity._counts(pa.array(["b a b", None])))
    assert [len(c[2]) for c in counted] == [2 * (1 + len(toxicity.STEMS))]
