"""Odd rows: nulls, empty and repeated rows, empty tables, columns with clashing names; and the pipeline."""

import os
import time

import pytest

import corpus_pipeline
from shelfwatch.llm import (chunk_dedup, decontaminate, mixing, near_dedup, quality, secrets, suffix_dedup,
                            toxicity, url_rules, warc)

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " * 2
SCHEMA = ("doc_id bigint, text string, source string, score string, size string, n string, bucket string, "
          "kept string, _id string")
BENCHMARK = "item_id bigint, text string, near string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, *["x"] * 6) for i, t, s in rows], SCHEMA)


ODD = [(1, WORDS, "a"), (1, WORDS, "a"), (2, None, None), (3, "", "b"), (None, WORDS + "end", "a"), (5, " \t ", None)]


@pytest.fixture(params=["odd", "empty"])
def odd_docs(request, spark):
    return docs(spark, ODD if request.param == "odd" else [])


def test_operators_take_odd_rows(spark, odd_docs):
    n = odd_docs.count()
    bench = spark.createDataFrame([(7, "two three four", "x"), (None, WORDS, "x"), (8, None, "x")], BENCHMARK)
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id bigint, label int")
    assert chunk_dedup.exact_duplicates(odd_docs).count() == n
    assert near_dedup.near_duplicates(odd_docs).count() == n
    assert suffix_dedup.remove_repeats(odd_docs).count() == n
    assert secrets.find_secrets(odd_docs).count() == n
    assert len(mixing.mix(odd_docs).collect()) == n
    found = {r.doc_id: r for r in decontaminate.contaminated(odd_docs, bench).collect()}
    assert not n or (found[1].items == ["7"] and found[1].n_hit == 6 and found[2].n_words == 0)
    for scored in (quality.score_quality(odd_docs, quality.fit_quality(odd_docs, labels)),
                   toxicity.score_toxicity(odd_docs, toxicity.build_index(odd_docs, labels))):
        assert all(0 <= r.score <= 1 for r in scored.collect())


def test_words_of_a_regular_pattern_differ(spark):
    # Two complementary sequences whose sums modulo any power of two are the same.
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[s ^ side] for s in signs) for side in (0, 1))
    given = docs(spark, [(1, one, "a"), (2, other, "a")])
    assert [r.kept for r in near_dedup.near_duplicates(given).collect()] == [True, True]
    kept = suffix_dedup.remove_repeats(docs(spark, [(1, one[:150], "a"), (2, other[:150], "a")])).collect()
    seen = {one[i:i + 100] for i in range(51)}
    assert {r.doc_id: len(r.removed) > 0 for r in kept} == {
        1: len(seen) < 51, 2: any(other[i:i + 100] in seen for i in range(51))}


def test_repeated_payloads_without_ids_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "x" * 2000), (None, None, "x" * 2000), (3, "u", None),
                                   (4, "u", "WARC/1.1\r\n\r\n" * 200), (5, "u", "WARC/1.1\r\n\r\n" * 200)],
                                  "page_id bigint, url string, html string")
    path = str(tmp_path / "archive")
    found = warc.read_archive(spark, path, warc.write_archive(pages, path)).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.payload_bytes, len(r.payload)) for r in found)
    assert kinds == [(0, "response", 2000, 2000), (0, "response", 2000, 2000), (3, "response", 0, 0),
                     (4, "revisit", 2400, 0), (5, "response", 2400, 2400)]


def test_rules_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RULES_PER_PASS", 1)
    rules = spark.createDataFrame([("a.org", "/", "block"), ("org", "/x", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://B.A.org/x", 1), (None, 2), ("http://b.org/xy", 3)], "url string, host int")
    assert [(r.rule, r.verdict) for r in url_rules.filter_urls(urls, rules).collect()] == [
        ("a.org/", "block"), (None, "allow"), ("org/x", "allow")]


def test_rules_meet_urls_by_range_of_keys(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RULES_PER_PASS", 10)
    rules = [("org", "", "allow"), *[(f"h{i}.org", f"/{j}", "block") for i in range(20) for j in range(10)]]
    urls = [(f"http://www.h{i}.org/{j}/x",) for i in range(25) for j in range(12)] + [("http://org/",)] * 50
    found = url_rules.filter_urls(spark.createDataFrame(urls, "url string"),
                                  spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in (rows := found.collect()):
        fits = [h + p for h, p, _ in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert r.rule == max(fits, key=len)
    assert len(rows) == len(urls)
    # The rules are not carried inside the plan's tasks, but read and exchanged like the URLs.
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_constants_reach_sensitive_names():
    # The credentials are made up for the test.
    text = 'k = "Zx81-Qwerty"\nclient_password: k\nlabel = "Zx81-Other"'
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.scan(text) if s["kind"] == "named"] == [
        ("named", "Zx81-Qwerty")]


@pytest.mark.parametrize("text, found", [
    # The credentials are made up for the test.
    ('account_password = "P!ssw0rd#1"', ["P!ssw0rd#1"]),
    ('k = "P!ssw0rd#1"; discountPwd = k', ["P!ssw0rd#1"]),
    ('username_password: "P!ssw0rd#1"', ["P!ssw0rd#1"]),
    ('profile.passphrase = "correct horse battery staple"', ["correct horse battery staple"]),
    ("db_password: $2b$12$Q9xZ0aLmN7", ["$2b$12$Q9xZ0aLmN7"]),
    ('password = "%9fK!x2"; token = "%Zx81Qw"; pwd = "{SSHA}Zx81Qw=="', ["%9fK!x2", "%Zx81Qw", "{SSHA}Zx81Qw=="]),
    ('password_file = "/run/db-Pass1"; tokenCount = "Zx81-Qwerty"; token_expires_at = "2031-01-01T10"', []),
    ('password = "${DB_PASSWORD}"; pwd = $DB_PASSWORD; secret = "%DB_SECRET%"; token = "{{ vault.token }}"', []),
    ('$password = $this->password; author = "Jane Q. Doe 3rd"', []),
])
def test_literals_under_sensitive_names(text, found):
    assert [text[s["start"]:s["end"]] for s in secrets.scan(text) if s["kind"] == "named"] == found


def test_values_put_together_from_many_literals():
    # The credential is made up for the test.
    parts = 200_000
    text = 'x = "Zx81-Qwerty"\n' + 'x = x + "more"\n' * parts
    assert secrets.named_literals(text) == []
    began = time.monotonic()
    found = secrets.named_literals(text + "password = x")
    assert time.monotonic() - began < 60
    assert len(found) == parts + 1 and (5, 16) in {(start, end) for start, end, _ in found}


def test_pipeline_keeps_one_of_each(spark):
    folder = os.path.join(TEST_DATA_DIR, "sf0.001")
    kept = corpus_pipeline.run(spark, folder)
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [r.doc_id for r in kept.select("doc_id").distinct().collect()]
    assert 0 < len(ids) < raw.count()
    unique = kept.dropDuplicates(["doc_id"]).select(*raw.columns)
    assert near_dedup.near_duplicates(unique).where("NOT kept").count() == 0


def test_stages_drop_rows_not_ids(spark, tmp_path):
    def words(name, n=60):
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(1, words("a")), (2, words("a")), (2, words("b")), (3, words("c")), (3, words("c")), (3, words("d")),
            (None, words("a")), (None, words("c", 59) + " end"), (None, words("e")), (None, words("e") + " "),
            (4, words("f")), (4, "so " + words("leak")), (None, words("leak") + " so"), (-5, words("g", 59) + " end"),
            (2 ** 63 - 1, words("g")), (-2 ** 63, words("h"))]
    spark.createDataFrame([(1, words("leak", 20))], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.text[:1], r.doc_id) for r in docs.collect()) == [
        ("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", None), ("f", 4), ("g", -5), ("h", -2 ** 63)]
