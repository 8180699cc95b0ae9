"""Each query against a plain Python version of what it promises, over whole small tables."""

import collections
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from shelfwatch.llm import queries

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
LOWER = {i: i + 32 for i in range(65, 91)}
FOLDERS = ["sf0.001", "odd"]


def rows(folder, name):
    return pq.read_table(os.path.join(TEST_DATA_DIR, folder, f"{name}.parquet")).to_pylist()


def result(spark, job, folder):
    return [r.asDict() for r in job(spark, os.path.join(TEST_DATA_DIR, folder)).collect()]


def check(found, expected, key):
    """Compare the expected columns of all rows, in any order."""
    assert len(found) == len(expected)
    columns = list(expected[0])
    order = lambda r: tuple((r[c] is not None, r[c]) for c in [key, *columns])
    for got, want in zip(sorted(found, key=order), sorted(expected, key=order)):
        assert {c: got[c] for c in columns} == want


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_round_trip(spark, folder):
    pages = rows(folder, "pages")
    payloads = [(p["html"] or "").encode() for p in pages]
    groups = collections.defaultdict(list)
    for page, payload in zip(pages, payloads):
        groups[payload].append(page["page_id"])
    expected = []
    for page, payload in zip(pages, payloads):
        first = max(groups[payload]) if len(payload) >= 1000 else page["page_id"]
        revisit = first != page["page_id"]
        expected.append({"page_id": page["page_id"], "payload_bytes": len(payload),
                         "payload_digest": hashlib.sha1(payload).hexdigest(),
                         "record_type": "revisit" if revisit else "response",
                         "refers_to": first if revisit else None})
    check(result(spark, queries.warc_revisits, folder), expected, "page_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_secret_patterns(spark, folder):
    patterns = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    expected = []
    for doc in rows(folder, "documents"):
        spans = []
        for k, (kind, pattern, group, least) in enumerate(patterns):
            flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
            spans += [(m.start(), k, kind, m.end()) for m in re.finditer(pattern, doc["text"] or "", flags)
                      if len(m[group]) >= least]
        spans.sort()
        expected.append({"doc_id": doc["doc_id"],
                         **{f"n_{kind}": sum(s[2] == kind for s in spans) for kind, *_ in patterns},
                         "base_sha256": sha(",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in spans))})
    check(result(spark, queries.secret_scan, folder), expected, "doc_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_passages(spark, folder):
    seen, expected = set(), []
    for doc in sorted(rows(folder, "documents"), key=lambda d: d["doc_id"]):
        data = (doc["text"] or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                removed[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        expected.append({"doc_id": doc["doc_id"], "n_bytes": len(data), "n_removed": sum(removed),
                         "n_spans": len(re.findall(b"\1+", bytes(removed))),
                         "kept_sha256": hashlib.sha256(kept).hexdigest()})
    check(result(spark, queries.repeated_passages, folder), expected, "doc_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_duplicates(spark, folder):
    docs, groups = rows(folder, "documents"), collections.defaultdict(list)
    plain = [re.sub("[\x20\x09-\x0D]", "", d["text"] or "") for d in docs]
    for doc, text in zip(docs, plain):
        groups[text].append((-len(doc["text"] or ""), doc["doc_id"]))
    expected = [{"doc_id": d["doc_id"], "keep_id": min(groups[t])[1], "group_size": len(groups[t]),
                 "kept": min(groups[t])[1] == d["doc_id"], "text_sha256": sha(t)} for d, t in zip(docs, plain)]
    check(result(spark, queries.exact_duplicates, folder), expected, "doc_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates(spark, folder):
    sets = {}
    for doc in rows(folder, "documents"):
        words = re.findall("[^\x20\x09-\x0D]+", (doc["text"] or "").translate(LOWER))
        sets[doc["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = len(sets[a]), len(sets[b])
            if x and y and min(x, y) * 100 >= max(x, y) * 80:
                common = len(sets[a] & sets[b])
                if common * 100 >= (x + y - common) * 80:
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    expected = [{"doc_id": d, "n_shingles": len(sets[d]), "component_id": find(d), "kept": find(d) == d}
                for d in ids]
    check(result(spark, queries.near_duplicates, folder), expected, "doc_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_url_verdicts(spark, folder):
    expected = []
    for page in rows(folder, "pages"):
        host, path = re.search(r"(?s)://([^/?#]*)([^?#]*)", page["url"] or "").groups() \
            if "://" in (page["url"] or "") else ("", "")
        host = host.translate(LOWER)
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        expected.append({"page_id": page["page_id"], "host": host, "path": path, "rule": rule, "verdict": verdict})
    check(result(spark, queries.url_verdicts, folder), expected, "page_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_leaks(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = collections.defaultdict(set)
    for item in rows(folder, "benchmark"):
        found = words(item["text"])
        for i in range(max(1, len(found) - 9) if found and item["item_id"] is not None else 0):
            windows[tuple(found[i:i + 10])].add(str(item["item_id"]))
    expected = []
    for doc in rows(folder, "documents"):
        found, hit, items = words(doc["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if met := windows.get(tuple(found[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= met
        expected.append({"doc_id": doc["doc_id"], "n_words": len(found), "n_hit": len(hit), "n_items": len(items),
                         "items_sha256": sha(",".join(sorted(items))), "contaminated": bool(hit)})
    check(result(spark, queries.benchmark_leaks, folder), expected, "doc_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_mix(spark, folder):
    docs = {d["doc_id"]: d for d in rows(folder, "documents")}
    sizes = {i: len(re.findall("[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in docs.items()}
    total = collections.Counter()
    for i, d in docs.items():
        total[d["source"]] += sizes[i]
    sources = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    target, left, open_ = dict.fromkeys(sources, 0.0), float(sum(total.values())), set(sources)
    while left > 1e-6 and open_:
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        left = sum(max(target[s] - 3 * total[s], 0) for s in open_)
        full = {s for s in open_ if target[s] >= 3 * total[s]}
        target.update({s: 3.0 * total[s] for s in full})
        open_ -= full
    found = result(spark, queries.source_mix, folder)
    assert {r["doc_id"] for r in found} == set(docs) and len(found) == len(docs)
    taken = collections.Counter()
    for r in found:
        source = docs[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], total[source])
        assert r["target"] == pytest.approx(target[source], rel=1e-9)
        assert r["taken"] <= 3 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
        taken[source] += r["taken"]
    largest = {s: max(sizes[i] for i, d in docs.items() if d["source"] == s) for s in sources}
    for s in sources:
        assert abs(taken[s] - target[s]) <= largest[s]
    again = {r["doc_id"]: r["positions"] for r in result(spark, queries.source_mix, folder)}
    assert again == {r["doc_id"]: r["positions"] for r in found}


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_mix_sorts_all_copies(spark, folder):
    found = result(spark, queries.source_mix, folder)
    assert all(len(r["places"]) == len(r["positions"]) for r in found)
    copies = sorted((p, r["doc_id"], place) for r in found for p, place in zip(r["positions"], r["places"]))
    assert [place for _, _, place in copies] == list(range(1, len(copies) + 1))
