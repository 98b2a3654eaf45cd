"""Web archives, URL rules and vector search."""

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest

from skyledger.llm.url_rules import Rule, judge_urls
from skyledger.llm.vector_search import search_vectors
from skyledger.llm.warc import read_warc, write_warc

PAGES = "page_id long, url string, html string, key string"


def test_archive_round_trip(spark, scratch):
    bodies = ["<p>é</p>\r\n\r\nx", None, "", "same", "same", "WARC/1.1\r\n\r\n", "y" * 300_000, "same"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.b/{i} \n", b, "k") for i, b in enumerate(bodies)], PAGES)
    write_warc(pages.repartition(3), scratch)
    rows = {r.page_id: r for r in read_warc(spark, scratch).collect()}
    first = {}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        original = first.setdefault(data, i)
        row = rows[i]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload_bytes == len(data) and row.url == (None if i == 3 else f"http://a.b/{i}%20%0A")
        assert (row.record_type, row.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert row.payload == (data if original == i else None)
    revisits = read_warc(spark, scratch).where("record_type = 'revisit' and refers_to in (1, 3)")
    assert sorted(r.page_id for r in revisits.collect()) == [2, 4, 7]
    # Any gzip reader can unpack the members.
    names = [n for n in os.listdir(scratch) if n.endswith(".gz")]
    assert sum(gzip.open(os.path.join(scratch, n)).read().count(b"WARC-Type: ") for n in names) == len(bodies)


def test_archives_of_other_writers_and_leftovers(spark, scratch):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    http = "HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    data = gzip.compress(head.format("warcinfo", 5, "a: b\n").encode()) + gzip.compress(head.format("response", len(http), http).encode())
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(data)
    assert [(r.page_id, r.payload) for r in read_warc(spark, scratch).collect()] == [(None, b"hi")]
    # Once a finished job lists its files, what failed tasks left behind does not count.
    write_warc(spark.createDataFrame([], PAGES), scratch)
    assert read_warc(spark, scratch).count() == 0


def test_longest_rule_decides(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/e")]
    urls = {
        "http://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/#f": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?u=http://x.net/e": ("example.com", "", None, "allow"),
        "x://badexample.net/es": ("badexample.net", "/es", "net/e", "block"),
        "http://com:80/": ("com:80", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    assert [tuple(r)[1:] for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(urls.values())
    assert judge_urls(pages.where("false"), rules).count() == 0


@pytest.mark.parametrize("share", [0.65, 1.0])
def test_nearest_vectors(spark, share):
    points = np.random.default_rng(5).normal(size=(3000, 9)).astype(np.float32)
    points[100:1900] = points[0]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 9), (5003, [float("nan")] * 9), (5004, [None] * 9), (5005, [1.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = vectors.where("vec_id % 100 = 0")
    found = {}
    for r in search_vectors(vectors, queries, share=share).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 3000, 100):
        away = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        exact = sorted((d, i) for i, d in enumerate(away) if i != q)[:10]
        assert len(found[q]) == 10 and all(d == pytest.approx(away[i]) for d, i in found[q])
        hits += len({i for _, i in exact} & {i for _, i in found[q]})
    assert set(found) == set(range(0, 3000, 100)) and hits >= (300 if share == 1 else 270)
    assert search_vectors(vectors.where("false"), queries).count() == 0
    assert search_vectors(vectors.where("vec_id in (0, 1, 2)"), queries).count() == 2 + 3 * (len(found) - 1)


def test_probed_cells_are_never_broadcast(spark):
    rows = [(i, [float(i % 7), float(i % 11 + 1)]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search_vectors(vectors, vectors.where("vec_id % 20 = 0"), 3)
    assert found.count() == 60
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    blocks = [line for line in plan.splitlines() if "Join Inner" in line and "rightHint=(strategy=merge)" in line]
    assert len(blocks) == 1
