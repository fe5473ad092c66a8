"""Top-k search against a full sort, and archives against their pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random

from pyspark.sql import functions as F

from lmkit.llm import vector_search, warc


def test_top_k_equals_a_full_sort(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, rng.uniform(-2, 2)]) for _ in range(6)]) for i in range(150)]
    rows += [(i, list(rows[i - 200][1])) for i in range(200, 230)]
    odd = [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (303, [math.inf] * 6), (None, [1.0] * 6), (310, [1.0]), (320, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, e array<float>").repartition(7)
    frame = frame.select("vec_id", vector_search.quantise(F.col("e")).alias("vector"))
    whole = {r["vec_id"]: r["vector"] for r in frame.collect() if r["vector"] is not None and r["vec_id"] is not None}
    assert not {300, 301, 302, 303} & set(whole) and {310, 320} <= set(whole)
    got = {}
    for r in vector_search.top_k(frame, F.col("vec_id") % 10 == 0, 5, query_block=4).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {i for i in whole if i % 10 == 0}
    for query, hits in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted(hits) == [(rank + 1, i, -cost) for rank, (cost, i) in enumerate(scores[:5])]


def test_top_k_of_few_rows(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(frame.limit(0), F.lit(True)).collect() == []


def test_archives_hold_every_page(spark, tmp_path):
    pages = [
        (5, "http://a.example/x y\r\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (3, None, "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
        (9, "http://b.example", None), (8, "http://c.example", ""), (4, "http://d.example", "Content-Length: 7\r\n\r\nz"),
        (None, "http://e.example", "only"), (6, "http://f.example", "short"), (7, "http://f.example", "short"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(warc.resolve_revisits(frame), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    first = {5: 3, 9: 8, 7: 6}
    for page_id, _, html in pages:
        body, row = (html or "").encode(), got[page_id]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row["payload_bytes"] == len(body) and row["refers_to"] == first.get(page_id)
        assert (row["record_type"], row["payload"]) == (("revisit", None) if page_id in first else ("response", body))
    for file in (tmp_path / "archives").glob("*.gz"):
        assert gzip.open(file).read(9) in (b"WARC/1.1\r", b"")
    larger = warc.resolve_revisits(frame, least_bytes=6).where("record_type = 'revisit'")
    assert [r["page_id"] for r in larger.collect()] == [5]
