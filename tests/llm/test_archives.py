"""Round trips of pages through archives; all pages are made up."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from tourbillon.llm.archives import plan_records, read_archives, write_archives

PAGES = [(5, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (9, None, "<p>one</p>"), (3, "http://a/ 3", None),
         (4, "", ""), (7, "http://b", "é" * 5000), (8, "http://c\r\nX: y", "WARC/1.1\r\n\r\n" * 40), (None, "http://d", "<p>one</p>")]


def test_payloads_return_in_chunks_with_whole_digests(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = f"file://{scratch}/archives"
    paths = write_archives(plan_records(pages), folder, chunk_bytes=512)
    chunks = read_archives(paths, folder, chunk_bytes=512).collect()
    html = {str(i) if i else None: (h or "").encode() for i, _, h in PAGES}
    same = {"5": "2", "9": "2", None: "2", "4": "3"}
    assert len({r["record_id"] for r in chunks}) == len(PAGES)
    for record in html:
        rows = sorted((r for r in chunks if r["record_id"] == record), key=lambda r: r["chunk"])
        assert [r["last"] for r in rows] == [False] * (len(rows) - 1) + [True]
        last = rows[-1]
        assert last["refers_to"] == same.get(record)
        assert last["record_type"] == ("revisit" if record in same else "response")
        if record not in same:
            assert b"".join(bytes(r["data"]) for r in rows) == html[record] and all(len(r["data"]) <= 512 for r in rows)
        assert last["payload_bytes"] == len(html[record])
        assert last["payload_digest"] == base64.b32encode(hashlib.sha1(html[record]).digest()).decode()
    short = read_archives(paths, folder, payloads=False)
    assert short.count() == len(PAGES) and short.where(F.col("data").isNotNull()).count() == 0


def test_small_payloads_are_stored_and_empty_tables_work(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert plan_records(pages, min_bytes=11).where("refers_to is not null").count() == 0
    folder = f"file://{scratch}/none"
    assert read_archives(write_archives(plan_records(pages.limit(0)), folder), folder).collect() == []


def test_many_tasks_read_and_repeated_ids_keep_every_payload(spark, scratch):
    pages = spark.createDataFrame([(i % 10, None, f"<p>{i // 2}</p>") for i in range(40)], "page_id long, url string, html string")
    folder = f"file://{scratch}/many"
    paths = write_archives(plan_records(pages).repartition(8), folder)
    chunks = read_archives(paths, folder)
    assert chunks.select(F.spark_partition_id()).distinct().count() > 1
    rows = chunks.collect()
    assert len(rows) == 40
    assert {bytes(r["data"]) for r in rows if r["record_type"] == "response"} == {f"<p>{i}</p>".encode() for i in range(20)}
