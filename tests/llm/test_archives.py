"""Web archives: exact round trips, also with record headers inside payloads."""

import base64
import hashlib

import pytest

from textsieve.llm.archives import payloads, read_archives, write_archives

INNER = "WARC/1.1\r\nContent-Length: 5\r\n\r\n12345\r\n\r\n"
# Made-up pages: equal, empty, null and long ones, and some that look like archives.
PAGES = [(1, "<p>é hällo</p>"), (2, "<p>é hällo</p>"), (3, None), (4, ""), (5, f"x {INNER} y"),
         (6, "WARC/1.1\r\n"), (7, "tail\r\n\r\n" * 900), (8, INNER), (9, "WARC/1.1\r\n" * 3), (None, "no id")]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, compression):
    pages = spark.createDataFrame(PAGES, "page_id long, html string").selectExpr(
        "*", "'http://a.example/\r\nx' AS url", "1 AS digest")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        folder = write_archives(pages.coalesce(2), compression=compression)
        got = {r.page_id: r for r in payloads(read_archives(spark, folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(PAGES)
    for page_id, html in PAGES:
        data, r = (html or "").encode(), got[page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.refers_to == {2: 1, 4: 3}.get(page_id)
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload == (None if r.refers_to else html or "")


def test_small_payloads_are_all_responses(frame):
    pages = frame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")],
                  "page_id long, url string, html string")
    got = payloads(read_archives(pages.sparkSession, write_archives(pages, smallest_revisit=3)))
    assert {r.page_id: r.refers_to for r in got.collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_empty_table(frame):
    folder = write_archives(frame([], "page_id long, url string, html string"))
    assert read_archives(frame([], "x int").sparkSession, folder).count() == 0
