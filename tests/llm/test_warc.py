from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerflow.llm import warc


def test_records_come_back_and_revisits_refer_to_the_last_page(spark):
    rows = [(1, "http://a/é\r\nx", "same"), (2, None, None), (3, "http://b", "same"), (4, "http://c", "é" * 9), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = "file://" + tempfile.mkdtemp(prefix="warc-test-")
    index = warc.write_archives(warc.revisits(pages, min_bytes=1), folder, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 3, 4),
        2: ("response", None, 0),
        3: ("response", None, 4),
        4: ("response", None, 18),
        5: ("response", None, 0),
    }
    assert found[4].payload == ("é" * 9).encode() and found[1].url == "http://a/%C3%A9%0D%0Ax"
    some = warc.read_records(index.filter(F.col("page_id") == 4), folder).collect()
    assert [r.page_id for r in some] == [4]
    assert warc.revisits(pages.limit(0)).count() == 0
