"""Web captures written as archives and read back."""

from __future__ import annotations

import hashlib

from bidwatch.llm.warc import assemble_captures, read_records, write_captures
from bidwatch.session import Scratch, scratch_path

#: Pages made up for the test; some hold what looks like a record's end or start.
LONG = "<p>" + "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 20
PAGES = [
    (5, "http://a.example/x y\n", LONG), (3, "http://b.example/", LONG), (9, None, LONG), (1, "u", None), (2, "u", ""), (4, "u", "same"),
    (6, "u", "same"), (7, "v", "\r\n\r\n" * 50), (8, "v", "x" * 100000), (10, "v", "\n"), (None, "v", LONG), (11, "w", "a" * 100), (12, "w", "a" * 100),
]


def test_round_trip(spark):
    path = scratch_path(spark, "archives")
    write_captures(spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, kind int"), path)
    with Scratch(spark) as scratch:
        rows = assemble_captures(read_records(spark, path), scratch).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(got) == 12
    for page, _, html in PAGES:
        if page is None:
            continue
        payload, r = (html or "").encode(), got[page]
        first = min(p for p, _, h in PAGES if p is not None and (h or "") == (html or ""))
        again = len(payload) >= 100 and first != page
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.response.kind, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert again or bytes(r.response.payload) == payload
        assert r.request.record_id != r.metadata.record_id != r.response.record_id


def test_repeated_pages(spark):
    """A capture per row, also where a made-up page comes twice or with two contents."""
    path, a, b = scratch_path(spark, "archives"), "a" * 200, "b" * 200
    pages = [(1, "u", a), (1, "u", a), (2, "v", b), (3, "w", a), (3, "w", a), (3, "w", b), (3, "w", "own")]
    write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    with Scratch(spark) as scratch:
        rows = assemble_captures(read_records(spark, path), scratch).collect()
    got = sorted((r.page_id, r.response.payload_digest, r.refers_to or 0) for r in rows)
    refers = {(3, a): 1, (3, b): 2}
    assert got == sorted((p, hashlib.sha256(h.encode()).hexdigest(), refers.get((p, h), 0)) for p, _, h in pages)


def test_no_pages(spark):
    path = scratch_path(spark, "archives")
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), path)
    with Scratch(spark) as scratch:
        assert assemble_captures(read_records(spark, path), scratch).count() == 0
