"""Archives round trip; all pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib

from tenderlake.llm import web_archive

PAGES = [(1, "http://b.example.com/x?q=1", "<p>one</p>"), (2, "http://a.example.com/", "<p>one</p>"), (3, None, None),
         (4, "not a url\n[", ""), (5, "http://b.example.com/x?q=1", "ä" * 90_000), (6, "http://[bad", "WARC/1.1\r\n\r\n"),
         *((n, f"https://site{n % 5}.example.org:8080/{n}", f"page {n % 40}") for n in range(10, 200))]


def test_every_page_is_read_back(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 5_000)
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string")
    folder, directory = web_archive.archive_pages(pages)
    got = {r["page_id"]: r.asDict() for r in web_archive.read_captures(pages, folder, directory).collect()}
    stored = {html or "": n for n, _, html in PAGES}  # the last, and largest, id stays
    for n, _, html in PAGES:
        data = (html or "").encode()
        revisit = stored[html or ""] != n
        assert got[n] == {"page_id": n, "payload": None if revisit else bytearray(data), "payload_bytes": len(data),
                          "payload_digest": base64.b32encode(hashlib.sha1(data).digest()).decode(),
                          "record_type": "revisit" if revisit else "response", "refers_to": stored[html or ""] if revisit else None}
    index = web_archive.CaptureIndex(folder, sorted(map(tuple, directory.collect())))
    found = list(index.find(web_archive.capture_key(PAGES[0][1], 0).split(" ")[0] + " "))
    assert [int(key.split(" ")[1]) for key, _ in found] == [1, 5]
    files, where = web_archive._open(folder)
    with files.open_input_file(f"{where}/{found[0][1]['archive']}") as archive:
        assert gzip.decompress(archive.read()).startswith(b"WARC/1.1\r\n")


def test_no_pages_and_small_payloads(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder, directory = web_archive.archive_pages(pages.limit(0))
    assert web_archive.read_captures(pages.limit(0), folder, directory).count() == 0
    kinds = web_archive.with_first_captures(pages, least_bytes=8).filter("refers_to is not null").select("page_id").collect()
    assert [r[0] for r in kinds] == [1]
