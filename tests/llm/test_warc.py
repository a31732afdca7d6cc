"""Web archives: exact round trips of invented pages, and hand-made archives of other writers."""

import gzip
import hashlib
import os
from collections import Counter

import pytest

from stationkit.llm import warc

LONG = "Lines\r\n\r\nwith blank ones\n\n" * 10
PAGES = [(7, "https://a.example/x?q=1#top", LONG), (3, "https://b.example", LONG), (9, None, LONG), (None, "http://c.example/ü b", LONG),
         (4, "x\r\nWARC-Type: response", "tail\r\n\r\n"), (5, "ftp:", "\r\n\r\n\r\n"), (6, "", ""), (8, "https://d.example/", None),
         (10, "https://d.example/", "ü" * 49 + "\r"), (11, "https://d.example/", "ü" * 49 + "\r"), (12, "https://e.example/", "WARC/1.1\r\n\r\n" * 20_000),
         (7, "https://a.example/x?q=1#top", LONG), (2, "https://f.example/", "end\r\n"), (1, "https://f.example/", "\n\r\n\r")]
SCHEMA = "page_id long, url string, html string, _digest int"


def archived(spark, pages, path):
    table = spark.createDataFrame([(*p, 1) for p in pages], SCHEMA).coalesce(2)
    warc.write_captures(table, path, date="2024-05-01T00:00:00Z")
    return warc.captures(warc.read_records(spark, path))


def test_pages_come_back_byte_for_byte(spark, scratch):
    found = archived(spark, PAGES, f"{scratch}/archive").collect()
    assert len(found) == len(PAGES)
    rows = Counter()
    for i, _, html in PAGES:
        payload = (html or "").encode()
        revisits = html == LONG and i != 3
        rows[i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisits else "response",
             "<urn:x-pages:3:response>" if revisits else None, b"" if revisits else payload] += 1
    assert rows == Counter((int(r.metadata["page-id"]) if r.metadata.get("page-id") else None, r.payload_bytes, r.payload_digest, r.record_type,
                            r.refers_to, bytes(r.payload)) for r in found)
    assert {r.target_uri for r in found} >= {"https://b.example", None, "x  WARC-Type: response"}
    root = next(r for r in found if r.target_uri == "https://b.example")
    assert root.request.block_head == "GET / HTTP/1.1\r\nHost: b.example" and root.date == "2024-05-01T00:00:00Z"


def test_no_pages_give_an_empty_archive(spark, scratch):
    assert archived(spark, [], f"{scratch}/archive").count() == 0


def record(kind, name, block, *more):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(block)}"]
    return ("WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write(path, *members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        for member in members:
            out.write(gzip.compress(member))


def test_records_meet_across_files_whichever_names_the_other(spark, scratch):
    http = "Content-Type: application/http;msgtype=response"
    write(f"{scratch}/w/a.warc.gz", record("warcinfo", "i", b"software: made up\r\n"),
          record("response", "r1", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\r\n\r\n", http, "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To: <m1>"),
          record("resource", "r2", b"\xfe"))
    write(f"{scratch}/w/b.warc.gz", record("request", "q1", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http"),
          record("metadata", "m2", b"via: x: y\r\nvia: second\r\nnoise\r\n", "WARC-Concurrent-To: <r2>"), record("metadata", "m1", b"hops: 1"),
          record("metadata", "lost", b"a: b", "WARC-Concurrent-To: <nowhere>"))
    got = {r.record_id: r for r in warc.captures(warc.read_records(spark, f"{scratch}/w")).collect()}
    assert set(got) == {"<r1>", "<r2>"}
    assert bytes(got["<r1>"].payload) == b"\xff\x00\r\n\r\n" and got["<r1>"].request.record_id == "<q1>" and got["<r1>"].metadata == {"hops": "1"}
    assert bytes(got["<r2>"].payload) == b"\xfe" and got["<r2>"].request is None and got["<r2>"].metadata == {"via": "x: y"}


def test_broken_archives_are_refused(spark, scratch):
    write(f"{scratch}/cut/a.warc.gz", record("resource", "r", b"x" * 50)[:-30])
    with pytest.raises(Exception, match="cut off"):
        warc.read_records(spark, f"{scratch}/cut").collect()
    write(f"{scratch}/plain/a.warc", b"")
    with pytest.raises(ValueError, match="gzip"):
        warc.read_records(spark, f"{scratch}/plain")
