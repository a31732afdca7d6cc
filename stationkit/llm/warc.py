"""Web archives (WARC): write pages as captures, and read archives back as one row per capture.

A capture is a transaction of several records: the request, the response (or,
for a payload that the archive holds already, a revisit) and metadata. They
name each other in ``WARC-Concurrent-To`` and may lie anywhere in the archive.

Files are read and written by Spark's text source with the blank line that
ends a record as separator, so archives may lie in any storage Spark reaches,
no file is held in memory as a whole, and a task's memory is bounded by its
largest record. Blank lines inside a record only cut it into pieces, which the
reader joins by the record's stated length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators.joins import bounded_broadcast

END = b"\r\n\r\n"
#: Payloads of fewer bytes are always stored, as a revisit record wouldn't be smaller.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: Column) -> Column:
    """Header lines, without those that are null."""
    return F.concat_ws("\r\n", *lines)


def _field(name: str, value: Column) -> Column:
    """A header line; null for a null value. Line breaks in the value become spaces, so it can't add lines."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))


def _record(kind: Column, name: Column, url: Column, media: str, block: Column, *more: Column) -> Column:
    head = _lines(F.lit("WARC/1.1"), _field("WARC-Type", kind), _field("WARC-Record-ID", name), _field("WARC-Target-URI", url), *more,
                  F.lit(f"Content-Type: {media}"), _field("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(END.decode()), block)


def write_captures(pages: DataFrame, path: str, archive: str = "pages", id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str | None = None) -> None:
    """Archive every page as request, response or revisit, and metadata, in gzip files below ``path``.

    Of pages with equal payloads of :data:`LEAST_REVISIT_BYTES` or more, the
    one with the smallest id becomes a response and the others revisit it;
    all shorter ones are responses. Record ids are URNs of the archive's name
    and the page's id. A null text is an empty payload; pages without an id
    come after all others, and revisit them. Pages that share an id all
    are archived. ``date`` is the capture time (ISO 8601), by default now.
    """
    page = pages.select(F.col(id_col).cast("string").alias("_name"), F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("_html"))
    page = page.withColumn("_digest", F.sha2(F.col("_html").cast("binary"), 256))
    long_enough = F.octet_length("_html") >= LEAST_REVISIT_BYTES
    # Only payloads that repeat are looked up; most pages find nothing and stay where they are.
    repeated = (page.where(long_enough).groupBy("_digest").agg(F.min("_id").cast("string").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select("_digest", "_first"))
    page = page.join(bounded_broadcast(repeated), "_digest", "left")
    revisit = F.coalesce(F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("_name")), F.lit(False))

    def urn(part: str, name: Column) -> Column:
        return F.concat(F.lit(f"<urn:x-{archive}:"), F.coalesce(name, F.lit("")), F.lit(f":{part}>"))

    when = F.lit(date) if date else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    stamp, capture = _field("WARC-Date", when), urn("response", F.col("_name"))
    together = _field("WARC-Concurrent-To", capture)
    address = F.regexp_extract("_url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract("_url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    target = F.regexp_replace(F.when(address == "", "/").otherwise(F.coalesce(address, F.lit("/"))), r"\s", "%20")
    request = F.concat(_lines(F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1")), _field("Host", F.coalesce(host, F.lit("")))), F.lit(END.decode()))
    answer = F.concat(_lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                             _field("Content-Length", F.octet_length("_html").cast("string"))), F.lit(END.decode()))
    body = F.when(revisit, answer).otherwise(F.concat(answer, F.col("_html")))
    records = F.array(
        _record(F.lit("request"), urn("request", F.col("_name")), F.col("_url"), "application/http; msgtype=request", request, stamp, together),
        _record(F.when(revisit, "revisit").otherwise("response"), capture, F.col("_url"), "application/http; msgtype=response", body, stamp,
                _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("_digest"))),
                F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")), F.when(revisit, _field("WARC-Refers-To", urn("response", F.col("_first"))))),
        _record(F.lit("metadata"), urn("metadata", F.col("_name")), F.col("_url"), "application/warc-fields",
                _lines(_field("page-id", F.col("_name")), F.lit("fetcher: archive")), stamp, together))
    page.select(F.explode(records).alias("value")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


RECORD = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("block_head", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
RECORD_COLUMNS = ("record_type string, record_id string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
                  "block_head string, payload binary, payload_bytes long, payload_digest string")


def _headers(text: bytes) -> list[tuple[str, str]]:
    """Names in lower case and values of the lines after the first."""
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").replace("\r\n ", " ").split("\r\n")[1:])
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def _raw_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and block of each record, from the pieces between blank lines of one file after the other."""
    for path, piece in pieces:
        head = piece.lstrip(b"\r\n")
        if not head:
            continue  # what ends a record beside its blank line
        if not head.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a record, found {head[:40]!r}")
        headers = _headers(head)
        length = int(dict(headers).get("content-length", 0))
        # Each piece is followed by the separator, in which a block may end as well.
        block, have = [], -len(END)
        while length and (not block or have + len(END) < length):
            found, piece = next(pieces, (None, b""))
            if found != path:
                raise ValueError(f"{path}: the last record is cut off")
            block.append(piece)
            have += len(END) + len(piece)
        yield headers, (END.join(block) + END)[:length]


def _parsed(headers: list[tuple[str, str]], block: bytes, payloads: bool) -> dict:
    """The columns of one record. A revisit's payload is described by its headers alone."""
    named = dict(headers)
    kind, head, payload = named.get("warc-type"), None, block
    if named.get("content-type", "").replace(" ", "").startswith("application/http"):
        start, _, payload = block.partition(END)
        head = start.decode("utf-8", "replace")
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        stated = dict(_headers((head or "").encode())).get("content-length", "")
        size = int(stated) if stated.isdigit() else None
        digest = named.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {"record_type": kind, "record_id": named.get("warc-record-id"), "target_uri": named.get("warc-target-uri"),
            "date": named.get("warc-date"), "concurrent_to": [v for k, v in headers if k == "warc-concurrent-to"],
            "refers_to": named.get("warc-refers-to"), "block_head": head,
            "payload": payload if payloads or kind == "metadata" else None, "payload_bytes": size, "payload_digest": digest}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzip archives below ``path``, with the size and SHA-256 of its payload as read.

    Without ``payloads`` only metadata records carry theirs. A file that isn't
    compressed would be split among tasks within records, so it is refused;
    so is a broken archive.
    """
    pieces = spark.read.option("lineSep", END.decode()).text(path)
    if any(not f.endswith(".gz") for f in pieces.inputFiles()):
        raise ValueError("archives must be gzip files (.gz)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = ((p, v) for b in batches for p, v in zip(b["path"].to_pylist(), b["value"].to_pylist()))
        rows, size = [], 0
        for headers, block in _raw_records(each):
            rows.append(_parsed(headers, block, payloads))
            size += len(block)
            if size > 1 << 23 or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    return pieces.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORD_COLUMNS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource, with its request and metadata nested.

    Columns: ``record_id, record_type, target_uri, date, refers_to, block_head,
    payload, payload_bytes, payload_digest``, ``request`` (a struct, null if
    there is none) and ``metadata`` (a map of the fields of its metadata
    records). The other records of a transaction may name the capture, or the
    capture may name them. Records that share an id each keep their row.
    Requests and metadata without a capture have none.
    """
    main = records.where(F.col("record_type").isin("response", "revisit", "resource"))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    fields = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    others = others.select("record_id", "concurrent_to", fields.alias("fields"), F.when(F.col("record_type") == "request", F.struct(
        "record_id", "date", "block_head", "payload_bytes")).alias("request"))
    named = others.select(F.explode("concurrent_to").alias("capture"), "request", "fields")
    naming = main.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id")).distinct()
    named = named.unionByName(naming.join(others, "record_id").select("capture", "request", "fields"))
    beside = (named.groupBy("capture").agg(F.min("request").alias("request"), F.array_join(F.array_sort(F.collect_set("fields")), "\r\n").alias("_fields")))
    pairs = F.transform(F.filter(F.split("_fields", "\r\n"), lambda line: line.contains(":")), lambda line: F.struct(
        F.trim(F.substring_index(line, ":", 1)).alias("key"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    # A field found twice keeps its first value.
    first = F.filter(pairs, lambda pair, i: F.array_position(F.transform(pairs, lambda p: p["key"]), pair["key"]) == i + 1)
    return (main.drop("concurrent_to").join(beside, main["record_id"] == beside["capture"], "left")
            .select(*[c for c in main.columns if c != "concurrent_to"], "request", F.map_from_entries(first).alias("metadata")))
