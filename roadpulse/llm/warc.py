"""Web archives: WARC files with an index of byte ranges, written and read by Spark tasks."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import open_folder, stored
from roadpulse.session import run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
PART_BYTES = 8 << 20
INDEX = "id long, url string, digest string, file string, offset long, length long, folder string"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, digest string, payload binary"


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that it can be read alone."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def page_record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response with the same one."""
    first = page["refers_to"]
    headers = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page['id'] is None else page['id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(page["url"] or "urn:unknown", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if first is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", REVISIT_PROFILE)]
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, http + (payload if first is None else b""))


def parse_record(member: bytes) -> dict:
    """Fields of one record; a revisit has no payload, only its size and digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    return {
        "id": page(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": page(headers.get("WARC-Refers-To")),
        "payload_bytes": int(sizes[0]),
        "digest": headers["WARC-Payload-Digest"].partition(":")[2],
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _arrow(spec: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in spec.split(", "))])


def write_archive(
    pages: DataFrame, folder: str | None = None, revisit_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one record for each page and return the archives' index.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the smallest id is a response and the others revisit it; rows that
    repeat the smallest id are responses too.  Null payloads are empty, and
    characters that an URL can't hold are percent-encoded.  The index has
    each record's id, URL, digest, file, offset and length; files that a
    failed attempt left behind aren't listed.
    """
    folder = folder or run_dir(pages.sparkSession, "archive")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("html") >= revisit_bytes)
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    joined = rows.join(stored(firsts, "first-records").hint("merge"), "digest", "left")
    records = joined.select("id", "url", "html", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for at in range(batch.num_rows):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                    info = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid4()}>"), ("WARC-Date", date), ("Content-Type", "application/warc-fields")]
                    offset = out.write(_record(info, b"format: WARC File Format 1.1\r\n"))
                page = {field: batch[field][at].as_py() for field in ("id", "url", "html", "digest", "refers_to")}
                length = out.write(page_record(page, date))
                index.append({**{k: page[k] for k in ("id", "url", "digest")}, "file": name, "offset": offset, "length": length, "folder": folder})
                offset += length
            yield pa.RecordBatch.from_pylist(index, schema=_arrow(INDEX))
        if out:
            out.close()

    return stored(records.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that a selection of index rows names.

    The rows are ordered by file and offset.  Ranges that lie close together
    are fetched with one read of up to 8 MB, and each record is then
    unpacked alone.  Returns id, URL, type, the response that a revisit
    refers to, size and digest of the full payload, and the payload of
    responses.
    """
    parts = 1 + (index.agg(F.sum("length")).first()[0] or 0) // PART_BYTES
    places = index.select("folder", "file", "offset", "length").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start = batch.to_pylist(), 0
            while start < len(rows):
                first, end, stop = rows[start], start + 1, rows[start]["offset"] + rows[start]["length"]
                while end < len(rows) and rows[end]["file"] == first["file"] and rows[end]["folder"] == first["folder"]:
                    reach = rows[end]["offset"] + rows[end]["length"]
                    if rows[end]["offset"] > stop + GAP_BYTES or reach > first["offset"] + READ_BYTES:
                        break
                    end, stop = end + 1, max(stop, reach)
                system, path = open_folder(first["folder"])
                with system.open_input_file(f"{path}/{first['file']}") as archive:
                    chunk = archive.read_at(stop - first["offset"], first["offset"])
                found = []
                for row in rows[start:end]:
                    at = row["offset"] - first["offset"]
                    found.append(parse_record(chunk[at : at + row["length"]]))
                yield pa.RecordBatch.from_pylist(found, schema=_arrow(RECORDS))
                start = end

    return places.mapInArrow(read, RECORDS)
