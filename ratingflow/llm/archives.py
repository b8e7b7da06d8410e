"""Conversion of legacy ARC web archives to WARC, and a reader for the result.

An ARC file opens with a version block that names the fields of all later header lines; each header line ends with
the length of its record. WARC wants more: an identifier, an ISO timestamp, a record type and digests. They are made
here from what the ARC record holds. Of equal payloads, the earliest capture becomes a response and the others
revisits of it, across all files.

Files are read and written record by record, so a task holds one record at a time. Only digests are shuffled.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import locate

#: Fields of the header lines of both versions, for files whose version block is damaged.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: A smaller payload is never a revisit: its record would save nothing.
REVISIT_BYTES = 100
COMPRESSION = 1


class ArcRecord(NamedTuple):
    number: int  # in its file, the version block being 0
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    cut: bool  # the file ends before the declared length


def open_archive(address: str) -> BinaryIO:
    """An archive file as plain bytes, whether it is compressed or not."""
    store, path = locate(address)
    raw = io.BufferedReader(store.open_input_stream(path), 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


def read_arc(archive: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, its version block first.

    Header lines are read by the field names of the version block. A URL may hold spaces. A line that is no header is
    skipped, so reading goes on after a damaged record.
    """
    fields, number = ARC_FIELDS["1"].split(), 0
    while line := archive.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        opening = parts[0].startswith("filedesc:")
        names = ARC_FIELDS["1" if len(parts) == 5 else "2"].split() if opening else fields
        spare = len(parts) - len(names)
        if spare < 0 or not parts[-1].isdecimal():
            continue
        values = dict(zip(names, [" ".join(parts[:spare + 1]), *parts[spare + 1:]]))
        length = int(parts[-1])
        block = archive.read(length)
        if opening:
            about = block.decode("utf-8", "replace").split("\n")
            stated = about[1].split() if len(about) > 1 else []
            fields = stated if stated[-1:] == ["Archive-length"] else ARC_FIELDS["2" if about[0][:1] == "2"
                                                                                 else "1"].split()
        yield ArcRecord(number, values["URL"], values["IP-address"], values["Archive-date"],
                        values["Content-type"], block, len(block) < length)
        number += 1


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a record, blank line included, and its payload; without a header all is payload."""
    if block[:5] == b"HTTP/" and (end := re.search(rb"\r?\n\r?\n", block)):
        return block[:end.end()], block[end.end():]
    return b"", block


def warc_date(date: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO timestamp; missing parts are filled up, and anything else is the year 1970."""
    whole = date + "00000101000000"[len(date):]
    iso = f"{whole[:4]}-{whole[4:6]}-{whole[6:8]}T{whole[8:10]}:{whole[10:12]}:{whole[12:14]}Z"
    try:
        datetime.fromisoformat(iso)
        return iso
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_id(path: str, number: int) -> str:
    """The same record gets the same identifier in every run."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number}").urn


def warc_record(record: ArcRecord, path: str, original: tuple[str, str, str] | None) -> bytes:
    """One WARC record; ``original`` has the id, URL and date of the response that it revisits."""
    head, payload = split_http(record.block)
    kind = "warcinfo" if record.url.startswith("filedesc:") else "revisit" if original else "response" if head else "resource"
    block = head if original else record.block
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id(path, record.number)}>",
             f"WARC-Date: {warc_date(record.date)}",
             f"Content-Type: {'application/http;msgtype=response' if head else record.content_type}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if kind != "warcinfo":
        lines += [f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.ip}",
                  f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if original:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{original[0]}>",
                  f"WARC-Refers-To-Target-URI: {original[1]}", f"WARC-Refers-To-Date: {original[2]}"]
    if record.cut:
        lines.append("WARC-Truncated: unspecified")
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(header.encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def convert_archives(files: DataFrame, folder: str) -> DataFrame:
    """Write a WARC file under ``folder`` for each ARC file and return (path, records) of those files.

    ``files`` has their addresses in ``path``; null or repeated ones count once. The result has to be kept: reading it again
    converts again. Of equal payloads of at least ``REVISIT_BYTES`` in HTTP records, that with the earliest archive date
    is the response, then that of the first file and record.
    """
    paths = files.select("path").where("path is not null").distinct()
    # one task for each file
    paths = paths.repartition(max(1, paths.count()), "path")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with open_archive(path) as archive:
                for r in read_arc(archive):
                    head, payload = split_http(r.block)
                    if head and len(payload) >= REVISIT_BYTES:
                        rows.append((path, r.number, r.url, warc_date(r.date),
                                     hashlib.sha256(payload).digest()))
            yield pd.DataFrame(rows, columns=["path", "number", "url", "date", "digest"])

    indexed = paths.mapInPandas(index, "path string, number int, url string, date string, digest binary")
    first = indexed.groupBy("digest").agg(F.min(F.struct("date", "path", "number", "url")).alias("original"),
                                          F.count("*").alias("n")).where("n > 1")
    revisits = (indexed.select("path", "number", "digest").join(first, "digest")
                .where("original.path <> path or original.number <> number")
                .select("path", "number", F.col("original.path").alias("first_path"),
                        F.col("original.number").alias("first_number"),
                        F.col("original.url").alias("first_url"), F.col("original.date").alias("first_date")))

    def convert(own: pd.DataFrame, revisits: pd.DataFrame) -> pd.DataFrame:
        path, records = own["path"][0], 0
        originals = {r.number: (record_id(r.first_path, r.first_number), r.first_url, r.first_date)
                     for r in revisits.itertuples()}
        # a name for each attempt: the kept result names those that count
        target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, place = locate(target)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        with open_archive(path) as archive, store.open_output_stream(place, compression=None) as out:
            for record in read_arc(archive):
                out.write(warc_record(record, path, originals.get(record.number)))
                records += 1
        return pd.DataFrame({"path": [target], "records": [records]})

    return paths.groupBy("path").cogroup(revisits.groupBy("path")).applyInPandas(convert, "path string, records long")


def read_warc(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and the block of each record."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, archive.read(int(fields["content-length"]))


def read_archives(files: DataFrame) -> DataFrame:
    """The records of WARC files, without their payloads: record_id, record_type, date, url, http_header, payload_bytes,
    payload_digest (bare SHA-256, of the payload as read) and refers_to (the record that a revisit stands for).

    ``files`` has their addresses in ``path``; null ones are left out and repeated ones count once.
    """
    names = ["record_id", "record_type", "date", "url", "http_header", "payload_bytes", "payload_digest",
             "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with open_archive(path) as archive:
                for fields, block in read_warc(archive):
                    head, payload = split_http(block)
                    rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"],
                                 fields["warc-date"], fields.get("warc-target-uri"),
                                 head.decode("utf-8", "replace"), len(payload),
                                 hashlib.sha256(payload).hexdigest(),
                                 fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields
                                 else None))
            yield pd.DataFrame(rows, columns=names)

    paths = files.select("path").where("path is not null").distinct()
    return paths.repartition(max(1, paths.count()), "path").mapInPandas(
        read, "record_id string, record_type string, date string, url string, http_header string, payload_bytes long, payload_digest string, refers_to string")
