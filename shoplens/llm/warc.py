"""Web archives (WARC 1.1) with dictionary-compressed records.

A Zstandard dictionary is built from a sample of the pages. Every archive file starts with
it in a skippable frame, followed by one compressed frame per record, so any record can be
read on its own and small pages still compress well. Pages whose payload was archived
before are written as revisits, which refer to the first record instead of repeating it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.binary_files import read_files, write_files

DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAFE = "".join(map(chr, range(33, 127))).replace("%", "").replace("<", "").replace(">", "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_sample(pages: DataFrame, records: int) -> DataFrame:
    """About ``records`` different payloads that aren't empty, chosen by their hash."""
    payloads = pages.where("html != ''").select("html")
    total = max(1, payloads.select(F.xxhash64("html")).distinct().count())
    chosen = F.pmod(F.xxhash64("html"), F.lit(2**31)) < int(2**31 * min(1, records / total))
    return payloads.where(chosen).distinct()


def build_dictionary(pages: DataFrame, records: int = 1000, size: int = 110_000) -> bytes:
    """A dictionary of about ``size`` bytes from about ``records`` different payloads. Samples
    too small to train on serve as the dictionary themselves."""
    samples = [r["html"].encode() for r in payload_sample(pages, records).collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def find_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest ``page_id`` with an equal payload, or null
    for the pages that hold it themselves. Repeated rows of that page hold it too."""
    keyed = pages.withColumn("_payload", F.sha2(F.coalesce("html", F.lit("")), 256))
    firsts = (keyed.groupBy("_payload").agg(F.min("page_id").alias("_first"),
                                            F.count(F.lit(1)).alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    # Narrow rows meet on the payload; whole pages only on their own id.
    revisits = (keyed.select("page_id", "_payload").distinct().join(firsts, "_payload")
                .where("page_id > _first")
                .select("page_id", "_payload", F.col("_first").alias("refers_to")))
    return keyed.join(revisits, ["page_id", "_payload"], "left").drop("_payload")


def format_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record. A revisit holds the HTTP header only, with the full payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=SAFE)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    body = http if refers_to is not None else http + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary: bytes,
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = 16_000_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) to archives in ``folder``.

    A file is closed once it holds ``file_bytes``. ``date`` is the capture time given to all
    records. A null ``html`` is an empty payload; a null ``url`` leaves its header out.
    """
    start = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary)
        trained.precompute_compress(level=3)
        compress = zstandard.ZstdCompressor(dict_data=trained).compress
        file = io.BytesIO()

        def closed():
            content = file.getvalue()
            file.seek(0)
            file.truncate()
            return pa.record_batch([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in columns)):
                if not file.tell():
                    file.write(start)
                file.write(compress(format_record(
                    page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                    refers_to.as_py(), date)))
                if file.tell() >= file_bytes:
                    yield closed()
        if file.tell():
            yield closed()

    columns = ["page_id", "url", "html", "refers_to"]
    write_files(pages.select(*columns).mapInArrow(run, "content binary"), "content", folder)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of one archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    trained = zstandard.ZstdCompressionDict(archive[8:8 + size])
    source = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(
        io.BytesIO(archive), read_across_frames=True), 1 << 16)
    while source.readline():
        fields = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        block = source.read(int(fields["content-length"]))
        if source.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record in ``folder``: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits, and for all
    unless ``payloads``). A response whose payload does not match its digest is an error."""

    def make():
        def row(fields: dict[str, str], block: bytes):
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            response = fields["warc-type"] == "response"
            if response and payload_digest(payload) != digest:
                raise ValueError(f"record {fields['warc-record-id']} has a wrong digest")
            page = [fields[k][len("<urn:page:"):-1] if k in fields else None
                    for k in ("warc-record-id", "warc-refers-to")]
            url = fields.get("warc-target-uri")
            return (page[0], None if url is None else unquote(url), fields["warc-type"], page[1],
                    digest, int(http.rpartition(b"Content-Length: ")[2]),
                    payload if response and payloads else None)

        def apply(batch):
            rows = [row(*record) for archive in batch.column("content")
                    for record in parse_records(archive.as_py())]
            return dict(zip(names, zip(*rows) if rows else [[]] * len(names)))

        return apply

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes",
             "payload"]
    return map_batches(read_files(spark, folder).select("content"), make,
                       "page_id string, url string, record_type string, refers_to string, "
                       "payload_digest string, payload_bytes long, payload binary")
