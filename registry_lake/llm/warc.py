"""Web archives of individually compressed records that share a Zstandard dictionary.

Small pages compress badly on their own and can't be read alone when compressed together. Here
each archive begins with a dictionary built from its own records, in a skippable frame, followed by
one frame for each record. So any record can be read with only the dictionary and its own bytes.
"""

from __future__ import annotations

import hashlib
import io
import struct
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.sources.lake import filesystem, fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[filesystem.__module__])

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
# The dictionary is built from an archive's first records, as many as hold this many bytes.
SAMPLE_BYTES = 8 * 1024 * 1024
ARCHIVE_BYTES = 1024 ** 3
# Shorter payloads are stored again rather than referred to.
SMALLEST_REVISIT = 100
MANIFEST_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """A response record, or a revisit that gives the length of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
        # White space would end the header; a page without address gets its id.
        f"WARC-Target-URI: {'%20'.join((url or '').split()) or f'urn:page:{name}'}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstd.ZstdCompressionDict:
    """A dictionary trained on ``records``, or their last bytes as they are if there are too few."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records)
    except zstd.ZstdError:
        return zstd.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstd.DICT_TYPE_RAWCONTENT)


def _write_archive(folder: str, records: Iterator[bytes]) -> tuple[str, int, int] | None:
    """Write one archive of up to ``ARCHIVE_BYTES``: its path, records and bytes, or None."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return None
    dictionary = build_dictionary(sample)
    data = dictionary.as_bytes()
    dictionary.precompute_compress(level=9)
    compressor = zstd.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    # A name of its own for each attempt: a task that runs again never meets its old file.
    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
    fs, target = filesystem(path)
    fs.create_dir(target.rpartition("/")[0], recursive=True)
    count, written = 0, 8 + len(data)
    with fs.open_output_stream(target) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for part in (sample, records):
            for r in part:
                frame = compressor.compress(r)
                out.write(frame)
                count, written = count + 1, written + len(frame)
                if part is records and written >= ARCHIVE_BYTES:
                    return path, count, written
    return path, count, written


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``); return the list of archives.

    A null page is an empty payload. Of the pages with equal payloads of ``SMALLEST_REVISIT`` bytes
    or more, the one with the smallest id is stored and the others refer to it. The list (``path``,
    ``records``, ``bytes``) is stored in ``folder``, too; files it doesn't name are left from tasks
    that failed. A page without an id is always stored. Repeated rows give a record each; other columns
    are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    large = digests.where(F.col("size") >= SMALLEST_REVISIT)
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
                                        ).where("refers_to < last").drop("last")
    revisits = large.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest")).join(revisits, ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                   for b in batches for i in range(0, b.num_rows, 100) for r in b.slice(i, 100).to_pylist())
        while done := _write_archive(folder, records):
            yield pa.record_batch([[v] for v in done], ["path", "records", "bytes"])

    rows.mapInArrow(run, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(path: str) -> Iterator[tuple]:
    """All records of an archive, in the order of ``RECORD_SCHEMA``; payloads are verified."""
    fs, source = filesystem(path)
    with fs.open_input_stream(source) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        decompressor = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(file.read(size)))
        stream = io.BufferedReader(decompressor.stream_reader(file, read_across_frames=True))
        while stream.readline():
            head = dict(line.split(": ", 1) for line in iter(lambda: stream.readline().decode().rstrip("\r\n"), ""))
            http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
            stream.read(4)
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            refers_to = head.get("WARC-Refers-To")
            if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{path}: {head['WARC-Record-ID']} is damaged")
            digits = lambda urn: urn.strip("<>").rpartition(":")[2]
            number = lambda urn: int(digits(urn)) if digits(urn) else None
            yield (number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                   refers_to and number(refers_to), int(http.rpartition(b": ")[2]), digest,
                   None if refers_to else payload)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all ``archives`` (column ``path``); a revisit's ``payload`` is null."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = read_records(path)
                while part := [r for _, r in zip(range(200), rows)]:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder beside the session's checkpoints and read them back."""
    return read_archives(write_archives(pages, fresh_dir(spark, "web-archives")))
