"""Web pages as WARC archives in which every record can be read on its own.

Spark's text writer puts whole archives into one gzip stream each, as many tools do.  The normaliser inflates each stream once,
from front to back, writes every record again as a gzip member of its own and notes offset and length
of each member in an index file beside the archive.  Readers then fetch any record by its index entry.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import fresh_output_dir

_END = "\r\n\r\n"
_INDEX = "archive string, offset long, length long, record_id string"
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in base32: every five hexadecimal digits make four."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as text.  Of equal payloads of at least ``revisit_bytes`` bytes, the smallest ``page_id`` has a
    response record; the others have revisit records without the payload that refer to it."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    firsts = (pages.filter(F.col("bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    again = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return pages.join(firsts, "digest", "left").select(F.concat(header, F.lit(_END), block).alias("record"))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write the records of ``pages`` as archives of one gzip stream each."""
    records(pages, revisit_bytes).write.option("compression", "gzip").option("lineSep", _END).text(folder)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def _fields(stream) -> tuple[bytes, dict[str, str]]:
    """The next header with its closing empty line, and its fields; nothing at the end of the stream."""
    raw, fields = b"", {}
    while line := stream.readline():
        raw += line
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return raw, fields


def _normalised(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch.path):
            source, name = _opened(path)
            target, base = _opened(folder)
            archive = name.rsplit("/", 1)[1].split(".")[0] + ".warc.gz"
            trial, entries, offset = f"{base}/.{archive}.{uuid4().hex}", [], 0
            with (source.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
                  target.open_output_stream(trial, compression=None) as out):
                while (header := _fields(stream))[0]:
                    raw, fields = header
                    body = stream.read(int(fields["content-length"]))
                    if stream.read(4) != _END.encode():
                        raise ValueError(f"{path}: record {fields.get('warc-record-id')} doesn't end where it should")
                    member = gzip.compress(raw + body + _END.encode(), 6, mtime=0)
                    out.write(member)
                    entries.append((archive, offset, len(member), fields["warc-record-id"]))
                    offset += len(member)
            lines = "".join("\t".join(map(str, e)) + "\n" for e in entries)
            with target.open_output_stream(f"{trial}.index", compression=None) as out:
                out.write(lines.encode())
            target.move(trial, f"{base}/{archive}")  # a repeated task puts the same bytes in the same place
            target.move(f"{trial}.index", f"{base}/{archive}.index")
            yield pd.DataFrame({"archive": [archive], "n_records": [len(entries)]})
    return run


def normalise_archives(spark: SparkSession, source: str, folder: str) -> int:
    """Rewrite the one-stream archives in ``source`` into ``folder``, one member per record, with an index file each.

    Returns the number of records.  A file is streamed, so its size is not limited by memory.  Both folders must be reachable by
    Python on all executors: a shared mount or a store that Arrow opens.
    """
    file_system, path = _opened(folder)
    file_system.create_dir(path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    done = files.mapInPandas(_normalised(folder), "archive string, n_records long")
    return done.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]


def _fetched(folder: str):
    def number(urn: str | None) -> int | None:
        name = urn[1:-1].rsplit(":", 1)[1] if urn else ""
        return int(name) if name else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base = _opened(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for entry in batch.itertuples():
                if entry.archive != name:
                    name, archive = entry.archive, file_system.open_input_file(f"{base}/{entry.archive}")
                archive.seek(entry.offset)
                header, _, block = gzip.decompress(archive.read(entry.length)).partition(_END.encode())
                fields = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
                http, _, payload = block[:int(fields["Content-Length"])].partition(_END.encode())
                size = int(http.rsplit(b" ", 1)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and (
                        len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                    raise ValueError(f"{entry.archive}: payload of {entry.record_id} is damaged")
                rows.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                             number(fields.get("WARC-Refers-To"))))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the records of normalised archives say, each fetched by its index entry and checked against its digest."""
    index = (spark.read.schema(_INDEX).option("sep", "\t").option("pathGlobFilter", "*.index").csv(folder)
             .repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset"))
    return index.mapInPandas(_fetched(folder), _READ)


def archive_pages(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to normalised archives in a new folder and read them back.

    A null ``html`` is an empty payload; a null ``url`` leaves out the record's address.  A page without id always has a
    response record; rows repeated under the smallest id of a payload are all responses.  No pages: no records.
    """
    spark = pages.sparkSession
    folder = fresh_output_dir(spark, "archives")
    write_archives(pages, f"{folder}/streams", revisit_bytes)
    normalise_archives(spark, f"{folder}/streams", f"{folder}/members")
    return read_archives(spark, f"{folder}/members")
