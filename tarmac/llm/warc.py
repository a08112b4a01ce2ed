"""Web archives (WARC 1.1): written by Spark's text writer, read by a data source that looks at headers first."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from tarmac.llm.storage import stored

BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "payload_length": "x-payload-length",
}


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, as archives state it."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds digest and refers_to: of equal payloads the largest page_id is kept, and the other pages refer to it.

    Payloads of fewer than `min_bytes` bytes are always kept. So are all rows that share the largest page_id, and pages
    whose payload occurs under null ids only; other pages without an id refer to one with an id.
    """
    digested = pages.withColumn("digest", payload_digest(F.col("html").cast("binary")))
    # Only payloads that occur twice matter. Their list is stored first, so that Spark can broadcast it or split hot ones.
    counts = digested.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("rows"))
    largest = stored(counts.where("rows > 1").drop("rows"), "repeated-payloads")
    repeated = (F.octet_length("html") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("largest"))
    return digested.join(largest, "digest", "left").withColumn("refers_to", F.when(repeated, F.col("largest"))).drop("largest")


def archive_records(pages: DataFrame, date: str) -> Column:
    """The text of one record for each page, without the two line ends that close it."""
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), page_id, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("html")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Writes pages (page_id, url, html) as gzipped archives into a new folder; a null html is an empty payload.

    The text writer commits files as any Spark job does, so retried tasks leave no doubles and any store works.
    """
    full = with_revisits(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), min_bytes)
    records = full.select(archive_records(full, date).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path there.

    Spark's names for stores differ from those of the library that reads the archives; an unknown one is an error.
    """
    known = re.sub("^s3[an]://", "s3://", uri)
    known = re.sub("^dbfs:/+", "/dbfs/", known)
    try:
        return fs.FileSystem.from_uri(known)
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives can't be read from {uri}: {error}") from error


@dataclass
class ArchiveFile(InputPartition):
    """One archive file."""

    path: str


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank one, under lower-case names."""
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


class ArchiveReader(DataSourceReader):
    """Plans one partition for each file, and reads the blocks of wanted records only."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.path = options["path"]
        self.names = schema.names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes comparisons of header columns with given values, and returns all other filters to Spark."""
        for one in filters:
            column = one.attribute[0] if isinstance(one, EqualTo | In) else None
            if column not in COLUMNS or column == "payload_length":
                yield one
                continue
            values = {one.value} if isinstance(one, EqualTo) else set(one.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFile]:
        store, path = file_system(self.path)
        files = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.base_name[0] not in "._"]

    def values(self, headers: dict[str, str]) -> dict[str, str | int | None]:
        """The header columns of a record."""
        found: dict[str, str | int | None] = {column: headers.get(name) for column, name in COLUMNS.items()}
        found["payload_length"] = int(found["payload_length"]) if found["payload_length"] else None
        return found

    def records(self, stream: BinaryIO) -> Iterator[dict]:
        """The wanted records of an archive; of the others only the headers are looked at."""
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"an archive record should start here: {line[:80]!r}")
                continue
            headers = read_headers(stream)
            length = int(headers["content-length"])
            row = self.values(headers)
            if "payload" not in self.names or any(row[column] not in values for column, values in self.wanted.items()):
                while length > 0 and (skipped := len(stream.read(min(length, BATCH_BYTES)))):
                    length -= skipped
                if all(row[column] in values for column, values in self.wanted.items()):
                    yield row
                continue
            block = stream.read(length)
            if headers.get("content-type", "").startswith("application/http"):
                block = re.split(rb"\r?\n\r?\n", block, maxsplit=1)[-1]
            yield row | {"payload": block}

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.names])
        rows, size = [], 0
        with store.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for row in self.records(stream):
                rows.append(row)
                size += len(row.get("payload", b"")) + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """Format `warc`: a folder of archives, gzipped or not.

    Leave `payload` out of the schema given to the reader to skip all blocks. Spark pushes filters on header columns
    down to the files; the source needs spark.sql.python.filterPushdown.enabled, which `read_archives` sets.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        texts = ", ".join(f"{name} string" for name in COLUMNS if name != "payload_length")
        return f"{texts}, payload_length long, payload binary"

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options, schema)


def read_archives(spark: SparkSession, folder: str, columns: str | None = None) -> DataFrame:
    """The records of a folder of archives. `columns` is a schema with fewer columns; one without payload is fastest."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc")
    return (reader.schema(columns) if columns else reader).load(folder)
