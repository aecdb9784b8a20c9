"""Web archives with an index: write WARC files, read back selected records.

Each record's length is known before anything is written, so the index
(archive, offset, length, URL, digest) comes first, from columns alone. The
archives are then written by Spark's text writer with the record terminator as
line separator, which gives plain, standard WARC files on any storage. Readers
take any selection of the index, sort it by place and fetch neighbouring
records with one byte-range read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.common import staged

#: Ends every record.
TERMINATOR = "\r\n\r\n"
#: Uncompressed bytes that one archive aims to hold.
ARCHIVE_BYTES = 32 << 20
#: Smaller payloads are stored in full each time, as a reference would save nothing.
MIN_REVISIT_BYTES = 100
#: One read spans records whose gap is at most this, up to the second figure in all.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20

RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, "
                 "payload_length bigint, payload_digest string, payload binary")


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record per row of ``pages`` (page_id, url, html), as text.

    Null html is an empty payload. Among equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes the one with the smallest page_id is stored and
    the others become revisits that refer to it. Control characters and spaces
    in a URL are percent-encoded or dropped from the header, so that no value
    can add header lines.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("payload_length"),
                       F.sha2(F.col("payload").cast("binary"), 256).alias("payload_digest"))
    # only digests that occur more than once matter, so the table to join with is small
    first = staged(rows.filter(F.col("payload_length") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
                   .filter("copies > 1").drop("copies"), "warc_first_copies")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_length").cast("string"), F.lit("\r\n\r\n"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    body = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "),
        F.regexp_replace(F.regexp_replace("url", " ", "%20"), r"[\x00-\x1F\x7F]", ""),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Refers-To: "), record_id(F.col("first_id")),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("payload_length"))).cast("string"),
        F.lit("\r\n\r\n"))
    return (rows.join(first, "payload_digest", "left").withColumn("revisit", revisit)
            .select("page_id", "url", "payload_digest", F.concat(header, body).alias("record")))


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` as WARC files under ``path``; returns their index.

    The index has page_id, url, payload_digest, archive, offset and length, and
    lies in ``path``/index. Archives are folders ``archive=N`` with one file.
    Repeated rows give repeated, equal records. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    total = pages.agg(F.sum(F.octet_length("html") + 600)).first()[0] or 0
    archives = max(1, -(-total // archive_bytes))
    records = page_records(pages).withColumn(
        "archive", F.pmod(F.xxhash64("page_id", "payload_digest"), F.lit(archives)).cast("int"))
    # records that tie in this order are equal byte for byte
    order = ["page_id", "payload_digest", "url"]
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    length = F.octet_length("record").cast("long")
    (records.select("page_id", "url", "payload_digest", "archive", length.alias("length"))
     .withColumn("offset", F.coalesce(F.sum(F.col("length") + len(TERMINATOR)).over(before), F.lit(0)))
     .write.parquet(f"{path}/index"))
    (records.repartition(archives, "archive").sortWithinPartitions("archive", *order)
     .select("archive", "record").write.partitionBy("archive")
     .option("lineSep", TERMINATOR).text(f"{path}/archives"))
    return spark.read.parquet(f"{path}/index")


def parse_record(data: bytes) -> tuple:
    """Fields of ``RECORD_SCHEMA`` from the bytes of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"),
            int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            None if revisit else payload)


def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of index rows (file, offset, length) that come sorted by place."""
    store, name, source = None, None, None

    def fetch(group: list[tuple[int, int]]) -> pa.RecordBatch:
        start = group[0][0]
        source.seek(start)
        data = source.read(group[-1][0] + group[-1][1] - start)
        rows = [parse_record(data[o - start:o - start + n]) for o, n in group]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
            names=[field.split()[0] for field in RECORD_SCHEMA.split(", ")])

    for batch in batches:
        group: list[tuple[int, int]] = []
        for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if group and (file != name or offset - sum(group[-1]) > MAX_GAP or offset + length - group[0][0] > MAX_READ):
                yield fetch(group)
                group = []
            if file != name:
                store, place = fs.FileSystem.from_uri(file)
                name, source = file, store.open_input_file(place)
            group.append((offset, length))
        if group:
            yield fetch(group)


def read_records(spark: SparkSession, path: str, selected: DataFrame) -> DataFrame:
    """Read the records that ``selected``, rows of the index, names.

    Returns page_id, url, record_type (response or revisit), refers_to,
    payload_length, payload_digest and payload (null for revisits).
    """
    files = (spark.read.format("binaryFile").load(f"{path}/archives")
             .select(F.regexp_extract("path", "archive=([0-9]+)", 1).try_cast("int").alias("archive"),
                     F.regexp_replace("path", "^file:/+", "file:///").alias("file")))
    places = selected.select("archive", "offset", "length").join(files, "archive").select("file", "offset", "length")
    # a task for each archive: index rows are too small to tell how much there is to read
    return (places.repartition(max(1, files.count()), "file").sortWithinPartitions("file", "offset")
            .mapInArrow(read_ranges, RECORD_SCHEMA))
