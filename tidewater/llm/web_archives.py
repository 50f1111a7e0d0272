"""Web archives: old ARC files become WARC files, and WARC files are read back.

An ARC file starts with a block that names its version. The version decides
which fields stand in the line before each record; the last one is the length
by which the record is read. WARC asks for more than ARC has, so identifiers
come from a record's place, digests from its payload, and the type from its
content. Of records with the same payload only the first keeps it; the others
become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import keep

ARC_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
FILE_BYTES = 16 << 20
ROW_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HOT_SHARE = 1000

ARC_SCHEMA = "record_id string, url string, ip string, date string, content_type string, http_header binary, payload binary, payload_digest string"
WARC_SCHEMA = (
    "record_id string, record_type string, refers_to string, url string, date string, "
    "http_header binary, payload_bytes long, payload_digest string"
)


def digest(payload: bytes) -> str:
    """SHA-1 as archives write it, in base 32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _http_parts(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header with the empty line that ends it, and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[: end + 4], block[end + 4 :])


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, as rows of ``ARC_SCHEMA``.

    Lines where a record should start but that are no record's header are
    skipped, as are the remains of a record that is cut off.
    """
    fields, at = ARC_FIELDS[1], 0
    while at < len(data):
        start, end = at, data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)]
        at += len(line) + 1
        # Only the URL may hold spaces.
        values = line.decode("utf-8", "replace").rstrip().rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            values = line.decode("utf-8", "replace").split()
        if len(values) < 5 or not values[-1].isdecimal() or at + int(values[-1]) > len(data):
            continue
        block = data[at : at + int(values[-1])]
        at += len(block)
        if line.startswith(b"filedesc://"):
            fields = ARC_FIELDS.get(int(block[:1]) if block[:1].isdigit() else 1, ARC_FIELDS[1])
        elif len(values) == len(fields):
            header, payload = _http_parts(block)
            own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>"
            yield own_id, *values[:4], header, payload, digest(payload)


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as rows of ``WARC_SCHEMA``; what a payload says is measured, not copied."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").strip().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"]) + 4
        header, payload = _http_parts(data[start : at - 4])
        whole = fields["warc-type"] != "revisit"
        yield (
            fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields["warc-date"],
            header, len(payload) if whole else None, digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:"),
        )


def _read_files(spark: SparkSession, path: str, records: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in records(name.rsplit("/", 1)[-1], gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > ROW_BYTES:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, plain or compressed, but for the version blocks."""
    return _read_files(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder; of a revisit the payload's size is null."""
    return _read_files(spark, path, warc_records, WARC_SCHEMA)


def write_files(records: DataFrame, path: str, between: str, first: bytes = b"", file_bytes: int = FILE_BYTES) -> None:
    """Write the only column, a record's bytes, to compressed files of about ``file_bytes`` before compression.

    ``first`` starts every file and ``between`` follows every record. No record is cut.
    """
    column, end = records.columns[0], between.encode()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for record in batch[column]:
                held.append(record)
                size += len(record)
                if size >= file_bytes:
                    yield pd.DataFrame({"file": [first + end.join(held)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"file": [first + end.join(held)]})

    files = records.mapInPandas(run, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("lineSep", between).option("compression", "gzip").text(path)


def join_few(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join with a table that has each key once; keys that many rows share don't meet in one task.

    A key is frequent if it has more than one in ``HOT_SHARE`` of all rows
    that have one, so fewer than that many rows of the table are broadcast.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(key).alias("_n"))
    least = (counts.agg(F.sum("_n")).first()[0] or 0) / HOT_SHARE
    hot = table.join(F.broadcast(counts.where((F.col("_n") > least) & (F.col("_n") > HOT_SHARE)).select(key)), key)
    marked = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    rest = marked.where("_hot is null").select(rows.columns).join(table, key, "left")
    return marked.where("_hot").drop("_hot").unionByName(rest)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Turn a folder of ARC files into a new folder of WARC files.

    Of records with the same payload, also an empty one, the earliest is
    written whole (ties: the smaller identifier); the others are revisits,
    which keep their HTTP header. Records that are no HTTP response become
    resources. Dates that are cut short are taken as early as possible.
    """
    records = keep(read_arc(spark, arc_path), "arc-records")
    first = F.min(F.struct("date", "record_id"))["record_id"].alias("_first")
    shared = records.groupBy("payload_digest").agg(first, F.count("date").alias("_n")).where("_n > 1").drop("_n")
    found = join_few(records, keep(shared, "shared-payloads"), "payload_digest")
    revisit = F.coalesce(F.col("_first") != F.col("record_id"), F.lit(False))
    http = F.col("http_header").isNotNull()
    date = F.to_timestamp(F.concat("date", F.expr("substr('00010101000000', length(date) + 1)")), "yyyyMMddHHmmss")
    header = F.coalesce("http_header", F.lit(b""))
    block = F.when(revisit, header).otherwise(F.concat(header, "payload"))
    lines = {
        "WARC-Type": F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, F.col("_first")),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # concat_ws leaves out null fields.
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()])
    write_files(found.select(F.concat(F.concat(head, F.lit("\r\n\r\n")).cast("binary"), block).alias("record")), warc_path, "\r\n\r\n")


def resolved_records(records: DataFrame) -> DataFrame:
    """Add to every record of ``read_warc`` the HTTP header of the record that it revisits, and the size of its payload."""
    records = keep(records, "warc-records")
    whole = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http_header").alias("original_header"), F.col("payload_bytes").alias("_bytes")
    )
    out = join_few(records, whole, "refers_to")
    return out.withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes")
