"""Read and write WARC files (ISO 28500) on the executors.

Each record is a row with two binary columns. `head` holds the raw WARC header and the HTTP header,
if present. `payload` holds the remaining bytes, excluding the record terminator.
"""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.frames import prepare_python_tasks
from moodline.storage.files import Location, write_named_files

LINE_END = "\r\n"

_RECORD_END = 2 * LINE_END.encode()
_RECORD_SCHEMA = "file string, record_no bigint, head binary, payload binary"
_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")

# The base32 alphabets used by Spark and by RFC 4648, respectively.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def sha1_base32(content: Column) -> Column:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return F.translate(F.concat(*groups), *_BASE32_ALPHABETS)

    return F.transform(F.array(F.sha1(content)), hex_to_base32)[0]


def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def header_field(name: str) -> Column:
    """Extract a field from the WARC header in `head`, or null if it is missing."""
    warc_header = F.substring_index(F.col("head").cast("string"), 2 * LINE_END, 1)
    return F.get(
        F.regexp_extract_all(warc_header, F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records to files in `output_dir`, compressing each as a separate gzip member.

    Records with `file` and `record_no` columns, such as those from `read_warc`, keep their original
    file and order. Otherwise, one file is written per partition, with no shuffle.
    """
    if {"file", "record_no"} <= set(records.columns):
        records = records.repartition("file").sortWithinPartitions("file", "record_no")
        path = F.regexp_replace("file", r"\.warc\z", ".warc.gz")
    else:
        path = F.format_string("part-%06d.warc.gz", F.spark_partition_id())
    content = F.concat("head", "payload", F.lit(_RECORD_END))
    serialized_records = records.select(path.alias("path"), content.alias("content"))
    write_named_files(
        serialized_records, output_dir, partial(gzip.compress, compresslevel=6, mtime=0)
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from a directory's `.warc` and `.warc.gz` files, adding `file` and `record_no`.

    Files are streamed, so only individual records must fit in memory. A corrupt file fails the job.
    """
    prepare_python_tasks(spark)
    connect, root = Location(spark, input_dir).for_tasks()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = connect()
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            name = unquote(uri.rpartition("/")[2])
            with file_system.open_input_stream(f"{root}/{name}") as stream:
                yield from _to_record_batches(
                    name, _parse_records(io.BufferedReader(stream, 1 << 16), name)
                )

    listing = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return listing.select("_metadata.file_path").mapInArrow(read_files, _RECORD_SCHEMA)


def _parse_records(
    stream: io.BufferedReader, name: str
) -> Iterator[tuple[bytes, bytes]]:
    for first_line in stream:
        if first_line.isspace():
            continue
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{name} has a record without a valid header")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{name} ends inside a record")
        payload_start = (
            _BLANK_LINE.search(block).end()
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else 0
        )
        yield warc_header + block[:payload_start], block[payload_start:]


def _to_record_batches(
    name: str, records: Iterator[tuple[bytes, bytes]]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record_no, (head, payload) in enumerate(records):
        rows.append(
            {"file": name, "record_no": record_no, "head": head, "payload": payload}
        )
        n_bytes += len(head) + len(payload)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
