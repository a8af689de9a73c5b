import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodline.llm import queries
from moodline.llm.archive import POPULAR_MIN_USES, Archive, build_page_index
from moodline.llm.warc import read_warc, write_warc
from moodline.session import temporary_settings
from tests.compare import get_physical_plan, rows, read_table_rows
from tests.llm.samples import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic test data: one URL and one page body imitate WARC headers.
PAGES = [
    (1, "http://example.org/a", "<p>é😀</p>"),
    (3, "http://example.org/b c\r\nWARC-Type: forged", "<p>é😀</p>"),
    (2, None, "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (4, "http://example.org/é", None),
    (5, "", ""),
    (6, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (7, "http://example.org/twice", "twice"),
    (7, "http://example.org/twice", "twice"),
    (0, "http://example.org/twice", "twice"),
    (8, "http://example.org/long", generate_text(1, 200_000)),
]


def build_expected_index(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: n
        for n, payload in sorted(row for row in payloads if row[0] is not None)
    }
    index_rows = []
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_revisit_bytes and page_id != max_id_by_payload[payload]
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        index_rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows(index_rows)


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


@pytest.mark.parametrize("pages, min_bytes", [(PAGES, 0), (PAGES, 6), ([], 0)])
def test_pages_round_trip_through_warc_files(spark, tmp_path, pages, min_bytes):
    archive = Archive(spark, f"{tmp_path}/an archive")
    warc_dir = f"{tmp_path}/the files"
    archive.write_pages(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)), min_bytes
    )
    write_warc(archive.records(), warc_dir)
    assert rows(build_page_index(read_warc(spark, warc_dir))) == build_expected_index(
        pages, min_bytes
    )
    payload_tables = [
        pq.read_table(file) for file in tmp_path.glob("an archive/payloads/*.parquet")
    ]
    assert sum(map(len, payload_tables)) == len({html or "" for *_, html in pages})


def test_external_warc_files_are_rebuilt_byte_for_byte_from_bucketed_payloads(
    spark, tmp_path
):
    headers = b"Content-Type: application/http\r\nX-Odd:\t\xff value \r\n"
    files = {
        "a b.warc.gz": make_warc_record(b"WARC-Type: warcinfo\r\n", b"software: x\r\n")
        + b"".join(
            make_warc_record(headers, b"HTTP/1.0 %d\r\n\r\nhot" % n)
            for n in range(POPULAR_MIN_USES)
        ),
        "c.warc.gz": make_warc_record(headers, b"HTTP/1.0 200\n\n\x00\xfe\r\n\r\n")
        + make_warc_record(headers, b"GET /") * 2,
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b.warc.gz").write_bytes(gzip.compress(files["a b.warc.gz"]))
    (tmp_path / "in/c.warc").write_bytes(files["c.warc.gz"])
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.write_records(read_warc(spark, f"{tmp_path}/in"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Bucketed: true" in get_physical_plan(archive.records())
        write_warc(archive.records(), f"{tmp_path}/out")
    assert {
        f.name: gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*")
    } == files


def test_detects_corrupt_payload_and_truncated_file(spark, tmp_path):
    """The payload and the file are corrupted on purpose."""
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.write_pages(table(spark, PAGES[:1], PAGE_SCHEMA))
    (file,) = tmp_path.glob("archive/payloads/part-*")
    pq.write_table(
        pq.read_table(file).set_column(1, "payload", pa.array([b"changed"])), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"0123456789")[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_query_indexes_every_page(spark, small_dir):
    expected = build_expected_index(read_table_rows(small_dir, "pages"))
    assert rows(queries.archived_pages(spark, small_dir)) == expected
