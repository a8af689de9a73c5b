"""Tests for reading delimited and XML corpus files. The malformed records are synthetic."""

from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from moodline.session import temporary_settings
from moodline.sources import xml_corpus
from moodline.sources.delimited import read_delimited_files
from moodline.sources.xml_records import parse_records
from moodline.storage.versions import read_table
from tests import samples
from tests.compare import create_input_df, get_physical_plan, rows
from tests.samples import make_xml_record

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"{n}%%%positive%%%text\r" if n % 7 else "" for n in range(1, 200)]
    (tmp_path / "long 100%.csv").write_text("\n".join(lines), newline="")
    (tmp_path / "short.csv").write_bytes(b"caf\xe9\n")
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        actual = rows(read_delimited_files(spark, str(tmp_path), encoding="ISO-8859-1"))
    expected = [(n, "long 100%.csv", line) for n, line in enumerate(lines, 1)]
    assert actual == rows([*expected, (1, "short.csv", "café")])


@pytest.mark.parametrize("limit", [0, 1000])
def test_split_reads_match_whole_file_reads(spark, tmp_path, limit):
    xml_corpus.unpack_archive(
        create_input_df(spark, "corpus_files", samples.corpus_files()), str(tmp_path)
    )
    whole_file_rows = rows(xml_corpus.read_folder(spark, str(tmp_path)))
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        split_df = xml_corpus.read_folder(
            spark, str(tmp_path), max_whole_file_bytes=limit
        )
        assert len(whole_file_rows) > 100 and rows(split_df) == whole_file_rows


def test_large_files_are_spread_across_partitions_without_shuffle(spark, tmp_path):
    record_counts = [200] * 12 + [1] * 90
    for file_index, n_records in enumerate(record_counts):
        (tmp_path / f"{file_index}.xml").write_text(
            make_xml_record(file_index, "text", "positive") * n_records
        )
    records_df = xml_corpus.read_folder(spark, str(tmp_path))
    partition_sizes = [
        n for _, n in rows(records_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == sum(record_counts)
        and max(partition_sizes) < sum(record_counts) / 2
    )
    assert "Exchange" not in get_physical_plan(records_df)


def test_reads_only_top_level_xml_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("a.xml", "b.XML", "c.xml~", "old/d.xml"):
        (tmp_path / name).write_text(make_xml_record(1, "text", "positive"))
    assert rows(xml_corpus.read_folder(spark, str(tmp_path)).select("file_path")) == [
        ("a.xml",)
    ]


def test_irregular_record_parsing_matches_elementtree(spark):
    fragments = [
        "<topics><d>positive</d></topics><TEXT><body>no</body></TEXT>",
        "<TEXT><BODY>a <D>x</D> b</BODY></TEXT>",
        "<TEXT><TITLE><BODY>t</BODY></TITLE><BODY>a<b>x</b></BODY></TEXT>",
        "<TEXT><BODY>a<![CDATA[<b>]]>c<!-- d -->e&amp;&#233;</BODY></TEXT>",
        "<D>negative</D><TOPICS><D>posi<i/>tive</D><d>other</d><D>negative</D></TOPICS>",
    ]
    records = [
        f'<TWEET NEWID="{n}" newid="no">{fragment}</TWEET>'
        for n, fragment in enumerate(fragments)
    ]
    records += [f'<TWEET NEWID="">{fragment}</TWEET>' for fragment in fragments]
    records += ['<TWEET newid="1"></TWEET>']
    expected = [
        (
            root.get("NEWID"),
            ["".join(topic.itertext()) for topic in root.findall("TOPICS/D")],
            "".join("".join(body.itertext()) for body in root.findall("TEXT/BODY")),
        )
        for root in map(ElementTree.fromstring, records)
    ]
    parsed_df = parse_records(spark.createDataFrame(zip(records), "raw_record string"))
    assert rows(parsed_df.select("doc_id", "kept_topics", "body")) == rows(expected)
