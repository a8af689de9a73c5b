"""Test that outputs survive failed runs and replayed batches, and unrelated files are never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodline.storage import tables
from moodline.storage.files import (
    Location,
    decode_file_name,
    encode_file_name,
    write_named_files,
)
from moodline.storage.layers import add_layer, clustered_by, filter_by_key_buckets
from moodline.storage.scratch import (
    IterationScratch,
    materialize,
    materialize_with_totals,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from moodline.storage.tables import AppendTable, UpsertTable, partition_by_hour
from moodline.storage.task_access import resolve_task_filesystem
from moodline.storage.versions import Versions, publish_table, read_table
from tests.compare import evaluate_column_function, rows
from tests.samples import timestamp_at

SCHEMA = "at timestamp, n bigint"


def create_batch_df(spark, *entries):
    return spark.createDataFrame(
        [(timestamp_at(second), n) for second, n in entries], SCHEMA
    )


def add_up(frame):
    return frame.groupBy("at").agg(F.sum("n").alias("n"))


def publish_version(frame, location):
    with Versions(frame.sparkSession, location).publish() as draft:
        draft.write(frame)


def test_all_readers_see_only_last_successful_publish(spark, tmp_path):
    location = str(tmp_path)
    publish_table(spark.range(2), location)
    publish_table(read_table(spark, location).selectExpr("id + 5 AS id"), location)
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(
            spark.range(1).selectExpr("int(raise_error('made-up failure')) id"),
            location,
        )
    for actual in (
        read_table(spark, location),
        spark.read.parquet(location),
        spark.read.parquet(location, recursiveFileLookup=True),
        pq.read_table(location),
    ):
        assert rows(actual.select(["id"])) == [(5,), (6,)]


def test_small_change_adds_layer_and_similar_sized_layers_are_compacted(
    spark, tmp_path
):
    versions = Versions(spark, str(tmp_path))
    for changes_df in [spark.range(20_000), *4 * [spark.range(1)]]:
        previous_version = versions.current
        with versions.publish() as draft:
            add_layer(draft, previous_version, changes_df, clustered_by("id"))
        versions.remove_superseded(1)
    assert draft.parts()[0].startswith("version-000000001") and len(draft.parts()) == 2
    assert len([*tmp_path.iterdir()]) == 2 and draft.read().count() == 20_004
    assert 5 <= filter_by_key_buckets(draft.read(), spark.range(1), "id").count() < 30


def test_named_files_respect_hadoop_configuration(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.named.link./out"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    write_named_files(
        spark.sql("SELECT 'a' AS path, 'b' AS content"), "viewfs://named/out/files"
    )
    assert (tmp_path / "files/a").read_text() == "b"
    settings = {
        "fs.s3a.endpoint": "all.example",
        "fs.s3a.bucket.own.endpoint": "own.example",
    }
    filesystem_factory, path = resolve_task_filesystem("s3a", "own", "/files", settings)
    assert (filesystem_factory.keywords, path) == (
        {"endpoint_override": "own.example"},
        "own/files",
    )


def test_append_new_reads_only_batches_with_overlapping_timestamps(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by_hour("at"))
    for n in range(2):
        table.append_new(create_batch_df(spark, (10 * n, n)), f"id{n}", ["n"])
    (unrelated_file,) = tmp_path.glob("*/*_id1/part-*")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_text("corrupted for the test, so that reading it would fail")
    table.append_new(create_batch_df(spark, (0, 0), (20, 2)), "id2", ["n"])
    unrelated_file.write_bytes(original_bytes)
    assert rows(table.read().select("n")) == [(0,), (1,), (2,)]
    assert not [*tmp_path.glob("_*")]


def test_scratch_usage_does_not_grow_across_iterations(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch = IterationScratch()
    state_df = spark.range(1)
    initial_paths = set(shared_dir.iterdir())
    for _ in range(3):
        with scratch.next():
            state_df = materialize(state_df.selectExpr("id + 1 AS id"))
    assert len(set(shared_dir.iterdir()) - initial_paths) == 1 and rows(state_df) == [
        (3,)
    ]


def test_failed_publish_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish_version(spark.range(1), str(tmp_path))
    initial_paths = set(tmp_path.iterdir())
    with pytest.raises(OSError, match="disk"), Versions(
        spark, str(tmp_path)
    ).publish() as draft:
        draft.write(spark.range(5))
        raise OSError("disk full")
    assert set(tmp_path.iterdir()) == initial_paths
    assert rows(read_table(spark, str(tmp_path))) == [(0,)]


def test_previous_version_remains_readable_after_publish(spark, tmp_path):
    publish_version(spark.range(1), str(tmp_path))
    publish_version(
        read_table(spark, str(tmp_path)).selectExpr("id + 1 AS id"), str(tmp_path)
    )
    versions = Versions(spark, str(tmp_path))
    assert [rows(versions.get(number).read()) for number in (1, 2)] == [[(0,)], [(1,)]]
    with pytest.raises(FileNotFoundError, match="no version 3"):
        versions.get(3)


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(FileExistsError), Versions(spark, str(tmp_path)).publish():
        publish_version(spark.range(1), str(tmp_path))
    assert rows(read_table(spark, str(tmp_path))) == [(0,)]


def test_upsert_rewrites_only_affected_partitions_and_skips_replayed_batch(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(spark, str(tmp_path), SCHEMA, partition_by_hour("at"))

    open_table().merge(create_batch_df(spark, (0, 1), (7200, 1)), add_up, "first")
    for _ in range(2):
        open_table().merge(create_batch_df(spark, (0, 10)), add_up, "second")
    table = open_table()
    assert rows(table.read()) == [(timestamp_at(0), 11), (timestamp_at(7200), 1)]
    assert rows(table.read(table.last_replaced())) == [(timestamp_at(0), 11)]


def test_old_versions_are_deleted_unless_referenced_or_from_another_run(
    spark, tmp_path
):
    UpsertTable(spark, str(tmp_path), SCHEMA, partition_by_hour("at")).replace(
        create_batch_df(spark, (0, 1))
    )
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, partition_by_hour("at"), n_retained=1
    )
    for second in (7200, 0, 0):
        table.merge(create_batch_df(spark, (second, 1)), add_up)
    retained_versions = sorted(
        int(folder.name.split("-")[1]) for folder in tmp_path.iterdir()
    )
    previous_run_versions = [1, 2]
    referenced_version = 3
    latest_version = 5
    assert retained_versions == [
        *previous_run_versions,
        referenced_version,
        latest_version,
    ]
    assert rows(table.read()) == [(timestamp_at(0), 3), (timestamp_at(7200), 1)]


def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by_hour("at"))
    original_rename = Location.rename
    completed_renames = []

    def fail_on_second_rename(source, target):
        if completed_renames:
            raise OSError("connection lost")
        completed_renames.append(original_rename(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="connection"):
        patch.setattr(Location, "rename", fail_on_second_rename)
        table.append(create_batch_df(spark, (0, 1), (7200, 2)), "only")
    for _ in range(2):
        table.append(create_batch_df(spark, (0, 1), (7200, 2)), "only")
    assert rows(table.read()) == [(timestamp_at(0), 1), (timestamp_at(7200), 2)]


@pytest.mark.parametrize("periods", [partition_by_hour("at"), tables.UNPARTITIONED])
def test_append_new_skips_existing_keys(spark, tmp_path, periods):
    table = AppendTable(spark, str(tmp_path), SCHEMA, periods)
    for batch_id, entries in enumerate([[(0, 1)], [(7200, 2)], [(0, 1), (0, 3)], []]):
        table.append_new(create_batch_df(spark, *entries), str(batch_id), ["n"])
    assert rows(spark.read.parquet(str(tmp_path)).select("n")) == [(1,), (2,), (3,)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    create_scratch_folder(spark)
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope():
        assert all(
            str(shared_dir) in file for file in materialize(spark.range(3)).inputFiles()
        )
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


def create_flaky_ids_df(spark):
    @F.udf("long", useArrow=False)
    def fail_on_first_attempt(row_id):
        if row_id % 15_000 == 14_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return row_id

    return spark.range(30_000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )


def test_task_retry_does_not_double_count_rows_or_totals(spark):
    materialized_df, totals = materialize_with_totals(
        create_flaky_ids_df(spark), n_rows=F.count("*")
    )
    assert totals["n_rows"] == materialized_df.count() == 30_000


def test_task_retry_writes_complete_named_files(spark, tmp_path):
    chunks_df = create_flaky_ids_df(spark).selectExpr(
        "string(id div 15000) AS path", "concat(id, ' ') AS content"
    )
    write_named_files(chunks_df, str(tmp_path))
    written_text = "".join(file.read_text() for file in sorted(tmp_path.glob("[!.]*")))
    assert written_text.split() == [*map(str, range(30_000))]


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_file_name_encoding_is_path_safe_and_reversible(spark):
    names = ["..", "../up", "_hidden", "a b+c%~:ü"]
    encoded = evaluate_column_function(spark, encode_file_name, names)
    assert not any("/" in name or name[0] in "._" for name in encoded)
    assert evaluate_column_function(spark, decode_file_name, encoded) == names
