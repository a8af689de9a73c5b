"""Batch jobs that update a stored table must be idempotent and independent of input order."""

from moodline.functions.clock import HOUR
from moodline.jobs.feeds import validate_messages, validate_statuses
from moodline.jobs.scoring import backfill, refresh_sentiments
from moodline.models.store import save_model
from moodline.models.training import train
from moodline.sources.datasets import load
from moodline.storage.versions import read_table
from tests.compare import create_input_df, rows
from tests.samples import START, timestamp_at, message_json, status_json


def test_refresh_upserts_only_changed_labels_and_new_messages(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    table_path = f"{tmp_path}/table"

    def retrain(positive_text: str, negative_text: str) -> None:
        pairs = [("positive", positive_text), ("negative", negative_text)]
        labelled_docs = [(doc_id, *pair) for doc_id in range(4) for pair in pairs]
        save_model(
            train(spark.createDataFrame(labelled_docs, ["doc_id", "label", "body"])),
            model_path,
        )

    def refresh(*messages: tuple) -> None:
        refresh_sentiments(
            spark.createDataFrame(messages, ["message_id", "body"]),
            model_path,
            table_path,
        )

    retrain("good fine", "bad sick")
    refresh((1, "good"), (2, "sick"), (3, "sick"))
    retrain("good sick", "bad fine")
    for _ in range(2):
        refresh((1, "good"), (2, "sick"), (4, "bad"))
    assert rows(read_table(spark, table_path)) == [
        (1, "positive", None, 1),
        (2, "positive", "negative", 2),
        (3, "negative", None, 1),
        (4, "negative", None, 2),
    ]


def test_backfill_overwrites_only_requested_hours(spark, saved_model, tmp_path):
    paths = (saved_model, f"{tmp_path}/table", f"{tmp_path}/quarantine")

    def create_records_df(payload: str, *hours: int):
        records = [
            (hour, "a", "key", timestamp_at(hour * HOUR), payload.encode())
            for hour in hours
        ]
        return create_input_df(spark, "stream_records", records)

    backfill(create_records_df(f"{message_json('good')}\nnot json", 0, 1, 2), *paths)
    second_hour = int(START.timestamp()) // HOUR + 1
    backfill(
        create_records_df(message_json("bad"), 0, 1),
        *paths,
        hours=range(second_hour, second_hour + 2),
    )
    stored_df = read_table(spark, paths[1]).select("sequence_no", "sentiment")
    assert rows(stored_df) == [(0, "positive"), (1, "negative")]
    assert rows(read_table(spark, paths[2])) == [
        ("a", 0, 2, START, "bad_json", "not json")
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = [
        ' {"cut',
        status_json("hi", created_at="short"),
        status_json("hi", lang="fr"),
    ]
    statuses_df = create_input_df(
        spark, "raw_statuses", [(n, START, line) for n, line in enumerate(lines)]
    )
    validate_statuses(statuses_df, f"{tmp_path}/statuses")
    quarantined_df = read_table(spark, f"{tmp_path}/statuses").select(
        "reason", "raw_line"
    )
    assert rows(quarantined_df) == [("bad_json", lines[0]), ("bad_time", lines[1])]

    payload = "\n".join([*lines[:2], message_json("fine")]).encode()
    records_df = create_input_df(
        spark, "stream_records", [(1, "a", "key", START, payload)]
    )
    validate_messages(records_df, f"{tmp_path}/messages")
    quarantined_df = read_table(spark, f"{tmp_path}/messages").select(
        "reason", "raw_line"
    )
    assert rows(quarantined_df) == [("bad_json", lines[0]), ("no_content", lines[1])]
