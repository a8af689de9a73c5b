"""End-to-end tests that run the CLI commands against files on disk."""

from datetime import UTC, datetime

import pytest

from moodline.cli import batch, main, streams
from moodline.models.store import load_model
from moodline.plans import models_sql
from moodline.sources.records import parse_messages
from moodline.storage.versions import read_table
from tests import samples
from tests.compare import assert_matches_sql, create_input_df, rows


def run(command: str, **options: object) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *flags])


def test_pipeline_builds_snapshot_table_from_delimited_files_and_raw_feed(
    spark, tmp_path, capsys
):
    lines_path, feed_dir, xml_dir, stream_dir, sites_dir = map(
        tmp_path.joinpath, "lines feed xml stream sites".split()
    )
    texts = enumerate(samples.generate_labelled_texts(60, 12))
    lines_path.write_text(
        "".join(f"{n}%%%{label}%%%{text}\n" for n, (label, text) in texts), "utf-8"
    )
    feed_dir.mkdir()
    (feed_dir / "capture.txt").write_text(
        "\n".join(map(samples.status_json, ["good", "good", "bad"]))
    )

    run(
        "convert-corpus",
        lines=lines_path,
        output=xml_dir,
        quarantine=tmp_path / "bad_lines",
    )
    run(
        "produce",
        statuses=feed_dir,
        output=stream_dir,
        quarantine=tmp_path / "bad_statuses",
        checkpoint=tmp_path / "producer",
    )
    run(
        "run",
        corpus=xml_dir,
        stream=stream_dir,
        output=sites_dir / "here",
        checkpoint=tmp_path / "counter",
    )
    run(
        "import-snapshots",
        snapshots=sites_dir,
        output=tmp_path / "table",
        quarantine=tmp_path / "odd",
    )

    assert capsys.readouterr().out.count("ms: (2,positive) (1,negative)\n") == 6
    snapshots_df = read_table(spark, f"{tmp_path}/table").drop("saved_at")
    assert rows(snapshots_df) == 6 * [("here", 2, 1)]
    assert rows(read_table(spark, f"{tmp_path}/odd")) == []


@pytest.mark.parametrize("wire", ["records", "text"])
def test_identical_status_lines_are_not_deduplicated(
    spark, saved_model, tmp_path, wire
):
    feed_dir, stream_dir, output_dir = map(
        tmp_path.joinpath, ("feed", "stream", "messages")
    )
    feed_dir.mkdir()
    (feed_dir / "capture.txt").write_text(3 * f"{samples.status_json('good')}\n")
    produce_options, classify_options = (
        {"quarantine": tmp_path / f"q{n}", "checkpoint": tmp_path / n} for n in "ab"
    )
    run(
        "produce",
        statuses=feed_dir,
        output=stream_dir,
        output_format=wire,
        **produce_options,
    )
    run(
        "classify",
        model=saved_model,
        stream=stream_dir,
        stream_format=wire,
        output=output_dir,
        **classify_options,
    )
    assert rows(spark.read.parquet(str(output_dir)).select("sentiment")) == 3 * [
        ("positive",)
    ]


def test_archive_replay_round_trips_and_is_idempotent(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5000, UTC),
        None,
    ]
    archive = [
        (n, None, 'a\n"é"\r', ts, samples.START) for n, ts in enumerate(timestamps)
    ]
    samples.write_table(tmp_path / "archive", "messages", archive)
    for _ in range(2):
        output_paths = {"output": tmp_path, "quarantine": tmp_path / "bad"}
        run("replay-archive", messages=tmp_path / "archive", **output_paths)
    payload = b"".join(file.read_bytes() for file in tmp_path.glob("text/part-*"))
    parsed_df = parse_messages(
        create_input_df(
            spark, "stream_records", [(1, "a", "a", samples.START, payload)]
        )
    )
    expected = [('a"é"\r', ts.replace(microsecond=0)) for ts in timestamps[:2]]
    assert rows(parsed_df.select("body", "posted_at")) == expected
    assert rows(read_table(spark, f"{tmp_path}/bad").select("reason")) == [("no_time",)]


def test_train_score_and_backfill_one_hour(spark, odd_dir, tmp_path):
    model_path, scores_path, hourly_path = (
        f"{tmp_path}/{name}" for name in ("model", "scores", "hourly")
    )
    run("train-on-table", documents=f"{odd_dir}/corpus_docs.parquet", model=model_path)
    run(
        "score",
        model=model_path,
        messages=f"{odd_dir}/messages.parquet",
        output=scores_path,
    )
    run(
        "backfill",
        model=model_path,
        records=f"{odd_dir}/stream_records.parquet",
        output=hourly_path,
        quarantine=tmp_path / "quarantine",
        first_hour="2024-01-01T00",
    )
    assert_matches_sql(
        read_table(spark, scores_path), models_sql.MESSAGE_SCORES, odd_dir
    )
    assert rows(read_table(spark, hourly_path).select("arrival_hour").distinct()) == [
        (samples.timestamp_at(600),)
    ]


def test_train_reads_hyperparameters_from_cli_options(spark, tmp_path):
    (tmp_path / "one.xml").write_text(samples.make_xml_record(1, "good", "positive"))
    model_path = f"{tmp_path}/model"
    run(
        "train",
        corpus=tmp_path,
        model=model_path,
        quarantine=tmp_path / "bad",
        min_df=1,
        smoothing=0.5,
    )
    model = load_model(spark, model_path)
    assert (model.recipe.smoothing, model.totals.n_kept_terms) == (0.5, 1)


def test_query_is_resolved_by_name(spark, odd_dir, capsys):
    run("query", name="class_priors", data=odd_dir)
    assert "log_prior" in capsys.readouterr().out
    with pytest.raises(ValueError, match="class_priors"):
        run("query", name="unheard_of", data=odd_dir)


@pytest.mark.parametrize("command", [*batch.COMMANDS, *streams.COMMANDS])
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in " ".join(capsys.readouterr().out.split())
