import numpy as np
import pyarrow as pa

from moodline.llm.batches import iter_slices, with_text_fields
from moodline.llm.frames import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    prepare_python_tasks,
)
from moodline.session import temporary_settings


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_size(texts):
        return {"n_bytes": np.full(len(texts), texts.nbytes)}

    texts = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    batch_sizes = with_text_fields(
        texts, "text", measure_batch_size, "n_bytes bigint", slice_bytes=1 << 30
    )
    n_rows, max_batch_bytes = batch_sizes.selectExpr(
        "count(n_bytes)", "max(n_bytes)"
    ).first()
    assert n_rows == 200 and max_batch_bytes < ARROW_BATCH_BYTES + 200_000


def test_preserves_configured_arrow_batch_size(spark):
    with temporary_settings(spark, {ARROW_BATCH_SETTING: 12345}):
        prepare_python_tasks(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "12345"


def test_slice_includes_text_that_reaches_byte_limit():
    slices = iter_slices(pa.array(["aa", "bbb", "c" * 9, "", "d"]), 4)
    assert [texts.to_pylist() for texts in slices] == [
        ["aa", "bbb"],
        ["c" * 9],
        ["", "d"],
    ]
