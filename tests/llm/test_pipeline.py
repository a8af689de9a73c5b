from collections import Counter

import corpus_pipeline
from moodline.storage.scratch import materialize
from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["aa", "bb", "cc"] * 12
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 80, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(LANGUAGES)
]

# The password below is a dummy test value.
DIRTY_DOCUMENTS = [
    (100, CLEAN_DOCUMENTS[0][1], "aa", "s1"),
    (101, CLEAN_DOCUMENTS[1][1] + " eau", "bb", "s1"),
    (102, generate_text(102, 80) + " password=not-a-real-one", None, "s0"),
    (103, "漢字 のみ", None, "s0"),
]


def test_each_stage_transforms_previous_stage_output(spark):
    docs_df = input_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    id_counts = [
        Counter(
            row[0] for row in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS + EDGE_CASE_DOCUMENTS
        )
    ]
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(docs_df)
        id_counts.append(
            Counter(doc_id for (doc_id,) in rows(docs_df.select("doc_id")))
        )

    assert set(id_counts[0] - id_counts[1]) - {9005} == {
        103,
        9001,
        9002,
        9003,
        9004,
        None,
    }
    assert id_counts[1] - id_counts[2] == Counter([100, 101, 9006])
    assert id_counts[3] == id_counts[2]
    redacted = outputs[2].filter("doc_id = 102").first()
    assert redacted.text.endswith(" password=[REDACTED]")
    assert (redacted.lang, redacted.n_chars) == ("aa", len(redacted.text))
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 3
    assert (
        Counter(row.doc_id for row in docs_df.filter("start = 0").collect())
        == id_counts[4]
    )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
