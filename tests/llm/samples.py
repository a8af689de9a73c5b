"""Small synthetic test corpora, and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "th ing er on an sh ea wh ly ou".split(),
    "bb": "eau é oi que eux è on ai tre ment".split(),
    "cc": "sch ung ein ü ge keit er ch tz ä".split(),
    "dd": "ско ва ни про ть ен жи ой ра мы".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept lang_pred n_words n_tokens size count block position start end row shard rank "
    "bucket component shingles payload address secrets content stratum"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def table(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, with optional language and source."""
    return table(spark, data, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    return df.withColumns(extra_cols | {"nested": F.create_map(F.lit(1), F.lit(2))})


EDGE_CASE_DOCUMENTS = [
    (9001, None, "aa", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\v\f", "aa", "blank"),
    (9004, "12 34 %%% 😀", "bb", None),
    (9005, "one word\x1fonly here\x00", None, "web"),
    (9006, generate_text("twice", 40), "aa", "web"),
    (9006, generate_text("twice", 40), "aa", "web"),
    (None, generate_text("nameless", 40), "aa", "web"),
    (None, None, None, None),
    (-(2**63), generate_text("lowest", 30, "cc"), "cc", "é"),
    (2**63 - 1, generate_text("long", 60_000, "bb"), "bb", "books"),
]
