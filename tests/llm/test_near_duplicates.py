import random
import string
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import queries
from moodline.llm.components import connected_components
from moodline.llm.minhash import Similarity
from moodline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from moodline.operators.lookup import BROADCAST_LIMIT_SETTING
from moodline.session import temporary_settings
from tests.compare import rows, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text: str | None) -> set[tuple]:
    tokens = words(text and text.translate(ASCII_LOWERCASE_TABLE))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_connected_components(edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(
    records: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text, *_ in records]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap, total in pairs
        if 100 * overlap >= threshold_percent * (total - overlap)
    ]
    roots = find_connected_components(edges)
    return rows(
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    )


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_components_of_chains_stars_and_cycles(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((999, n) for n in range(200, 230)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500)]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    components_df = connected_components(
        table(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert rows(components_df) == rows(expected)


def test_half_band_collision_rate_matches_jaccard_similarity():
    similarity = Similarity(percent=85)
    texts = [numbered(f"w{n}-", 0, size) for n in range(400) for size in (104, 89)]
    half_bands = np.array(similarity.sketch(pa.array(texts))["halves"].to_pylist())
    collisions = (half_bands[::2] == half_bands[1::2]).reshape(
        400, 2, similarity.n_halves
    )
    assert collisions.mean() == pytest.approx(0.85**similarity.half_rows, abs=0.02)
    assert collisions.any(axis=2).all()


def test_finds_all_groups_in_skewed_buckets_with_small_tiles_and_no_broadcast(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(numbered("a", 0, 120), rng.randint(1, 3), rng)
        for _ in range(40)
    ]
    texts += [numbered("b", 5 * n, 5 * n + 100) for n in range(8)]
    texts += [
        numbered("licence", 0, 80) + " " + generate_text(n, rng.randint(1, 40))
        for n in range(40)
    ]
    texts += [generate_text("copy", 50)] * 60
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: 1}):
        groups_df = near_duplicate_groups(
            documents(spark, records), Similarity(85), tile_shingles=1500
        )
    assert rows(groups_df) == compute_expected_groups(records, 85)


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    texts = ["Two Words", "two\twords\n", "words two", "É", "é", "a b c d", "a b c d e"]
    texts += ["x " * 9, "x " * 5, numbered("at", 0, 104), numbered("at", 0, 89)]
    texts += [
        numbered("under", 0, 104),
        numbered("under", 0, 88),
        EDGE_CASE_DOCUMENTS[-1][1] + " more",
    ]
    records = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (78, ""), (None, "é")]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, records)), Similarity(85)
    )
    assert rows(groups_df) == compute_expected_groups(records, 85)


def test_deduplication_keeps_one_row_per_group(spark):
    text = numbered("w", 0, 104)
    records = [
        (5, text),
        (3, text),
        (3, text),
        (4, numbered("w", 0, 84)),
        (6, None),
        (None, text),
    ]
    input_df = with_conflicting_columns(documents(spark, records))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df.select("doc_id")) == rows([(3,), (6,), (None,)])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_duplicate_groups_query_matches_brute_force(spark, small_dir):
    expected = compute_expected_groups(read_table_rows(small_dir, "documents"), 85)
    assert rows(queries.duplicate_groups(spark, small_dir)) == expected
