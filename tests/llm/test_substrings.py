import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from squallmark.llm import queries
from squallmark.llm.count_min import SparseSketch
from squallmark.llm.sql import REPEATED_PASSAGES
from squallmark.llm.substrings import remove_repeated_passages
from squallmark.llm.tally import Tally
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    query_duckdb_tuples,
    with_clashing_columns,
)
from tests.llm.tallying import find_duplicate_keys


def reference_removal(rows, window_size):
    """Yield each row's id, remaining text, word count and removed word positions."""
    words = [re.findall(r"\S+", text or "", re.ASCII) for _, text in rows]
    windows = [
        [
            tuple(doc_words[n : n + window_size])
            for n in range(len(doc_words) - window_size + 1)
        ]
        for doc_words in words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_words, doc_windows in zip(rows, words, windows):
        starts = [
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        positions = iter(range(len(doc_words)))
        remaining_text = text and re.sub(
            r"(?a)\S+\s*",
            lambda match: "" if next(positions) in removed else match[0],
            text,
        )
        yield doc_id, remaining_text, len(doc_words), sorted(removed)


def run_removal(docs, window_size, **options):
    result = remove_repeated_passages(docs, window_size, **options)
    rows = collect_tuples(
        result, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    )
    for doc_id, text, n_words, n_removed, spans in rows:
        removed = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert n_removed == len(removed)
        yield doc_id, text, n_words, removed


def test_merged_sketch_flags_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    blocks = [hashes[:3000], hashes[2900:6000], np.append(hashes[6000:], hashes[-50:])]
    sketch = SparseSketch(120_000, 2)
    duplicate_masks = find_duplicate_keys(
        spark, Tally(sketch, 5, 1), [sketch.touched(block) for block in blocks]
    )
    is_flagged = np.hstack(list(map(sketch.seems_repeated, blocks, duplicate_masks)))
    is_duplicate = np.isin(
        np.hstack(blocks), np.append(hashes[2900:3000], hashes[-50:])
    )
    assert is_flagged[is_duplicate].all() and is_flagged[~is_duplicate].mean() < 0.02


def test_removes_passage_from_both_documents_and_preserves_whitespace(spark):
    rows = [
        (1, " Intro\n\none two  three\nthe end "),
        (2, "x one two three"),
        (3, "One two three"),
    ]
    assert list(run_removal(documents(spark, rows), 3)) == [
        (1, " Intro\n\nthe end ", 6, [1, 2, 3]),
        (2, "x ", 4, [1, 2, 3]),
        (3, "One two three", 3, []),
    ]


@pytest.mark.parametrize(
    ("counters_per_byte", "max_fan_out"),
    [(0, 4096), (0.01, 4096), (2, 4096), (0.01, 3), (2, 4)],
)
def test_result_is_exact_regardless_of_sketch_size_and_fan_out(
    spark, counters_per_byte, max_fan_out, many_slices
):
    rng = random.Random(3)
    words = ["a", "b", "ß", "c\xa0d", "\0", "e\n", "\tf"]
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for n in range(120)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "ha " * 500),
        (201, f"{random_text(1, 30_000)} {random_text(1, 9)}"),
    ]
    rows += [
        (300 + n, f"{random_text(n + 5, 6)} {random_text(2, 8)}") for n in range(100)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = run_removal(
        docs, 5, counters_per_byte=counters_per_byte, max_fan_out=max_fan_out
    )
    assert sort_rows(result) == sort_rows(reference_removal(rows, 5))


def test_duplicate_rows_do_not_cause_partition_skew(spark, many_slices):
    rows = [(None, random_text(1, 40))] * 900 + [
        (1, f"{random_text(1, 35)} end"),
        (2, random_text(2, 40)),
    ]
    result = remove_repeated_passages(documents(spark, rows), block_bytes=10_000)
    text_partitions = collect_tuples(result.select("text", F.spark_partition_id()))
    assert Counter(text for text, _ in text_partitions) == {
        "": 900,
        "end": 1,
        random_text(2, 40): 1,
    }
    assert (
        max(Counter(partition_id for _, partition_id in text_partitions).values()) < 450
    )


@pytest.mark.parametrize("max_fan_out", [4, 4096])
def test_preserves_other_columns_and_scans_input_once(
    spark, sample_folder, max_fan_out
):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    result = remove_repeated_passages(docs, max_fan_out=max_fan_out)
    actual = sort_rows((row.doc_id, row.source) for row in result.collect())
    assert actual == collect_tuples(docs, "doc_id", "source")
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_input_shorter_than_window_is_unchanged(spark, rows):
    assert (
        collect_tuples(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_query_matches_reference_sql(spark, larger_folder):
    expected = query_duckdb_tuples(larger_folder, REPEATED_PASSAGES)
    assert collect_tuples(queries.repeated_passages(spark, larger_folder)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
