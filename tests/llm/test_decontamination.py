import random
import re

import pytest

from squallmark.llm import queries
from squallmark.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    apply_bloom_filter,
)
from squallmark.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    query_duckdb_tuples,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items):
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item in ((item_id, split_words(text)) for item_id, text in items):
            size = min(len(item), 10)
            shingles = {
                tuple(item[n : n + size]) for n in range(len(item) - size + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + size]) in shingles:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add("" if item_id is None else str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**11, 2**25])
def test_contamination_matches_reference_on_edge_cases_and_long_rows(
    spark, broadcast_bytes
):
    rng = random.Random(2)

    def make_text(length):
        return " ".join(rng.choices(["a", "A", "b,", "É"], [5, 5, 8, 1], k=length))

    items = [(n, make_text(rng.randint(6, 16))) for n in range(8, 14)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "Twice"),
        (None, "without any"),
        (23, random_text(1, 40)),
    ]
    items += [
        (23, "one text under"),
        (24, random_text(1, 10)),
        (24, random_text(1, 10)),
        (25, "é b"),
    ]
    rows = [*EDGE_CASE_ROWS, *[(n, make_text(rng.randint(0, 50))) for n in range(80)]]
    rows += [
        (90, f"{random_text(2, 20_000)} {random_text(1, 25).upper()}"),
        (91, random_text(1, 9)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = measure_contamination(
        docs, make_benchmark_df(spark, items), broadcast_bytes=broadcast_bytes
    )
    expected = sort_rows(reference_contamination(rows, items))
    assert collect_tuples(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    tokens_df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS token")
    filtered_df = apply_bloom_filter(
        tokens_df, tokens_df.filter("id < 5000").select("token"), filter_bytes=2**16
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 3000


def test_lower_containment_threshold_tolerates_changed_word(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "one two three four five six")])
    rows = [
        (1, "x one two three four five SIX y one two three FOR five six"),
        (2, "one two three"),
    ]
    rows.append((3, "one TOO three FOR five six"))
    result = measure_contamination(
        documents(spark, rows), benchmark_df, shingle_words=2, containment=0.6
    )
    spans = [{"start": 1, "end": 7}, {"start": 8, "end": 14}]
    assert collect_tuples(result, "doc_id", "hit_spans") == [
        (1, spans),
        (2, []),
        (3, []),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, "under this id"), (2, "without any")])
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if not (row[1] or "").endswith(" id")]
    assert result.dtypes == docs.dtypes and collect_tuples(
        result, "doc_id", "text"
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_has_no_hits(spark, rows, items):
    result = measure_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_tuples(result) == [(1, 2, 0, [], [])] * len(rows)


def test_query_matches_reference_sql(spark, larger_folder):
    expected = query_duckdb_tuples(larger_folder, BENCHMARK_CONTAMINATION)
    assert (
        collect_tuples(queries.benchmark_contamination(spark, larger_folder))
        == expected
    )
    assert {contaminated for *_, contaminated in expected} == {True, False}
