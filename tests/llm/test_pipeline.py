import pytest

import corpus_pipeline
from squallmark.errors import SquallmarkError
from squallmark.sources.commits import CommitLog
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

SHARED = random_text(1, 60)
QUESTION = random_text(2, 30)
ORIGINAL = random_text(3, 3000)
SYNTHETIC_DOCS = [
    (1, f"{random_text(11, 80)}\n\n  {random_text(12, 20_000)}", "xx"),
    (2, ORIGINAL, "xx"),
    (3, ORIGINAL, None),
    (4, f"{ORIGINAL} changed", "xx"),
    (5, f"{random_text(15, 90)}\n{SHARED}", "xx"),
    (6, f"{SHARED} {random_text(16, 90)}", "xx"),
    (7, SHARED, "xx"),
    (8, f"{random_text(18, 90)} {QUESTION.title()}?", "xx"),
    (9, "12345 !!! 678", "xx"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_cleaning_stage_filters_rows_and_preserves_schema(
    spark, folder, tokenizer
):
    docs = with_clashing_columns(
        documents(spark, SYNTHETIC_DOCS + [(*row, "en") for row in EDGE_CASE_ROWS])
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_dtypes
        ids_per_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_per_stage == [
        [None, -2, -2, -1, -1, 1, 2, 3, 4, 5, 6, 7, 8],
        [None, -2, -1, -1, 1, 2, 5, 6, 7, 8],
        [None, -2, -1, -1, 1, 2, 5, 6, 8],
        [None, -2, -1, -1, 1, 2, 5, 6],
    ]

    texts = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()} | {
        row[:2] for row in SYNTHETIC_DOCS[:2]
    }
    texts |= {(5, f"{random_text(15, 90)}\n"), (6, random_text(16, 90))}
    expected = sort_rows((doc_id, text, len(text), "extra") for doc_id, text in texts)
    assert collect_tuples(docs, "doc_id", "text", "n_chars", "n_words") == expected
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_tuples(tokenized_df, "doc_id", "ids") == sort_rows(
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    )


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.isEmpty()


def test_interrupted_run_resumes_after_last_committed_stage(spark, folder, monkeypatch):
    documents(spark, [(n, random_text(n, 5)) for n in range(6)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    calls, original_add = [], CommitLog.add

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def fail_on_second_commit(commit_log, record):
        if calls == [0, 1]:
            raise InterruptedError
        original_add(commit_log, record)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    monkeypatch.setattr(CommitLog, "add", fail_on_second_commit)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, folder, f"{folder}/out")
    for _ in range(2):
        result = corpus_pipeline.run_pipeline(spark, folder, f"{folder}/out")
        assert collect_tuples(result, "doc_id") == [(3,), (4,), (5,)]
    assert calls == [0, 1, 1, 2]
    with pytest.raises(SquallmarkError, match="holds the results for"):
        corpus_pipeline.run_pipeline(spark, f"{folder}/another", f"{folder}/out")
