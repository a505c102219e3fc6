import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from squallmark.llm import language, queries
from squallmark.llm.language import (
    ProfileSpace,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

# Synthetic languages, each with a different alphabet.
ALPHABETS = {"aa": "aeiklmn", "bb": "aouprst", "el": "αεικλμν"}
TRAINING_ROWS = [
    (n, random_text(n, 150, letters), lang)
    for n, (lang, letters) in enumerate(ALPHABETS.items())
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, *EDGE_CASE_ROWS, (8, None, "xx")]
    return train_language_model(with_clashing_columns(documents(spark, rows)))


def reference_profile(space, text):
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    ngrams = Counter(
        normalized[n : n + space.ngram]
        for n in range(len(normalized) - space.ngram + 1)
    )
    profile = np.zeros(space.dimensions)
    for ngram, count in ngrams.items():
        signs = [
            1.0 - 2.0 * np.unpackbits(space.letter_bits(ord(letter)))
            for letter in ngram
        ]
        rotated = [
            np.roll(vector, 8 * position) for position, vector in enumerate(signs)
        ]
        profile += round(count**0.5) * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("ngram", [2, 3, 5])
def test_profile_is_weighted_sum_of_ngram_vectors(ngram):
    space = ProfileSpace(256, ngram)
    texts = ["Ab, ab ab;\nÄß 42 x", "", "7", random_text(1, 900), "a"]
    expected = [reference_profile(space, text) for text in texts]
    assert np.array_equal(space.bundle(texts, np.arange(len(texts))), expected)


def test_predicts_language_for_edge_cases_and_long_rows(spark, model):
    mixed_text = f"{random_text(7, 500, ALPHABETS['aa'])} {random_text(8, 200_000, ALPHABETS['el'])}"
    duplicate_row = (None, random_text(9, 20, ALPHABETS["bb"]).upper(), "aa")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ́15!"),
        (4, mixed_text),
        duplicate_row,
        duplicate_row,
    ]
    result = with_language(with_clashing_columns(documents(spark, rows)), model)
    predictions = collect_tuples(result, "doc_id", "lang_pred", "score")
    assert model.languages == ("aa", "bb", "el")
    assert predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [prediction[:2] for prediction in predictions[3:]] == [
        (4, "el"),
        (None, "bb"),
        (None, "bb"),
    ]
    assert all(0.2 < score <= 1 for *_, score in predictions[3:])


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    result = with_language(docs, train_language_model(docs))
    assert collect_tuples(result, "lang_pred", "score") == [("yy", 1)] * 2


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    rows = [*TRAINING_ROWS, (5, random_text(5, 80, "бвгдежз")), (6, None), (7, "123")]
    docs = with_clashing_columns(documents(spark, rows))
    assert filter_by_language(docs, model).dtypes == docs.dtypes
    assert collect_tuples(filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_tuples(filter_by_language(docs, model, ["el"]), "doc_id") == [(2,)]


def test_model_trained_on_empty_input_predicts_undetermined(spark, model):
    docs = documents(spark, [(1, "words"), (2, "42")])
    empty_model = train_language_model(documents(spark, []))
    assert (
        collect_tuples(with_language(docs, empty_model), "lang_pred")
        == [(language.UNDETERMINED,)] * 2
    )
    assert collect_tuples(filter_by_language(docs, empty_model), "doc_id") == [(1,)]
    assert collect_tuples(with_language(documents(spark, []), model)) == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_folder, tmp_path
):
    docs = spark.read.parquet(f"{larger_folder}/documents.parquet")
    labels = dict(collect_tuples(docs, "doc_id", "lang"))
    predictions = collect_tuples(queries.language_predictions(spark, larger_folder))
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predictions if is_held_out
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) >= 0.97
    )

    corrupted_label = F.when(F.col("doc_id").isin(list(held_out)), "xx").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_tuples(
        queries.language_predictions(spark, str(tmp_path))
    ) == sort_rows(predictions)
