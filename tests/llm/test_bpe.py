from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from squallmark.llm import bpe, queries, vocabulary
from squallmark.llm.vocabulary import Codec, default_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

# Fragments with context-dependent tokenization, each repeated to form long runs.
EDGE_CASE_CHARS = [*"ab e'st1.!\n\t\x0b\x1c\xa0Σİ日", "́", "̖", "ᄒ", "ᅡ", "😀"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|", "the ", "'ll", "ing", "\r\n"]
CHAR_RUNS = st.tuples(
    st.sampled_from(EDGE_CASE_CHARS), st.sampled_from([1, 1, 1, 2, 3, 70, 300])
)
TEXTS = st.lists(CHAR_RUNS, max_size=40).map(
    lambda runs: "".join(text * n for text, n in runs)
)


@pytest.fixture(scope="module", params=["word ends", "byte level"])
def codec(request, byte_level_path):
    path = byte_level_path if request.param == "byte level" else default_path()
    return Codec(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=120, deadline=None)
@given(text=TEXTS, leaf_chars=st.sampled_from([5, 40, 333]))
@example(text="a" * 3001, leaf_chars=333)
@example(text="xa" + "̖" * 900 + "́y", leaf_chars=40)
@example(text=random_text(1, 600).replace(" ", ""), leaf_chars=333)
def test_merged_leaves_match_full_text_encoding(codec, text, leaf_chars):
    chunks = bpe.split_into_leaves(text, leaf_chars)
    leaves = [
        bpe.Node(chunk, np.array(codec.encode(chunk), np.int32)) for chunk in chunks
    ]
    root = bpe.merge_nodes(leaves, codec)
    assert (root.text, root.ids.tolist()) == (text, codec.encode(text))


def test_merge_reencodes_only_a_small_boundary_window(codec, monkeypatch):
    chunks = bpe.split_into_leaves(random_text(2, 4000), 6000)
    leaves = [
        bpe.Node(chunk, np.array(codec.encode(chunk), np.int32)) for chunk in chunks
    ]
    lengths, original_encode = [], codec.encode
    monkeypatch.setattr(
        codec, "encode", lambda text: lengths.append(len(text)) or original_encode(text)
    )
    bpe.merge_nodes(leaves, codec)
    assert len(leaves) == 4 and max(lengths) <= 256


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.none() | TEXTS | st.text(), max_size=5))
def test_batch_encoding_matches_per_text_encoding(codec, texts):
    encoded = codec.encode_all(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [codec.encode(text or "") for text in texts]


def test_word_cache_overflow_does_not_change_token_ids(codec, monkeypatch):
    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 2000)
    for seed in range(4):
        text = random_text(seed % 3, 200)
        assert codec.encode_all(pa.array([text])).to_pylist() == [codec.encode(text)]


def test_edge_case_and_long_rows_match_reference_tokenizer(spark, tokenizer):
    long_text = random_text(3, 3000)
    unspaced_text = random_text(4, 900).replace(" ", "")
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (2, unspaced_text),
        (None, unspaced_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    encoded_df = bpe.encode(docs_df, with_decoded=True, leaf_chars=500)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert collect_tuples(encoded_df) == sort_rows(
        (doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )


def test_byte_level_round_trip_is_lossless(spark, byte_level_path):
    rows = [(1, "Grüße,\n\n  世界 <|endoftext|> 😀 " * 80), (2, ""), (3, "short")]
    encoded_df = bpe.encode(documents(spark, rows), byte_level_path, leaf_chars=100)
    assert (
        collect_tuples(bpe.decode(encoded_df, byte_level_path), "doc_id", "decoded")
        == rows
    )


def test_decode_treats_null_ids_as_empty(spark, tokenizer):
    ids_df = spark.createDataFrame([(None,), ([],), ([320, None],)], "ids array<int>")
    assert collect_tuples(bpe.decode(ids_df), "decoded") == [
        ("",),
        ("",),
        (tokenizer.decode([320]),),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(bpe.encode(documents(spark, []), keep=["doc_id", "source"]))
        == []
    )


def test_round_trip_query_hashes_match_reference_tokenizer(
    spark, sample_folder, sample_rows, tokenizer
):
    expected = []
    for doc_id, text in sample_rows:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert collect_tuples(queries.bpe_round_trip(spark, sample_folder)) == sort_rows(
        expected
    )


def test_latin1_words_match_reference_tokenizer(tokenizer):
    latin1_chars = list(map(chr, range(0x20, 0x100)))
    texts = [
        " ".join(f"{a}{b} x{b}{a}. {a}É{b}," for b in latin1_chars)
        for a in latin1_chars
    ]
    codec = Codec(tokenizer.to_str())
    for batch in (texts, ["only plain"], ["?!"], [""]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert codec.encode_all(pa.array(batch)).to_pylist() == expected
