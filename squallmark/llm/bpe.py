"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

Long texts are recursively halved into leaves. Splits ignore word boundaries, so text without spaces
is also supported. Spark encodes the leaves across tasks, and their token ids are merged pairwise up
the same tree. Tokens next to a split may be incorrect, so a window around each boundary is
re-encoded, doubling in size until its ids align exactly with those of both halves.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.llm.batches import chunk_by_size, chunk_texts
from squallmark.llm.vocabulary import Codec, Vocabulary

LEAF_CHARS = 2**15

_CHUNK_BYTES = 2 * 2**20
_INITIAL_CONTEXT_SIZE = 64
_MIN_MATCHING_TOKENS = 8


class Node(NamedTuple):
    """A text segment and the exact token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns with the token ``ids``.

    The ids match those of the ``tokenizers`` library without added special tokens. Texts longer
    than ``leaf_chars`` are split and encoded in parallel; the rest are encoded without a shuffle.
    ``with_decoded`` adds the output of ``decode`` in the same pass.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output.
    Null or empty text yields no ids. The ``keep`` columns may be null; other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    df = docs.select(
        F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text")
    )
    passthrough_ddl = f"kept {df.schema['kept'].dataType.simpleString()}"
    outputs = ["ids", "decoded"] if with_decoded else ["ids"]
    schema = f"{passthrough_ddl}, ids array<int>" + ", decoded string" * with_decoded
    is_long = F.length("text") > leaf_chars

    short_df = df.filter(~is_long).mapInArrow(
        partial(_encode_rows, vocabulary, outputs), schema
    )
    leaf_schema = f"{passthrough_ddl}, text_hash string, place int, text string"
    long_df = (
        df.filter(is_long)
        .withColumn("text_hash", F.sha2("text", 256))
        .mapInArrow(partial(_split_rows_into_leaves, leaf_chars), leaf_schema)
        # A single shuffle distributes the leaves and deduplicates those from duplicate rows.
        .groupBy("kept", "text_hash", "place", "text")
        .agg(F.count("*").alias("copies"))
        .mapInArrow(
            partial(
                _encode_rows,
                vocabulary,
                ["text_hash", "place", "text", "copies", "ids"],
            ),
            f"{leaf_schema}, copies long, ids array<int>",
        )
        .groupBy("kept", "text_hash")
        .applyInArrow(
            lambda leaves: _merge_leaves(vocabulary, with_decoded, leaves),
            f"{schema}, copies long",
        )
        .select("kept", *outputs, F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_df.unionByName(long_df.select(short_df.columns)).select(
        "kept.*", *outputs
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``decoded`` with the tokenizer's text for ``ids``, including special tokens.

    Null or empty ``ids`` decode to an empty string, and null elements are skipped.
    """
    vocabulary = Vocabulary.load(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES // 4
            ):
                yield vocabulary.codec().decode_all(ids[chunk])

    return df.withColumn("decoded", decode_udf("ids"))


def checksum_columns() -> list[Column]:
    """Derive ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into leaves of at most ``leaf_chars`` characters."""
    middle = _skip_combining_marks(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_nodes(nodes: Sequence[Node], codec: Codec) -> Node:
    """Merge adjacent nodes pairwise into a single node."""
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    return _merge_pair(
        merge_nodes(nodes[:middle], codec), merge_nodes(nodes[middle:], codec), codec
    )


def _merge_pair(left: Node, right: Node, codec: Codec) -> Node:
    """Merge two adjacent nodes, re-encoding a window around their boundary.

    The window is a ``tail`` of the left text plus a ``head`` of the right text. The tail starts
    with the window and ends with the left node, so encoding it separately aligns the two without
    character offsets: any ids it shares with both are ids on which they match.
    """
    context_size = max(_INITIAL_CONTEXT_SIZE, 2 * codec.longest_added_token)
    while True:
        tail_text = left.text[
            _skip_combining_marks(
                left.text, max(len(left.text) - context_size, 0), -1
            ) :
        ]
        head_text = right.text[: _skip_combining_marks(right.text, context_size, 1)]
        tail, head, window = (
            np.array(codec.encode(text), np.int32)
            for text in (tail_text, head_text, tail_text + head_text)
        )
        prefix_len = _common_prefix_length(tail, window)
        suffix_len = _common_prefix_length(head[::-1], window[prefix_len:][::-1])
        left_trim = len(tail) - prefix_len
        right_trim = len(head) - suffix_len
        left_matches = _common_prefix_length(tail[::-1], left.ids[::-1]) - left_trim
        right_matches = _common_prefix_length(head, right.ids) - right_trim
        if (left_matches >= _MIN_MATCHING_TOKENS or tail_text == left.text) and (
            right_matches >= _MIN_MATCHING_TOKENS or head_text == right.text
        ):
            boundary_ids = window[prefix_len : len(window) - suffix_len]
            parts = [
                left.ids[: len(left.ids) - left_trim],
                boundary_ids,
                right.ids[right_trim:],
            ]
            return Node(left.text + right.text, np.concatenate(parts))
        context_size *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _skip_combining_marks(text: str, index: int, step: int) -> int:
    """Move a split index past a run of combining marks, which normalization treats as one unit."""
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += step
    return index


def _encode_rows(
    vocabulary: Vocabulary, outputs: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = vocabulary.codec()
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            encoded = batch[chunk].append_column(
                "ids", codec.encode_all(batch["text"][chunk])
            )
            if "decoded" in outputs:
                encoded = encoded.append_column(
                    "decoded", codec.decode_all(encoded["ids"])
                )
            yield encoded.select(["kept", *outputs])


def _split_rows_into_leaves(
    leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            yield (
                batch.select(["kept", "text_hash"])
                .take([row_index] * len(leaves))
                .append_column("place", pa.array(range(len(leaves)), pa.int32()))
                .append_column("text", pa.array(leaves, text.type))
            )


def _merge_leaves(
    vocabulary: Vocabulary, with_decoded: bool, leaves: pa.Table
) -> pa.Table:
    codec = vocabulary.codec()
    leaves = leaves.sort_by("place")
    segments = zip(leaves["text"].to_pylist(), leaves["ids"])
    root = merge_nodes(
        [Node(text, ids.values.to_numpy()) for text, ids in segments], codec
    )
    ids = pa.array([root.ids], pa.list_(pa.int32()))
    decoded = {"decoded": codec.decode_all(ids)} if with_decoded else {}
    first = leaves[:1]
    return pa.table(
        {"kept": first["kept"], "ids": ids, **decoded, "copies": first["copies"]}
    )
