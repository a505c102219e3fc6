import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squallmark.errors import SquallmarkError
from squallmark.llm import packing, queries
from squallmark.llm.batches import sizes_to_offsets
from squallmark.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

EOS_ID = 2
VALUES = st.integers(0, 3) | st.integers(1000, 1100) | st.integers(0, 2**32 - 1)


def read_token_stream(spark, folder, id_range=None):
    rows = read_token_files(spark, str(folder), id_range).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(max_examples=200, deadline=None)
@given(
    values=st.lists(VALUES, min_size=1, max_size=150),
    repeats=st.integers(1, 5),
    percentile=st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, repeats, percentile):
    values = values * repeats
    data, sizes = packing.pack(np.array(values, np.uint32), percentile)
    assert (
        packing.unpack(data, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values
    )


def test_patches_outlier_without_increasing_block_bit_width():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (300 << 2 | 1)
    data, _ = packing.pack(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100] * 32 + [5]) + (300).to_bytes(
        2, "little"
    )


def test_constant_blocks_pack_to_header_only():
    assert packing.pack(np.full(256, 7))[1].tolist() == [7, 7]


def test_edge_cases_and_long_rows_round_trip_in_id_order(
    spark, tmp_path, tokenizer, many_slices
):
    rows = [(n * 7 % 40, random_text(n, 30 + n)) for n in range(40)]
    rows += [(99, random_text(99, 40_000)), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(documents(spark, rows))
    folder = tmp_path / "a corpus"
    manifest = write_token_files(docs, str(folder), EOS_ID, file_tokens=300)
    stream = read_token_stream(spark, folder)

    assert sort_rows((doc_id, ids) for doc_id, _, ids in stream) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_ID])
        for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [doc_id for doc_id, _, _ in stream] == [None, None, *non_null_ids]
    offsets = sizes_to_offsets([len(ids) for _, _, ids in stream])[:-1]
    assert [start for _, start, _ in stream] == offsets.tolist()
    assert manifest.count() > 8

    expected_in_range = [entry for entry in stream[2:] if 0 <= entry[0] <= 11]
    assert read_token_stream(spark, folder, (0, 11)) == expected_in_range

    # Simulate a partial file left behind by a failed task.
    (folder / "tokens-000000-lost.pfor").write_bytes(b"half a file")
    assert read_token_stream(spark, folder) == stream


def test_rejects_truncated_file():
    with pytest.raises(SquallmarkError):
        TokenFile(pa.BufferReader(bytes(100)))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), EOS_ID).count() == 0
    assert read_token_stream(spark, tmp_path) == list(tmp_path.glob("*.pfor")) == []


def test_query_covers_full_token_stream(spark, sample_folder, sample_rows, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_ID], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_tuples(
        queries.token_file_round_trip(spark, sample_folder)
    ) == sort_rows(expected)
