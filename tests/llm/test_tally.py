from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from squallmark.llm.count_min import SparseSketch
from squallmark.llm.tally import (
    MAX_FAN_OUT,
    Counted,
    Tally,
    decode_integers,
    encode_integers,
)
from tests.llm.tallying import find_duplicate_keys


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_encoding_round_trips(values):
    assert (
        decode_integers(encode_integers(np.array(values, np.int64))).tolist() == values
    )


@pytest.mark.parametrize(
    ("shards", "shape"),
    [(1, (1, 1)), (4096, (4096, 1)), (4097, (65, 2)), (2**24, (4096, 2))],
)
def test_uses_minimal_hops_and_fan_out_to_reach_all_shards(shards, shape):
    tally = Tally.spanning(SparseSketch(1, 1), shards, MAX_FAN_OUT)
    assert (tally.fan_out, tally.hops) == shape


@pytest.mark.parametrize(("fan_out", "hops"), [(1, 1), (3, 2), (2, 3)])
def test_finds_exact_duplicate_keys_for_each_block(spark, fan_out, hops):
    rng = np.random.default_rng(2)
    key_pool = rng.integers(0, 2**50, 3000)
    blocks = [
        np.append(rng.choice(key_pool, size), key_pool[0]) for size in range(0, 200, 10)
    ]
    blocks.append(key_pool[:0])
    block_counts = [Counted.of(block)[:2] for block in blocks]
    duplicate_masks = find_duplicate_keys(
        spark, Tally(SparseSketch(2**50, 1), fan_out, hops), block_counts
    )
    global_counts = Counter(np.hstack(blocks).tolist())
    expected = [
        [global_counts[key] > 1 for key in keys.tolist()] for keys, _ in block_counts
    ]
    assert [mask.tolist() for mask in duplicate_masks] == expected


def test_messages_stay_batched_with_millions_of_shards():
    sketch = SparseSketch(2 * 10**14, 2)
    hashes = np.random.default_rng(3).integers(0, 2**64, 600_000, np.uint64)
    counters, is_duplicate = sketch.touched(hashes)
    messages = Tally.spanning(sketch, 12_000_000, MAX_FAN_OUT).questions(
        23_456_789, counters, is_duplicate
    )
    assert len(messages) <= MAX_FAN_OUT and min(messages["size"].to_pylist()) > 200
    decoded = map(
        sketch.read, messages["payload"].to_pylist(), messages["size"].to_pylist()
    )
    assert np.array_equal(np.hstack([keys for keys, _ in decoded]), counters)
