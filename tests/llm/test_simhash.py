import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from squallmark.llm import queries, simhash
from squallmark.llm.components import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(values, max_distance=3):
    """Map each value to its connected component using pairwise Hamming distances."""
    components = {value: {value} for value in values}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components([value for _, value in fingerprints])
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def make_near_duplicates():
    """Generate synthetic documents, each differing from the first by one more word."""
    words = random_text(1, 400).split()
    return [
        (10 + n, " ".join([*random_text(2, n).split(), *words[n:]])) for n in range(30)
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_bit_flips(distance):
    masks = np.array(simhash.covering_masks(-1, distance), np.int64).view(np.uint64)
    flips = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    assert len(masks) == 2 ** (distance + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert (np.array(flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("bucket_limit", [12, 4096])
def test_splitting_oversized_buckets_preserves_components(
    spark, bucket_limit, many_slices
):
    rng, values = random.Random(5), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            flips = rng.sample(range(64), rng.randint(1, 5))
            values.add(to_signed_int64(centre ^ sum(1 << bit for bit in flips)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    roots = find_component_roots(
        simhash.find_spanning_edges(fingerprints_df, 3, bucket_limit)
    )
    expected = [
        (value, min(component))
        for value, component in reference_components(values).items()
    ]
    assert collect_tuples(roots) == sort_rows(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_finds_component_roots_for_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, node) for node in range(100, 200)]
    roots = find_component_roots(spark.createDataFrame(edges, "high long, low long"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert collect_tuples(roots) == sort_rows(expected)


def test_groups_match_reference_on_edge_cases_and_long_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicates(),
        (1, "ÄB cd"),
        (2, "Äb\vCD\n"),
        (3, "äb cd"),
    ]
    rows += [(4, "a\xa0b c d"), (5, random_text(9, 30_000))]
    groups = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert collect_tuples(groups) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicates(),
        *[(100 + n, random_text(7, 50)) for n in range(50)],
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(rows, reference_groups(rows))
        if doc_id == group_id
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        representatives
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(simhash.find_near_duplicate_groups(documents(spark, []))) == []
    )


def test_query_matches_reference(spark, sample_folder, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(sample_rows)
    ]
    assert collect_tuples(queries.near_duplicates(spark, sample_folder)) == sort_rows(
        expected
    )
