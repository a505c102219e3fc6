"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Two documents share an edge if the Hamming distance between their 64-bit fingerprints is at most
``max_distance``. Pagh's covering family of bit masks (2016) finds these edges with no false
negatives and no all-pairs comparison: for any two fingerprints within that distance, some mask
clears all the differing bits, so both land in the same bucket for that mask.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.llm.batches import WordIndex, chunk_by_size, chunk_texts
from squallmark.llm.columns import document_key
from squallmark.llm.components import find_component_roots, union_components
from squallmark.llm.workers import release_worker_memory
from squallmark.operators.joins import lookup
from squallmark.operators.versions import get_earliest_per_key
from squallmark.session import add_package_to_worker_path, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 4096

_SEED = 42
_ALL_BITS = -1
_BUCKET_KEY = ["mask", "visible"]
_CHUNK_BYTES = 2 * 2**20
_CHUNK_MEMBERS = 2**15
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Text
    is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero and is
    matched like any other. A bit is 0 if the shingle votes are tied.

    Every input row produces one output row, including duplicates. Null ids are ignored when
    labeling components, so a component with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    component_ids = members.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["root"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicate_groups`` component.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns, so the
    result is deterministic.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    sort_order = [F.asc_nulls_last("document.doc_id"), "document.text_hash"]
    canonical_keys = get_earliest_per_key(members, ["root"], sort_order).select(
        "document"
    )
    keyed_rows = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = get_earliest_per_key(keyed_rows, ["document"], [tiebreaker])
    return deduplicated.join(canonical_keys, "document", "left_semi").select("row.*")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: a bit is set if more than half the shingles' XXH64 hashes set it."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_worker_memory()
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES, 256):
                yield pa.array(_compute_fingerprints(texts[chunk], shingle_words))

    return fingerprint(text)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``high`` to ``low`` edges that connect all near-duplicate ``fingerprint`` values.

    Each bucket emits at most one edge per member rather than every pair. Buckets with more than
    ``bucket_limit`` members are split instead of searched, using a new covering family over only
    the bits that vary within the bucket. Each split loses no matches and roughly halves those bits.
    """
    if not 0 <= max_distance <= 8 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 8, and bucket_limit at least 2 ** max_distance"
        )

    @F.arrow_udf("array<long>")
    def compute_split_masks(varying: pa.Array) -> pa.Array:
        masks = [covering_masks(bits, max_distance) for bits in varying.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    initial_masks = F.lit(covering_masks(_ALL_BITS, max_distance)).cast("array<long>")
    bucketed = _assign_buckets(
        fingerprints.select("fingerprint").distinct(), initial_masks
    )
    searchable = []
    while True:
        varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = bucketed.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying.alias("varying")
        )
        oversized = materialize(sizes.filter(F.col("size") > bucket_limit))
        if oversized.count() == 0:
            break
        searchable.append(lookup(bucketed, oversized, _BUCKET_KEY, "left_anti"))
        splits = oversized.select(
            *_BUCKET_KEY, compute_split_masks("varying").alias("masks")
        )
        bucketed = materialize(
            _assign_buckets(lookup(bucketed, splits, _BUCKET_KEY), "masks").distinct()
        )
    return (
        reduce(DataFrame.unionByName, searchable, bucketed)
        .repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(partial(_search_buckets, max_distance), "high long, low long")
    )


@lru_cache(maxsize=4096)
def covering_masks(varying: int, max_distance: int) -> list[int]:
    """Return signed masks such that any ``max_distance`` bits of ``varying`` are cleared by one.

    Each set bit gets a non-zero code of ``max_distance + 1`` bits. Each non-zero selector of that
    length defines a mask that clears the bits whose code is orthogonal to it. ``max_distance``
    codes cannot span the whole space, so some selector is orthogonal to all of them. Unit vectors
    are assigned first, so that every mask also retains some of the bits.
    """
    codes = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bits = [bit for bit in range(64) if varying >> bit & 1]
    bit_codes = [(bit, codes[index % len(codes)]) for index, bit in enumerate(bits)]
    cleared_bits = [
        sum(
            1 << bit
            for bit, code in bit_codes
            if (code & selector).bit_count() % 2 == 0
        )
        for selector in codes
    ]
    return np.unique(~np.array(cleared_bits, np.uint64).view(np.int64)).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and connected component ``root``."""
    add_package_to_worker_path(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    members = materialize(docs.select(document_key().alias("document"), fingerprint))
    roots = find_component_roots(
        find_spanning_edges(members, max_distance, bucket_limit)
    )
    joined = lookup(members, roots.toDF("fingerprint", "root"), ["fingerprint"], "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_buckets(fingerprints: DataFrame, masks: Column | str) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn(
        "visible", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordIndex(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)[words.owner]
    starts = words.window_starts(shingle_lengths)
    hashes = words.hashed(starts, shingle_lengths[starts], _shingle_hash, "<u8")
    doc_indices = words.owner[starts]
    votes = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(votes) > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, bitorder="little").view("<i8")


def _shingle_hash(shingle: bytes) -> int:
    return xxhash.xxh64_intdigest(shingle, _SEED)


def _search_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in chunk_by_size(sizes, _CHUNK_MEMBERS):
            members = batch["members"][chunk].flatten().to_numpy()
            yield _build_star_edges(members, sizes[chunk], max_distance)


def _build_star_edges(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build an edge from each fingerprint to the smallest one reachable within these buckets."""
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    bits = members.view(np.uint64)
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        roots = union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[non_roots], "low": nodes[roots[non_roots]]})
