"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

Grouping by every word window would shuffle many times the size of the corpus, even though most
windows are unique. Instead, documents are partitioned into blocks and processed in three passes:

1. Each block builds a sketch of its windows, and the sketches are merged (see ``count_min``).
2. Candidate duplicates from the merged sketch are grouped by a 128-bit digest of their words.
   The sketch never underestimates, so it has no false negatives; this pass drops false positives.
3. Each block removes the words covered by a duplicate window.

The text is shuffled once, and all three passes reuse that shuffle. Counters and digests are both
aggregated with ``tally``. A block reports each distinct window only once, so a very common passage
does not create a hot key.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squallmark.llm import tally
from squallmark.llm.batches import WordIndex
from squallmark.llm.count_min import SparseSketch
from squallmark.llm.tally import MAX_FAN_OUT, MESSAGE_SCHEMA, Counted, Tally
from squallmark.llm.workers import release_worker_memory
from squallmark.session import add_package_to_worker_path, materialize

WINDOW_WORDS = 35
BLOCK_BYTES = 4 * 2**20

_SKETCH_DEPTH = 2
_BLOCKS_PER_SHARD = 2
_ROW_BYTES = 64
_DIGEST_DTYPE = "S16"
_RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<start: long, end: long>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
    counters_per_byte: float = 2,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared without normalization.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Adds or
    replaces ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word
    ranges from ``start`` inclusive to ``end`` exclusive).

    All rows and other columns are preserved. Texts that are null, empty or shorter than a window
    are unchanged. Duplicate rows count as repeats. ``doc_id`` may be null or non-unique.

    ``block_bytes`` controls task memory, which is about 40 times that value or the longest text.
    ``counters_per_byte`` sets the sketch width per byte of text, and ``max_fan_out`` limits the
    number of messages a block may send. None of the three affects the result.
    """
    result = find_repeated_passages(
        docs, window_words, block_bytes, counters_per_byte, max_fan_out
    )
    row = F.col("row")
    for name in result.columns[1:]:
        row = row.withField(name, F.col(name))
    return result.select(row.alias("row")).select("row.*")


def find_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_byte: float = 2,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Like ``remove_repeated_passages``, but nest the input columns in a ``row`` struct.

    ``row.text`` is null. Use this when input column names would collide with the result columns.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    text_bytes, max_duplicate_bytes = _measure_text_bytes(docs)
    n_blocks = max(
        text_bytes // block_bytes + 1, 4 * spark.sparkContext.defaultParallelism
    )
    n_shards = -(-n_blocks // _BLOCKS_PER_SHARD)
    sketch = SparseSketch(int(text_bytes * counters_per_byte) + 1, _SKETCH_DEPTH)
    counters, digests = (
        Tally.spanning(keys, n_shards, max_fan_out)
        for keys in (sketch, _DigestKeyFormat())
    )
    processor = _BlockProcessor(window_words, sketch, counters, digests)

    partitioned = _assign_blocks(
        docs, n_blocks, salted=max_duplicate_bytes > block_bytes
    )
    by_block = partitioned.groupBy("block")
    sketches = by_block.applyInArrow(
        lambda block: processor.sketch_block(block), MESSAGE_SCHEMA
    )
    candidates = by_block.cogroup(
        counters.answers(sketches).groupBy("receiver")
    ).applyInArrow(
        lambda block, responses: processor.name_suspects(block, responses),
        MESSAGE_SCHEMA,
    )
    schema = StructType(
        [partitioned.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return by_block.cogroup(
        digests.answers(candidates).groupBy("receiver")
    ).applyInArrow(lambda block, responses: processor.cut(block, responses), schema)


def _measure_text_bytes(docs: DataFrame) -> tuple[int, int]:
    """Return the total text bytes and the most bytes taken by duplicates of one id and text."""
    length = F.coalesce(F.octet_length("text"), F.lit(0)).alias("length")
    row_counts = docs.groupBy(F.xxhash64("doc_id", "text"), length).count()
    total_bytes, max_duplicate_bytes = row_counts.agg(
        F.sum(F.col("count") * F.col("length")),
        F.max((F.col("count") - 1) * (F.col("length") + _ROW_BYTES)),
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _assign_blocks(docs: DataFrame, n_blocks: int, salted: bool) -> DataFrame:
    """Assign each row a ``block`` that is stable across passes and task retries.

    Hashing the id and text is already deterministic. Rows that share both can only be
    distinguished by position, which may change on retry, so salted assignments are materialized.
    """
    salt = [F.monotonically_increasing_id()] if salted else []
    partitioned = docs.select(
        F.pmod(F.xxhash64("doc_id", "text", *salt), F.lit(n_blocks)).alias("block"),
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
        "text",
    )
    return materialize(partitioned) if salted else partitioned


class _DigestKeyFormat:
    """Shards and serializes window digests as tally keys, which sort by their leading bytes."""

    def shard_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        return keys.view(">u4")[::4].astype(np.int64) * n_shards >> 32

    def write(self, keys: np.ndarray, is_duplicate: np.ndarray) -> bytes:
        return keys.tobytes() + np.packbits(is_duplicate).tobytes()

    def read(self, payload: bytes, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(payload, _DIGEST_DTYPE, n_keys)
        is_duplicate = np.unpackbits(
            np.frombuffer(payload[keys.nbytes :], np.uint8), count=n_keys
        )
        return keys, is_duplicate.view(bool)


@dataclass(frozen=True)
class _BlockProcessor:
    """Runs each pass on a block. Windows are identified by their first word's index in it."""

    window_words: int
    sketch: SparseSketch
    counters: Tally
    digests: Tally

    def sketch_block(self, block: pa.Table) -> pa.Table:
        _, words = _sort_block(block)
        _, hashes = self._windows(words)
        return self.counters.questions(
            block["block"][0].as_py(), *self.sketch.touched(hashes)
        )

    def name_suspects(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit digest lookups for candidate duplicate windows and record their start positions."""
        _, words = _sort_block(block)
        starts, hashes = self._windows(words)
        starts = starts[
            self.sketch.seems_repeated(hashes, tally.decode_duplicate_flags(responses))
        ]
        keys, is_duplicate, key_indices = Counted.of(
            words.hashed(starts, self.window_words, _digest, _DIGEST_DTYPE)
        )
        state = tally.encode_integers(
            np.append(np.diff(starts, prepend=0), key_indices)
        )
        block_id = block["block"][0].as_py()
        return pa.concat_tables(
            [
                self.digests.questions(block_id, keys, is_duplicate),
                self.digests.reminder(block_id, state),
            ]
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block, words = _sort_block(block)
        deltas, key_indices = np.split(
            tally.decode_integers(responses["note"].drop_null()[0].as_py()), 2
        )
        starts = np.cumsum(deltas)[tally.decode_duplicate_flags(responses)[key_indices]]
        doc_indices = words.owner[starts]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window_words) | (
            np.diff(doc_indices) > 0
        )
        doc_indices = doc_indices[is_span_start]
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window_words

        base = words.first_word[doc_indices]
        spans = pa.StructArray.from_arrays(
            [span_starts - base, span_ends - base], ["start", "end"]
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1)).astype(
            np.int32
        )
        return pa.table(
            {
                "row": block["row"],
                "text": _remove_spans(
                    block["text"], words, doc_indices, span_starts, span_ends
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    doc_indices, span_ends - span_starts, len(block)
                ).astype(np.int64),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )

    def _windows(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.window_words)
        return starts, words.hashed(
            starts, self.window_words, xxhash.xxh3_64_intdigest, "<u8"
        )


def _sort_block(block: pa.Table) -> tuple[pa.Table, WordIndex]:
    """Sort by text so that word indices match across passes, regardless of input row order."""
    release_worker_memory()
    block = block.sort_by("text")
    return block, WordIndex(block["text"].combine_chunks())


def _remove_spans(
    texts: pa.ChunkedArray,
    words: WordIndex,
    doc_indices: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    text_ends = words.text_offsets[1:] - 1
    next_word = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word, text_ends[doc_indices])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    removed_bytes = 1 + np.bincount(
        doc_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    offsets = words.text_offsets - np.append(0, np.cumsum(removed_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])]
    cleaned_texts = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        texts.type
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, texts)


def _digest(window: bytes) -> bytes:
    return hashlib.blake2b(window, digest_size=16).digest()
