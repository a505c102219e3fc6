"""Store a corpus as a single stream of token ids in compact, random-access binary files.

Tasks write the files in parallel. Each file holds whole documents in this little-endian layout::

    blocks (see ``packing``) | block byte offsets plus the end offset, i64
    | document ids, i64 | document token offsets plus the end offset, i64 | footer

The ``manifest`` table in the same folder lists the files in order with their stream offsets. It is
written last, and readers open only the files it lists. Each task attempt uses unique file names,
so orphaned files from failed or speculative tasks are never read.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from squallmark.errors import SquallmarkError
from squallmark.llm import packing
from squallmark.llm.batches import sizes_to_offsets, chunk_by_size, chunk_texts
from squallmark.llm.packing import BLOCK_VALUES
from squallmark.llm.vocabulary import Vocabulary
from squallmark.llm.workers import release_worker_memory
from squallmark.operators.ordered import SLICE_COLUMN, with_running_totals
from squallmark.session import add_package_to_worker_path, materialize

_MAGIC = b"PFORIDS1"
# Block count, document count, number of leading documents with a null id, and magic bytes.
_FOOTER = struct.Struct("<qqq8s")

_FILE_ENTRY_SCHEMA = pa.schema(
    {
        SLICE_COLUMN: pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_CHUNK_BYTES = 2 * 2**20
_CHUNK_TOKENS = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    file_tokens: int = 2**27,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the ids by ascending integer ``doc_id``.

    Returns the manifest. ``folder`` must be new, and on a file system that Spark and PyArrow can
    reach from every executor. Files roll over soon after reaching ``file_tokens`` ids. Blocks are
    bit-packed at the width that fits ``percentile`` percent of their values.

    Every row is written, including duplicates, regardless of text length. Null or empty text yields
    only ``end_id``. Null document ids sort first, and ties are broken by a hash of the text. Other
    columns are ignored. Empty input produces an empty manifest and no token files.
    """
    if not (0 <= end_id < 2**32 and 0 <= percentile <= 100):
        raise ValueError(
            "end_id must fit 32 bits and percentile must lie between 0 and 100"
        )
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    new_file = partial(_FileWriter, _to_qualified_uri(spark, folder), percentile)
    sort_keys = ["doc_id", F.xxhash64("text")]
    files = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_slice, vocabulary, end_id, new_file, file_tokens),
            from_arrow_schema(_FILE_ENTRY_SCHEMA),
        )
    )
    manifest = (
        with_running_totals(files, [], ["number"], {"end": F.col("n_tokens")})
        .withColumn("start", F.col("end") - F.col("n_tokens"))
        .drop(SLICE_COLUMN, "number", "end")
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: unsigned little-endian 32-bit integers, readable with ``numpy.frombuffer``.
    An inclusive ``id_range`` prunes the read to the files and blocks holding those documents.
    """
    add_package_to_worker_path(spark)
    files = spark.read.parquet(f"{folder}/manifest")
    if id_range:
        min_id, max_id = id_range
        files = files.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    return (
        files.select("file", "start")
        .repartitionByRange(max(files.count(), 1), "start")
        .mapInArrow(
            partial(_read_files, _to_qualified_uri(spark, folder), id_range),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


class TokenFile:
    """Random-access reader for an open token file, backed by its block offset index."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise SquallmarkError("This is not a complete token file.")
        n_blocks, n_documents, self.without_id, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 2 * n_documents + 2)
        indexes = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets, self.doc_ids, self.token_offsets = np.split(
            indexes, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` in this file."""
        first_block, skip = divmod(start, BLOCK_VALUES)
        offsets = self._block_offsets[first_block : -(-stop // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return packing.unpack(data, offsets[:-1] - offsets[0])[
            skip : skip + stop - start
        ]

    def places(self, id_range: tuple[int, int] | None) -> np.ndarray:
        """Return the contiguous indices of the documents in ``id_range``, or all if it is None."""
        indices = np.arange(len(self.doc_ids))
        if not id_range:
            return indices
        min_id, max_id = id_range
        return indices[
            (indices >= self.without_id)
            & (self.doc_ids >= min_id)
            & (self.doc_ids <= max_id)
        ]


class _FileWriter:
    """Streams blocks into a new file, and keeps only its two indexes in memory."""

    def __init__(self, folder: str, percentile: float):
        file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
        file_system.create_dir(path)
        self._slice = TaskContext.get().partitionId()
        self._name = f"tokens-{self._slice:06d}-{uuid.uuid4().hex}.pfor"
        self._sink = file_system.open_output_stream(f"{path}/{self._name}")
        self._percentile = percentile
        self._waiting = np.empty(0, "<u4")
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_tokens += len(token_ids)
        values = np.concatenate([self._waiting, token_ids])
        aligned_length = len(values) - len(values) % BLOCK_VALUES
        self._write_blocks(values[:aligned_length])
        self._waiting = values[aligned_length:]

    def close(self, file_index: int) -> pa.RecordBatch:
        """Finalize the file and return its manifest entry. ``file_index`` is local to the task."""
        self._write_blocks(self._waiting)
        block_sizes = np.concatenate(self._block_sizes)
        doc_ids = pa.concat_arrays(self._doc_ids)
        token_offsets = sizes_to_offsets(np.concatenate(self._lengths))
        with self._sink as sink:
            for index in (
                sizes_to_offsets(block_sizes),
                doc_ids.fill_null(0).to_numpy(),
                token_offsets,
            ):
                sink.write(index.astype("<i8").tobytes())
            sink.write(
                _FOOTER.pack(len(block_sizes), len(doc_ids), doc_ids.null_count, _MAGIC)
            )
            n_bytes = sink.tell()
        non_null_ids = doc_ids.drop_null() or pa.nulls(1)
        entry = {
            SLICE_COLUMN: self._slice,
            "number": file_index,
            "file": self._name,
            "first_doc_id": non_null_ids[0].as_py(),
            "last_doc_id": non_null_ids[-1].as_py(),
            "n_documents": len(doc_ids),
            "n_tokens": self.n_tokens,
            "n_bytes": n_bytes,
        }
        return pa.RecordBatch.from_pylist([entry], _FILE_ENTRY_SCHEMA)

    def _write_blocks(self, values: np.ndarray) -> None:
        for start in range(0, len(values), _CHUNK_TOKENS):
            data, sizes = packing.pack(
                values[start : start + _CHUNK_TOKENS], self._percentile
            )
            self._sink.write(data)
            self._block_sizes.append(sizes)


def _write_slice(
    vocabulary: Vocabulary,
    end_id: int,
    new_file: partial[_FileWriter],
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    writer, file_index = None, 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"], min(_CHUNK_BYTES, file_tokens)):
            encoded = vocabulary.codec().encode_all(batch["text"][chunk])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id
            )
            writer = writer or new_file()
            writer.add(batch["doc_id"][chunk], np.diff(offsets) + 1, token_ids)
            if writer.n_tokens >= file_tokens:
                yield writer.close(file_index)
                writer, file_index = None, file_index + 1
    if writer:
        yield writer.close(file_index)


def _read_files(
    folder: str, id_range: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_worker_memory()
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{entry['file']}") as source:
            reader = TokenFile(source)
            doc_indices = reader.places(id_range)
            for chunk in chunk_by_size(
                np.diff(reader.token_offsets)[doc_indices], _CHUNK_TOKENS
            ):
                yield _read_documents(reader, doc_indices[chunk], entry["start"])


def _read_documents(
    reader: TokenFile, doc_indices: np.ndarray, file_start: int
) -> pa.RecordBatch:
    offsets = reader.token_offsets[doc_indices[0] : doc_indices[-1] + 2]
    byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(reader.ids(offsets[0], offsets[-1])),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                reader.doc_ids[doc_indices], mask=doc_indices < reader.without_id
            ),
            "start": file_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _to_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, so PyArrow and Spark resolve ``folder`` to the same path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
