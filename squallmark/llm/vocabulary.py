"""Broadcast a ``tokenizers`` file and use it to encode and decode text in Spark tasks."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import attrgetter
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from squallmark.errors import SquallmarkError
from squallmark.llm.batches import flatten_bytes
from squallmark.llm.workers import resident
from squallmark.session import add_package_to_worker_path

DEFAULT_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 * 2**20

_CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 120

# Words that encode differently in sequence unless the tokenizer treats whitespace as a boundary.
_PROBE_WORDS = ["It", "'s", "12", "3.", "...", "e", "́", "ΟΔΟΣ", "日本", "語", "(end)"]

# Cased Latin-1 letters, which are precomposed and can be lowercased character by character.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[.,]?$"
_WORD_SUFFIXES = ["", ".", ","]
_PLAIN_PROBES = [
    "Tokenizers,",
    "zqxjwvk.",
    "camelCaseABC",
    "I",
    "the",
    _LETTERS,
    *_LETTERS,
]


def default_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SquallmarkError(
            "Pass the path of a tokenizer file, or set TOKENIZER_DIR."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Codec:
    """Encodes without special tokens, truncation or padding, and decodes every token.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Most
    words recur, so their ids are kept in a bounded cache and only cache misses are tokenized.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        per_word_ids = [token for word in _PROBE_WORDS for token in self.encode(word)]
        self._by_word = all(token.split() == [token] for token in added_tokens) and all(
            self.encode(sep.join(["", *_PROBE_WORDS, ""])) == per_word_ids
            for sep in " \t\n\v\f\r"
        )
        self._model = self._tokenizer.model
        self._endings = _ids_to_binary(
            pa.array(map(self.encode, _WORD_SUFFIXES), pa.list_(pa.int32()))
        )
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _LETTERS
        }
        self._has_shortcut = all(
            token.strip(f"{_LETTERS}.,") for token in added_tokens
        ) and (
            self._plain_word_ids(pa.array(_PLAIN_PROBES), self._ask_model)
            == self._other_word_ids(pa.array(_PLAIN_PROBES))
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_starts(self, text: str) -> tuple[list[int], list[int]]:
        """Return the token ids of ``text`` and each token's start offset in code points."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, [start for start, _ in encoding.offsets]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null text yields an empty list."""
        texts = texts.fill_null("")
        if not self._by_word:
            return pa.array(self._ask_library(texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        data, offsets = flatten_bytes(
            self._distinct_word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        text_offsets = offsets[words.offsets.to_numpy()] // 4
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), data.view(np.int32)
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, skipping null ids. A null list yields an empty string."""
        non_null_ids = (
            ids.values.drop_null().to_numpy().tolist() for ids in id_lists.fill_null([])
        )
        texts = [
            self._tokenizer.decode(ids, skip_special_tokens=False)
            for ids in non_null_ids
        ]
        return pa.array(texts, pa.string())

    def _ask_library(self, texts: list[str]) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), 512):
            batch = texts[start : start + 512]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return ids

    def _as_model_reads(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pieces = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer is not None
            else [(letter, None)]
        )
        return "".join(piece for piece, _ in pieces)

    def _ask_model(self, stems: pa.Array) -> pa.Array:
        """Call the model directly, as lowercase stems need no normalization or splitting."""
        ids = []
        offsets = [0]
        get_token_id = attrgetter("id")
        for stem in stems.to_numpy(zero_copy_only=False):
            model_input = stem if stem.isascii() else stem.translate(self._spelling)
            ids += map(get_token_id, self._model.tokenize(model_input))
            offsets.append(len(ids))
        return _ids_to_binary(
            pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        )

    def _plain_word_ids(self, words: pa.Array, encode_stems: Callable) -> pa.Array:
        """Encode each distinct lowercased stem once, then append each word's punctuation ids."""
        stems = pc.utf8_lower(pc.ascii_rtrim(words, ".,")).dictionary_encode()
        suffix_indices = pc.index_in(
            pc.utf8_ltrim(words, _LETTERS), pa.array(_WORD_SUFFIXES)
        )
        parts = encode_stems(stems.dictionary).take(stems.indices), self._endings.take(
            suffix_indices
        )
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))

    def _other_word_ids(self, words: pa.Array) -> pa.Array:
        return _ids_to_binary(
            pa.array(self._ask_library(words.to_pylist()), pa.list_(pa.int32()))
        )

    def _distinct_word_ids(self, words: pa.Array) -> pa.Array:
        if not self._has_shortcut:
            return self._cached(self._other_word_ids, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._plain_word_ids(
            words.filter(is_plain), partial(self._cached, self._ask_model)
        )
        other_ids = self._cached(self._other_word_ids, words.filter(~is_plain))
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _cached(self, encode: Callable, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as int32 bytes, encoding and caching any misses."""
        while self._known_bytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known)
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_miss = np.equal(encoded, None)
        encoded[is_miss] = encode(distinct_words.filter(is_miss)).to_numpy(
            zero_copy_only=False
        )
        new_entries = dict(zip(words[is_miss], encoded[is_miss]))
        self._known.update(new_entries)
        self._known_bytes += _estimate_cache_bytes(new_entries)
        return pa.array(encoded, pa.large_binary())


def _ids_to_binary(ids: pa.ListArray) -> pa.Array:
    """Convert each list of 32-bit token ids to a single binary value."""
    offsets = ids.offsets.to_numpy().astype(np.int64) * 4
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.values.to_numpy())]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


def _estimate_cache_bytes(entries: dict[str, bytes]) -> int:
    return (
        _ENTRY_BYTES * len(entries)
        + sum(map(len, entries))
        + sum(map(len, entries.values()))
    )


def _get_worker_codec(definition: str) -> Codec:
    # Spark allocates one core per task, so the tokenizer must not start a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors need no local copy of the file."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Broadcast the file at ``path``, or the default. The size limit is ``MAX_FILE_BYTES``."""
        file = Path(path or default_path())
        if file.stat().st_size > MAX_FILE_BYTES:
            raise SquallmarkError(f"{file} is too large for a tokenizer file.")
        add_package_to_worker_path(spark)
        return cls(spark.sparkContext.broadcast(file.read_text(encoding="utf-8")))

    def codec(self) -> Codec:
        """Return this worker process's codec, cached for reuse across tasks."""
        return resident(_get_worker_codec, self.definition.value)
