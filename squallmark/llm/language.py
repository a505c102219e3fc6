"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by binding its letter
vectors: each is rotated by its position, then they are multiplied element-wise. A text profile is
the bundle (sum) of its n-gram vectors, and a language prototype is the bundle of its training
profiles. A text is classified as the language whose prototype has the highest cosine similarity.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squallmark.errors import SquallmarkError
from squallmark.llm.batches import sizes_to_offsets, chunk_by_size, chunk_texts
from squallmark.llm.workers import release_worker_memory
from squallmark.session import add_package_to_worker_path

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PIECE_CHARS = 2**19

_CHUNK_BYTES = 2**19
_MIN_TEXT_BYTES = 512
_NGRAM_BATCH_SIZE = 1024
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class ProfileSpace:
    """Random vector space for text profiles, defined by its dimensions, n-gram size and seed."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.ngram < 1 or self.dimensions < 8 * self.ngram or self.dimensions % 8:
            raise ValueError(
                "dimensions must be a multiple of 8, and at least 8 per bound letter"
            )

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a code point's vector as packed bits, where a set bit represents -1."""
        random_bits = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(random_bits, np.uint8)

    def bundle(self, texts: Sequence[str], row_indices: np.ndarray) -> np.ndarray:
        """Sum text profiles into a new matrix, adding ``texts[i]`` to row ``row_indices[i]``.

        Texts are lowercased and runs of non-word characters collapse to one separator. Each n-gram
        is weighted by the rounded square root of its count, so a repeated line cannot dominate.
        Texts longer than ``PIECE_CHARS`` are encoded in chunks and summed to bound memory usage.
        """
        chunks = [
            (row, text[start : start + PIECE_CHARS])
            for row, text in zip(row_indices.tolist(), texts)
            for start in range(0, len(text), PIECE_CHARS)
        ]
        bundles = np.zeros((row_indices.max() + 1, self.dimensions))
        for batch_slice in chunk_by_size(
            np.array([len(text) for _, text in chunks], int), PIECE_CHARS
        ):
            batch_rows, batch_texts = zip(*chunks[batch_slice])
            self._add_profiles(bundles, np.array(batch_rows), batch_texts)
        return bundles

    def _add_profiles(
        self, bundles: np.ndarray, row_indices: np.ndarray, texts: Sequence[str]
    ) -> None:
        symbols, text_ids = _extract_symbols(texts)
        num_ngrams = max(len(symbols) - self.ngram + 1, 0)
        ngram_codes = symbols[:num_ngrams].astype(np.uint64)
        for offset in range(1, self.ngram):
            ngram_codes *= np.uint64(sys.maxunicode + 2)
            ngram_codes += symbols[offset : offset + num_ngrams]
        starts = np.flatnonzero(text_ids[:num_ngrams] == text_ids[self.ngram - 1 :])
        encoded = pa.array(ngram_codes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        unique_ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        unique_ngram_starts[ngram_ids] = starts

        pair_keys, counts = np.unique(
            ngram_ids * len(texts) + text_ids[starts], return_counts=True
        )
        ngram_ids, pair_text_ids = np.divmod(pair_keys, len(texts))
        weights = np.rint(np.sqrt(counts))
        for first_id in range(0, len(unique_ngram_starts), _NGRAM_BATCH_SIZE):
            vectors = self._bind(
                symbols, unique_ngram_starts[first_id : first_id + _NGRAM_BATCH_SIZE]
            )
            batch = slice(
                *np.searchsorted(ngram_ids, [first_id, first_id + len(vectors)])
            )
            flat_indices = (
                row_indices[pair_text_ids[batch]] * len(vectors)
                + ngram_ids[batch]
                - first_id
            )
            flat_weights = np.bincount(
                flat_indices, weights[batch], len(bundles) * len(vectors)
            )
            bundles += (
                flat_weights.astype(np.float32).reshape(len(bundles), -1) @ vectors
            )

    def _bind(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Encode the n-grams at ``starts``. XOR on sign bits is equivalent to multiplication."""
        bits = np.zeros((len(starts), self.dimensions // 8), np.uint8)
        for offset in range(self.ngram):
            letters, inverse = np.unique(symbols[starts + offset], return_inverse=True)
            bits ^= np.roll(
                list(map(self.letter_bits, letters.tolist())), offset, axis=1
            )[inverse]
        signs = np.unpackbits(bits, axis=1).view(np.int8)
        return (1 - 2 * signs).astype(np.float32)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Classifier with one L2-normalized prototype per language. ``languages`` is sorted."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and cosine similarity, clipped to [0, 1]."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            valid_texts = [texts[i] for i in valid_indices]
            cosines = (
                _l2_normalize(
                    self.space.bundle(valid_texts, np.arange(len(valid_texts)))
                )
                @ self.prototypes.T
            )
            # Round to remove floating-point summation error, which varies with batching.
            cosines = cosines.round(9)
            labels[valid_indices] = np.array(self.languages, object)[
                cosines.argmax(axis=1)
            ]
            scores[valid_indices] = cosines.max(axis=1).clip(0, 1)
        return labels, scores


def train_language_model(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Train one prototype per ``lang`` from the full ``text`` of each row.

    Rows with a null text or language are dropped, duplicates are counted each time, and other
    columns are ignored. Empty input produces a model with no languages. Rows are pre-aggregated,
    so only one vector per partition and language is shuffled. To bound the model size, more than
    ``MAX_LANGUAGES`` distinct languages raises ``SquallmarkError``.
    """
    add_package_to_worker_path(docs.sparkSession)
    totals = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            partial(_bundle_by_language, space), "lang string, bundle array<long>"
        )
        .select("lang", F.posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "bundle"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    _check_language_count(len(totals))
    bundles = np.array([row.bundle for row in totals], float).reshape(
        -1, space.dimensions
    )
    return LanguageModel(
        space, tuple(row.lang for row in totals), _l2_normalize(bundles)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), predicted from the full ``text``.

    Preserves all rows and other columns without a shuffle. Null texts and texts without letters
    are labeled ``und`` with score 0, as are all texts if the model has no languages. Ties resolve
    to the first language in sorted order.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all model languages).

    ``min_score`` defaults to three standard deviations of the cosine similarity of random vectors,
    so it rejects only chance-level matches. Null texts and texts without letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    if min_score is None:
        min_score = 3 / model.space.dimensions**0.5
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    add_package_to_worker_path(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_worker_memory()
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES, _MIN_TEXT_BYTES):
                labels, scores = broadcast_model.value.predict(
                    texts[chunk].fill_null("").to_pylist()
                )
                columns = [pa.array(labels, pa.string()), pa.array(scores)]
                yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict_language_udf("text")


def _bundle_by_language(
    space: ProfileSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_worker_memory()
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES, _MIN_TEXT_BYTES):
            labels = batch["lang"][chunk].dictionary_encode()
            bundles = space.bundle(
                batch["text"][chunk].to_pylist(), labels.indices.to_numpy()
            )
            for lang, bundle in zip(
                labels.dictionary.to_pylist(), bundles.astype(np.int64)
            ):
                totals[lang] = totals.get(lang, 0) + bundle
            _check_language_count(len(totals))
    if totals:
        yield pa.record_batch({"lang": list(totals), "bundle": list(totals.values())})


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise SquallmarkError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )


def _extract_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with words delimited by one space, and their text indices."""
    padded = [f" {unicodedata.normalize('NFC', text.lower())} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    in_word = _word_character_mask()[code_points]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[sizes_to_offsets(lengths)[:-1]] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return (
        np.where(in_word, code_points, np.uint32(_WORD_SEPARATOR))[keep_mask],
        text_ids[keep_mask],
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
