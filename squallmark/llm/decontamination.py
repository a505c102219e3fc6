"""Detect benchmark contamination with a prefix-filtered set join, using only the DataFrame API.

Each window of a benchmark item is a set of shingles with their offsets. A document span that meets
the containment threshold must include one of the window's rarest shingles (its prefix); for full
containment, the prefix is the single rarest shingle. Frequencies are computed over the whole corpus
so that common phrases do not inflate the candidate set. Only prefix shingles are joined. Candidates
must pass length and position filters, and are then verified word by word.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.evaluation import evaluate_once
from squallmark.llm.columns import (
    MAX_BROADCAST_BYTES,
    ascii_lower,
    document_key,
    fits_broadcast,
    find_all_matches,
)
from squallmark.operators.joins import large, lookup
from squallmark.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# A word is a run of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_ROW_BYTES = 64
# Each token sets three bits in its 64-bit Bloom filter block, selected by its lowest 18 bits.
_BLOOM_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(token, {n}) & 63))" for n in (0, 6, 12)
)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Measure the overlap between each document's ``text`` and the ``text`` of benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows),
    ``hit_spans`` (their zero-based ``[start, end)`` word ranges) and the matching ``item_ids`` as
    sorted strings. ``options`` are passed to ``find_window_occurrences``.

    Returns one row per document row, including duplicates and rows with null or reused ids. Null
    text has no words. Items that share an id count once, and a null ``item_id`` is treated as an
    empty string. An empty benchmark produces no matches. Other columns of both tables are ignored.
    """
    positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    hits_by_document = (
        find_window_occurrences(docs, benchmark, **options)
        .groupBy("document")
        .agg(
            F.sort_array(F.array_distinct(positions)).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = F.size(find_all_matches(F.col("text"), WORD_PATTERN)).cast("long")
    hit_positions = F.coalesce("hit", F.array())
    return (
        docs.select(document_key().alias("document"), n_words.alias("n_words"))
        .transform(lookup, large(hits_by_document), ["document"], "left")
        .select(
            "document.doc_id",
            "n_words",
            F.size(hit_positions).cast("long").alias("n_hit"),
            _positions_to_spans(hit_positions).alias("hit_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return rows with no ``measure_contamination`` hits unchanged, including null-text rows."""
    hits = find_window_occurrences(docs, benchmark, **options)
    hit_keys = materialize(hits.select("document").distinct())
    max_bytes = options.get("broadcast_bytes", MAX_BROADCAST_BYTES)
    join_hint = (
        F.broadcast if fits_broadcast(hit_keys, F.lit(_ROW_BYTES), max_bytes) else large
    )
    keyed_df = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return keyed_df.join(join_hint(hit_keys), "document", "left_anti").select("row.*")


def find_window_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``document`` key, word offsets ``start`` and ``end``, and ``item_id`` per match.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ASCII letters are lowercased. A window matches a document span of the same length if at least
    the fraction ``containment`` of its shingles appear at the same offsets. A containment of 1
    requires all words to match, in which case ``shingle_words`` affects only performance.

    A benchmark of at most ``broadcast_bytes`` is broadcast to avoid shuffling the corpus. For a
    larger benchmark, only a Bloom filter of that size is broadcast, and the shingles that pass it
    go through shuffle joins. Both strategies give the same result.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "lengths must be at least 1, and containment above 0 and at most 1"
        )
    shingle_words = min(shingle_words, window_words)
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = _build_shingles(
        item_windows.select("window").distinct(), shingle_words, containment
    )
    lengths = [row.length for row in shingles.select("length").distinct().collect()]
    row_bytes = (
        _ROW_BYTES + 16 * F.size("window") + F.octet_length(F.concat_ws("", "window"))
    )
    can_broadcast = fits_broadcast(
        item_windows, row_bytes + F.octet_length("item_id"), broadcast_bytes
    )
    join_hint = F.broadcast if can_broadcast else large

    tokens = shingles.select("token").distinct()
    hits = _find_shingles(
        docs, tokens, sorted(lengths) or [shingle_words], can_broadcast, broadcast_bytes
    )
    hits = materialize(
        _trim_to_context(hits, window_words - shingle_words, window_words)
    )
    size = F.size("window")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= size
    in_bounds = (start >= 0) & (start + size <= F.col("n_words"))
    return (
        hits.join(join_hint(_select_prefix_shingles(shingles, hits)), "token")
        .filter(
            F.when(
                long_enough & in_bounds,
                _count_aligned_shingles(start) >= F.col("needed"),
            )
        )
        .select("document", start.alias("start"), (start + size).alias("end"), "window")
        .join(join_hint(item_windows), "window")
        .drop("window")
        .distinct()
    )


def apply_bloom_filter(
    df: DataFrame, tokens: DataFrame, filter_bytes: int
) -> DataFrame:
    """Keep rows whose ``token`` (a 64-bit hash) is in ``tokens``, allowing false positives.

    The Bloom filter is broadcast as a table of blocks, so ``df`` is not shuffled. It takes about
    ``filter_bytes`` regardless of the token count; more tokens only raise the false positive rate.
    """
    block_id = F.pmod(
        F.shiftright("token", 18), F.lit(max(filter_bytes // _ROW_BYTES, 1))
    )
    mask = F.expr(_BLOOM_BITS)
    blocks = tokens.groupBy(block_id.alias("cell")).agg(
        F.bit_or(mask).alias("cell_bits")
    )
    might_contain = (block_id == F.col("cell")) & (
        F.col("cell_bits").bitwiseAND(mask) == mask
    )
    return df.withColumn("token", evaluate_once(F.col("token"))).join(
        F.broadcast(blocks), might_contain, "semi"
    )


def _extract_words() -> Column:
    return find_all_matches(ascii_lower(F.col("text")), WORD_PATTERN).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        benchmark.select(item_id, _extract_words())
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "first", window_words).alias("window"))
        .filter(F.size("window") > 0)
        .distinct()
    )


def _hash_shingle(words_col: str, start: Column, length: int) -> Column:
    """Hash up to ``length`` words beginning at index ``start``."""
    return F.xxhash64(*[F.get(words_col, start + offset) for offset in range(length)])


def _build_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode windows into shingles with total (``n_shingles``) and required (``needed``) counts."""
    ratio = Fraction(containment).limit_denominator(1000)
    return (
        windows.withColumn("length", F.least(F.size("window"), F.lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - F.col("length") + 1)
        .withColumn(
            "needed", F.ceil(F.col("n_shingles") * ratio.numerator / ratio.denominator)
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .withColumn("token", _hash_shingle("window", F.col("offset"), shingle_words))
    )


def _find_shingles(
    docs: DataFrame,
    tokens: DataFrame,
    lengths: list[int],
    can_broadcast: bool,
    filter_bytes: int,
) -> DataFrame:
    """Find each ``position`` in a document's ``words`` where a benchmark ``token`` starts."""
    words_df = docs.withColumn("document", evaluate_once(document_key())).select(
        "document", _extract_words()
    )
    hashes = [_hash_shingle("words", F.col("position"), length) for length in lengths]
    doc_shingles = words_df.withColumn(
        "position",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
    ).withColumn(
        "token", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    )
    if can_broadcast:
        return doc_shingles.join(F.broadcast(tokens), "token", "left_semi")
    # Drop the words array and join it back later to avoid shuffling a copy with every shingle.
    candidates = apply_bloom_filter(doc_shingles.drop("words"), tokens, filter_bytes)
    hits_by_document = (
        lookup(candidates, large(tokens), ["token"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set(F.struct("position", "token")).alias("places"))
    )
    joined_df = lookup(words_df, large(hits_by_document), ["document"])
    return joined_df.select("document", "words", F.inline("places"))


def _trim_to_context(hits: DataFrame, n_before: int, n_after: int) -> DataFrame:
    """Keep only the words that a window containing the matched shingle could cover."""
    start = F.greatest(F.col("position") - n_before, F.lit(0))
    return hits.select(
        "document",
        "position",
        "token",
        F.size("words").alias("n_words"),
        start.alias("context_start"),
        F.concat_ws(" ", F.slice("words", start + 1, n_before + n_after)).alias(
            "context"
        ),
    )


def _select_prefix_shingles(shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's rarest shingles: one more than the number of mismatches allowed."""
    frequencies = hits.groupBy("token").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        lookup(shingles, frequencies, ["token"], "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1)
        .filter(F.col("frequency").isNotNull())
        .select("token", "window", "offset", "length", "n_shingles", "needed")
    )


def _count_aligned_shingles(start: Column) -> Column:
    """Count the shingles that match when the window is aligned with the document at ``start``."""
    words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, F.size("window")
    )

    def update_counts(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc["run"] + 1).otherwise(0)
        n_matches = acc["whole"] + (run_length >= F.col("length")).cast("int")
        return F.struct(run_length.alias("run"), n_matches.alias("whole"))

    word_matches = F.zip_with(words, "window", lambda left, right: left == right)
    initial = F.struct(F.lit(0).alias("run"), F.lit(0).alias("whole"))
    return F.aggregate(word_matches, initial, update_counts, lambda acc: acc["whole"])


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
