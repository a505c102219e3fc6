"""License detection by the Dice coefficient over word bigrams, using only the DataFrame API.

A license may be a whole document or a single line, so the full text and each paragraph, line and
sentence are compared with the templates. Both sides are tokenized into lowercase words. A license
may also span paragraphs or appear mid-sentence, so each template is also compared with sliding
windows of the same word count, ignoring passage boundaries.

Length filter: sets of n and m bigrams share at most min(n, m), so a coefficient of t requires
m * t / (2 - t) <= n <= m * (2 - t) / t. Passages are only scored against templates in that range.
"""

import json
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.evaluation import let, evaluate_once
from squallmark.llm.columns import document_key, find_all_matches
from squallmark.llm.license_templates import standard_templates
from squallmark.operators.joins import large, lookup
from squallmark.operators.versions import get_earliest_per_key

MIN_DICE = 0.8
MAX_TEMPLATE_CHARS = 4 * 2**20

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A raw word and its leading separators. A dotted capital I ends a word, as it does once lowercased.
_RAW_WORD_PATTERN = r"\G[^\p{L}\p{N}]*+(?:[\p{L}\p{N}&&[^\u0130]]++\u0130?|\u0130)"
_LEADING_NON_WORD_PATTERN = r"^[^\p{L}\p{N}]+"
# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = [r"\n[^\p{L}\p{N}\n]*+\n", "\n", r"\n|[.!?] "]
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, passage: string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licenses in ``text`` and return ``doc_id``, ``license``, ``dice`` and ``matches``.

    A passage matches the license of its most similar template if it scores at least ``min_dice``.
    Passages tied between licenses are discarded, such as a notice truncated before the name. A
    sliding window matches its template's license unless another license matches the same words at
    least as well. ``matches`` lists each detected license with its best ``dice`` and ``passage``,
    ordered by descending score and then name; ``license`` and ``dice`` come from the top match.
    ``templates`` are (name, text) pairs, limited to ``MAX_TEMPLATE_CHARS`` in total and broadcast.

    Returns one row per input row, including duplicate rows and null or non-unique IDs. If nothing
    matches, as with null or empty text, ``matches`` is empty and ``license`` and ``dice`` are null.
    Input texts are neither truncated nor shuffled. Other columns are ignored.
    """
    templates = standard_templates() if templates is None else list(templates)
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may hold {MAX_TEMPLATE_CHARS} characters in all")
    threshold = Fraction(min_dice).limit_denominator(10_000)
    template_pair = F.explode(
        F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    )
    template_text = F.col("pair")[1]
    max_missing = F.ceil(
        F.size("template") * float(1 - threshold / (2 - threshold))
    ).cast("int")
    templates_df = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(template_pair.alias("pair"))
        .select(
            F.col("pair")[0],
            _bigram_hashes_by_length(template_text),
            F.size(_bigrams(template_text)),
        )
        .toDF("license", "template", "length")
        .withColumn("telling", F.slice("template", 1, max_missing + 1))
    )
    template_rows = [row.asDict() for row in templates_df.collect() if row.template]

    passage_size = F.size("bigrams").cast("long")
    template_size = F.size("template").cast("long")
    shared_count = F.size(F.array_intersect("bigrams", "template"))
    total_size = passage_size + template_size
    scored_passages = (
        _extract_candidate_passages(docs, template_rows)
        .withColumn("band", _size_band(passage_size))
        .join(F.broadcast(_explode_by_size_band(templates_df, threshold)), "band")
        .filter(
            _meets_dice_threshold(
                F.least(passage_size, template_size), total_size, threshold
            )
        )
        .filter(_meets_dice_threshold(shared_count, total_size, threshold))
        .select(
            "document",
            "passage",
            "license",
            (2 * shared_count / total_size).alias("dice"),
        )
    )
    windows = _resolve_overlapping_windows(
        _windows(docs, template_rows, threshold), template_rows
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    return (
        docs.select(document_key().alias("document"))
        .transform(
            lookup,
            large(_select_best_matches(scored_passages, windows)),
            ["document"],
            "left",
        )
        .select(
            "document.doc_id",
            F.get(matches, 0)["license"].alias("license"),
            F.get(matches, 0)["dice"].alias("dice"),
            matches.alias("matches"),
        )
    )


def _bigrams(
    text: Column, combine: Callable[[Column, Column], Column] = F.xxhash64
) -> Column:
    """Return lowercase word bigrams, hashed by default. Normalizes "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))

    def pair_adjacent_words(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: combine(F.get(words, i - 1), word))
        return F.slice(pairs, 2, F.size(words))

    return let(find_all_matches(normalized, _WORD_PATTERN), pair_adjacent_words)


def _bigram_hashes_by_length(text: Column) -> Column:
    """Return distinct bigram hashes, longest bigram first, since long ones are rarer in prose."""

    def build_sort_key(first: Column, second: Column) -> Column:
        return F.struct(
            -F.length(F.concat(first, second)), F.xxhash64(first, second).alias("hash")
        )

    return F.array_distinct(F.sort_array(_bigrams(text, build_sort_key))["hash"])


def _meets_dice_threshold(
    shared_count: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check ``2 * shared_count / total_size >= threshold`` using integer arithmetic."""
    return (
        shared_count.cast("long") * (2 * threshold.denominator)
        >= total_size * threshold.numerator
    )


def _size_band(size: Column) -> Column:
    """Bucket sizes into power-of-two bands, which serve as the join key for the length filter."""
    return F.length(F.bin(size))


def _explode_by_size_band(templates_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each template into one row per size band that could contain a match."""
    size = F.size("template")
    ratio = float(threshold / (2 - threshold))
    bands = F.sequence(
        _size_band(F.floor(size * ratio)), _size_band(F.ceil(size / ratio))
    )
    return templates_df.filter(size > 0).withColumn("band", F.explode(bands))


def _bigram_membership_sql(templates: list[dict], field: str) -> str:
    """Build a SQL lambda that checks whether a bigram is in any template's ``field``."""
    bigrams = sorted({bigram for template in templates for bigram in template[field]})
    sql_literals = ", ".join(f"{bigram}L" for bigram in bigrams) or "NULL"
    return f"bigram -> bigram IN ({sql_literals})"


def _could_match(templates: list[dict]) -> Column:
    """Build a prefix filter on the templates' longest bigrams (the ``telling`` field).

    A match can miss only a bounded number of a template's bigrams, so it must contain at least one
    from this prefix.
    """
    return F.expr(f"exists(bigrams, {_bigram_membership_sql(templates, 'telling')})")


def _filter_candidate_docs(docs: DataFrame, templates: list[dict]) -> DataFrame:
    """Keep documents that pass the prefix filter. Most fail it and never need to be split."""
    return (
        docs.select(
            "doc_id", "text", evaluate_once(_bigrams(F.col("text"))).alias("bigrams")
        )
        .filter(_could_match(templates))
        .select(evaluate_once(document_key()).alias("document"), "text", "bigrams")
    )


def _extract_candidate_passages(docs: DataFrame, templates: list[dict]) -> DataFrame:
    """Return passages that could match a template, with their distinct ``bigrams``."""
    splits = [F.split("text", pattern) for pattern in _PASSAGE_DELIMITERS]
    return (
        _filter_candidate_docs(docs, templates)
        .select(
            "document", F.explode(F.array_distinct(F.concat(F.array("text"), *splits)))
        )
        .toDF("document", "passage")
        .withColumn(
            "bigrams", evaluate_once(F.array_distinct(_bigrams(F.col("passage"))))
        )
        .filter(_could_match(templates))
    )


def _windows(docs: DataFrame, templates: list[dict], threshold: Fraction) -> DataFrame:
    """Find sliding-window matches, skipping templates with too few bigrams in the document."""
    fields = "license: string, template: array<long>, length: int, telling: array<long>"
    template_array = F.from_json(
        F.lit(json.dumps(templates)), f"array<struct<{fields}>>"
    )
    matched_bigrams = F.array_distinct(
        F.expr(f"filter(bigrams, {_bigram_membership_sql(templates, 'template')})")
    )

    def is_candidate(template: Column) -> Column:
        shared_count = F.size(F.array_intersect(template["template"], "held"))
        return _meets_dice_threshold(
            shared_count, shared_count + F.size(template["template"]), threshold
        )

    def add_passage(window: Column) -> Column:
        words = _slice_array(F.col("words"), window["start"], F.col("length") + 1)
        passage = F.regexp_replace(
            F.array_join(words, ""), _LEADING_NON_WORD_PATTERN, ""
        )
        return window.withField("passage", passage)

    windows = F.transform(
        let(_matching_windows(threshold), _keep_local_maxima), add_passage
    )
    return (
        _filter_candidate_docs(docs, templates)
        .withColumn("held", evaluate_once(matched_bigrams))
        .withColumn("possible", evaluate_once(F.filter(template_array, is_candidate)))
        .filter(F.size("possible") > 0)
        .withColumn(
            "words", evaluate_once(find_all_matches(F.col("text"), _RAW_WORD_PATTERN))
        )
        .select("document", "bigrams", "words", F.inline("possible"))
        .withColumn("length", F.least("length", F.size("bigrams")))
        .select("document", "license", "template", "length", F.inline(windows))
    )


def _slice_array(items: Column, start: Column, length: Column) -> Column:
    """Slice from a zero-based ``start``. Inside a lambda, ``slice`` would copy the whole array."""
    return F.transform(F.sequence(start, start + length - 1), lambda i: F.get(items, i))


def _matching_windows(threshold: Fraction) -> Column:
    """Return windows of ``length`` bigrams that contain a prefix bigram and match ``template``."""
    bigrams = F.col("bigrams")
    length = F.col("length")

    def get_candidate_starts(positions: Column) -> Column:
        def get_new_starts(position: Column, index: Column) -> Column:
            first_start = F.greatest(
                F.get(positions, index - 1) + 1, position - length + 1, F.lit(0)
            )
            return F.sequence(first_start, position)

        starts = F.flatten(F.transform(positions, get_new_starts))
        return F.filter(starts, lambda start: start + length <= F.size(bigrams))

    def match_at(start: Column) -> Column:
        def score_window(window_bigrams: Column) -> Column:
            shared_bigrams = F.array_intersect(window_bigrams, "template")
            total_size = F.size(window_bigrams).cast("long") + F.size("template")
            dice = 2 * F.size(shared_bigrams) / total_size
            window = F.struct(
                start.alias("start"), shared_bigrams.alias("shared"), dice.alias("dice")
            )
            return F.when(
                _meets_dice_threshold(F.size(shared_bigrams), total_size, threshold),
                window,
            )

        return let(F.array_distinct(_slice_array(bigrams, start, length)), score_window)

    positions = F.transform(
        bigrams, lambda bigram, i: F.when(F.array_contains("telling", bigram), i)
    )
    return F.array_compact(
        F.transform(let(F.array_compact(positions), get_candidate_starts), match_at)
    )


def _keep_local_maxima(windows: Column) -> Column:
    """Apply non-maximum suppression to one template's windows, keeping the earliest on ties."""
    length = F.col("length")

    def is_local_maximum(window: Column, index: Column) -> Column:
        def suppresses_window(other: Column) -> Column:
            offset = window["start"] - other["start"]
            wins_tie = (other["dice"] == window["dice"]) & (offset > 0)
            is_better = (other["dice"] > window["dice"]) | wins_tie
            return other.isNotNull() & (F.abs(offset) < length) & is_better

        return ~F.exists(
            _slice_array(windows, index - length, 2 * length), suppresses_window
        )

    return F.filter(windows, is_local_maximum)


def _resolve_overlapping_windows(
    windows: DataFrame, templates: list[dict]
) -> DataFrame:
    """Drop windows that another license matches at least as well, as related licenses share text.

    A competing match overlaps the window and has at least the same weight (shared bigram count
    times Dice score). Its template must either contain most of the window's shared bigrams and
    score at least as high, or contain all of them, as BSD-3-Clause does for BSD-2-Clause.
    """
    max_length = max((template["length"] for template in templates), default=0)
    window_spec = (
        Window.partitionBy("document")
        .orderBy("start")
        .rangeBetween(-max_length, max_length)
    )
    nearby_matches = F.collect_list(
        F.struct("license", "template", "start", "stop", "dice", "weight")
    )

    def is_competing_match(other: Column) -> Column:
        common_count = F.size(F.array_intersect("shared", other["template"]))
        is_comparable = (2 * common_count > F.size("shared")) & (
            other["dice"] >= F.col("dice")
        )
        return (
            (other["license"] != F.col("license"))
            & (F.greatest(other["start"], "start") < F.least(other["stop"], "stop"))
            & (other["weight"] >= F.col("weight"))
            & (is_comparable | (common_count == F.size("shared")))
        )

    return (
        windows.distinct()
        .withColumn("stop", F.col("start") + F.col("length"))
        .withColumn("weight", F.size("shared") * F.col("dice"))
        .withColumn("others", nearby_matches.over(window_spec))
        .filter(~F.exists("others", is_competing_match))
        .select("document", "license", "dice", "passage")
    )


def _select_best_matches(scored_passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each passage's unique top license, then the best match per document and license."""
    passage_matches = (
        scored_passages.groupBy("document", "passage")
        .agg(
            F.max(F.struct("dice", "license")).alias("last"),
            F.min(F.struct(-F.col("dice"), "license")).alias("first"),
        )
        .filter(F.col("first.license") == F.col("last.license"))
        .select("document", "last.license", "last.dice", "passage")
    )
    all_matches = passage_matches.withColumn("is_window", F.lit(False)).unionByName(
        windows.withColumn("is_window", F.lit(True))
    )
    best_matches = get_earliest_per_key(
        all_matches, ["document", "license"], [F.desc("dice"), "is_window", "passage"]
    )
    sortable_match = F.struct(
        -F.col("dice"), F.struct("license", "dice", "passage").alias("match")
    )
    return best_matches.groupBy("document").agg(
        F.sort_array(F.collect_list(sortable_match))["match"].alias("matches")
    )
