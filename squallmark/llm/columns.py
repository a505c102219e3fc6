"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or reused ids.

    Spark treats nulls inside a struct as equal, so joins on this key are null-safe.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def fits_broadcast(
    df: DataFrame, row_bytes: Column, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Check whether the size of ``df``, estimated from ``row_bytes``, is at most ``max_bytes``."""
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
