"""Queries that run the corpus operators on an input folder's full tables with default settings.

Large outputs, such as token ids and cleaned text, are reported as checksums so that runs can be
compared cheaply. Call the operators directly to get the full outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallmark.llm import bpe, language, token_files
from squallmark.llm.chat import render_perspectives
from squallmark.llm.decontamination import measure_contamination
from squallmark.llm.licenses import scan_licenses
from squallmark.llm.main_text import with_main_text
from squallmark.llm.simhash import find_near_duplicate_groups
from squallmark.llm.substrings import remove_repeated_passages
from squallmark.llm.tables import read_table
from squallmark.session import generate_scratch_name, get_shared_dir

END_OF_DOCUMENT = 2
FOLDS = 5


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = bpe.encode(read_table(spark, folder, "documents"), with_decoded=True)
    return encoded.select("doc_id", *bpe.checksum_columns())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching passages."""
    return scan_licenses(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(docs.filter(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return language.with_language(texts, model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with loss masks."""
    return render_perspectives(read_table(spark, folder, "conversations"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in the shared directory, then read back and checksum them."""
    output_path = f"{get_shared_dir(spark)}/{generate_scratch_name()}"
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_path, END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents share an edge if their fingerprints are within Hamming distance 3.
    """
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")
