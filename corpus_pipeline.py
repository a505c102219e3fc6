"""Build a tokenized corpus: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. IDs may be null or duplicated, and empty input produces empty output.

    spark-submit corpus_pipeline.py --input /data/in --output /data/corpus
"""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallmark.errors import SquallmarkError
from squallmark.llm import bpe, decontamination, language, simhash, substrings
from squallmark.llm.tables import read_table
from squallmark.session import build_session, generate_scratch_name, get_shared_dir
from squallmark.sources.commits import CommitLog

log = logging.getLogger("squallmark.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no language.

    Null texts and texts with no letters are also dropped. A null or incorrect ``lang`` does not
    cause a document to be dropped.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 35 words and update ``n_chars``.

    Documents with every word removed are dropped. Documents with nothing removed, including those
    with null text, are returned unchanged.
    """
    deduped_df = substrings.find_repeated_passages(docs)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with checksums of the IDs and the decoded text.

    Null text produces no tokens.
    """
    return bpe.encode(docs, with_decoded=True).select(
        "doc_id", *bpe.checksum_columns(), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    return run_pipeline(
        spark, sf_dir, f"{get_shared_dir(spark)}/{generate_scratch_name()}"
    )


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, writing to ``output`` and skipping stages already committed there.

    Each stage attempt writes to a new directory that is only read once it is in the commit log, so
    partial output from an interrupted attempt is ignored. An ``output`` is tied to one input
    directory, and using it with another raises an error. Also use a new ``output`` whenever the
    input data or the stages change.
    """
    commit_log = CommitLog(spark, f"{output}/_stages")
    state = commit_log.newest() or {"input": sf_dir.rstrip("/"), "finished": {}}
    if state["input"] != sf_dir.rstrip("/"):
        raise SquallmarkError(
            f"{output} holds the results for {state['input']}, not {sf_dir}."
        )
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = state["finished"]
    for name, stage in STAGES:
        if name not in stage_paths:
            stage_paths[name] = f"{name}/{generate_scratch_name()}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{stage_paths[name]}")
            commit_log.add(state)
        docs = spark.read.parquet(f"{output}/{stage_paths[name]}")
        log.info(
            "%s kept %d documents, in %s/%s",
            name,
            docs.count(),
            output,
            stage_paths[name],
        )
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run or resume the pipeline and return the exit code."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run_pipeline(build_session(), options.input, options.output)
    except SquallmarkError as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
