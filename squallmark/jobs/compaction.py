"""Weather fact table compaction: remove duplicates from retried loads and merge small files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.operators.joins import with_join_hint
from squallmark.operators.versions import get_earliest_per_key
from squallmark.session import materialize, generate_scratch_name, get_shared_dir
from squallmark.sources.warehouse import AppendTable

ROWS_PER_FILE = 5_000_000

_KEY_HASH = "key_hash"


def compact_facts(table: AppendTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite only the daily partitions that have duplicates or more files than needed.

    Each run's version of a day is preserved. All rewritten partitions are committed atomically, so
    an interrupted compaction is never partially applied. Replaced files remain until expired.

    Only rows whose key hash repeats within a partition are deduplicated, using the full key. Other
    rows are copied directly. A hash collision may cause an extra rewrite, but never data loss.

    Returns ``rows_before``, ``files_before``, ``rows_after`` and ``files_after`` per partition.
    """
    date_col = table.spec.partition_by
    facts = table.read()
    key_hash = F.xxhash64(*table.spec.keys).alias(_KEY_HASH)
    duplicates = _find_duplicate_hashes(facts.select(date_col, key_hash), date_col)
    totals = duplicates.groupBy(date_col).agg(
        F.count("*").alias("keys"), F.sum("copies").alias("copies")
    )
    stats_before = materialize(
        _get_partition_stats(facts, date_col)
        .join(totals, date_col, "left")
        .fillna(0, ["keys", "copies"])
        .withColumn(
            "files_needed", F.ceil((F.col("rows") - F.col("copies")) / rows_per_file)
        )
    )
    needs_compaction = (F.col("copies") > 0) | (F.col("files") > F.col("files_needed"))
    to_compact = {
        stats[date_col]: stats
        for stats in stats_before.filter(needs_compaction).collect()
    }

    def compact_partition(partition_date: date) -> DataFrame:
        stats = to_compact[partition_date]
        in_partition = F.col(date_col) == partition_date
        df = facts.filter(in_partition).select("*", key_hash)
        if stats["copies"]:
            hashes = with_join_hint(
                duplicates.filter(in_partition).select(_KEY_HASH), stats["keys"]
            )
            candidates = df.join(hashes, _KEY_HASH, "left_semi")
            deduped_df = get_earliest_per_key(
                candidates, table.spec.keys, ["ingested_at"]
            )
            df = df.join(hashes, _KEY_HASH, "left_anti").unionByName(deduped_df)
        return df.select(*table.columns).coalesce(stats["files_needed"])

    stats_after = stats_before.filter(~needs_compaction).select(
        date_col, "rows", "files"
    )
    if dates := sorted(to_compact):
        table.rewrite_partitions(dates, compact_partition)
        stats_after = stats_after.unionByName(
            _get_partition_stats(table.read_partitions(dates), date_col)
        )

    def add_suffix(stats: DataFrame, suffix: str) -> DataFrame:
        return stats.select(date_col, "rows", "files").toDF(
            date_col, f"rows_{suffix}", f"files_{suffix}"
        )

    return (
        add_suffix(stats_before, "before")
        .join(add_suffix(stats_after, "after"), date_col)
        .orderBy(date_col)
    )


def _get_partition_stats(df: DataFrame, date_col: str) -> DataFrame:
    """Return the ``rows`` and ``files`` counts for each partition."""
    per_file = df.groupBy(date_col, F.col("_metadata.file_path")).count()
    return per_file.groupBy(date_col).agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )


def _find_duplicate_hashes(hashes: DataFrame, date_col: str) -> DataFrame:
    """Return each day's duplicate key hashes, stored by date to allow partition pruning."""
    counts = hashes.groupBy(date_col, _KEY_HASH).agg((F.count("*") - 1).alias("copies"))
    spark = hashes.sparkSession
    path = f"{get_shared_dir(spark)}/{generate_scratch_name()}"
    counts.filter(F.col("copies") > 0).hint("rebalance", date_col).write.partitionBy(
        date_col
    ).parquet(path)
    return spark.read.schema(counts.schema).parquet(path)
