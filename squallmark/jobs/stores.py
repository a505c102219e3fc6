"""Stores for downstream consumers: digests, outgoing messages and per-client snapshot history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.operators.digest.documents import from_documents, to_documents
from squallmark.operators.digest.messages import (
    build_chat_messages,
    build_missed_day_messages,
)
from squallmark.operators.digest.narrative import with_narrative
from squallmark.operators.joins import lookup
from squallmark.sources import tables
from squallmark.sources.warehouse import WriteResult, Warehouse


class DigestStore:
    """Stores one JSON document per run and client, partitioned by run and sorted by client."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.documents = warehouse.keyed_table(tables.CLIENT_DIGESTS)

    def store(self, runs: DataFrame, digests: DataFrame) -> int:
        """Replace all documents for ``runs`` with ``digests``, and return the number changed."""
        return self.documents.replace(runs.select("run_id"), to_documents(digests))

    def add_narratives(self, run_id: str | None = None) -> int:
        """Add missing narratives for one run or all runs, and return the number added."""
        without_narrative = self.read(run_id).filter(F.isnull("narrative"))
        return self.documents.upsert(to_documents(with_narrative(without_narrative)))

    def read(self, run_id: str | None = None, fields: Sequence[str] = ()) -> DataFrame:
        """Read the digests for one run or all runs as nested rows, with all fields by default."""
        predicate = None if run_id is None else F.col("run_id") == run_id
        return from_documents(self.documents.read(predicate), fields)

    def document(self, run_id: str, client_id: int) -> str | None:
        """Return a client's document for a run, or ``None`` if it does not exist."""
        predicate = (F.col("run_id") == run_id) & (F.col("client_id") == client_id)
        row = self.documents.read(predicate).first()
        return row and row.document


class Outbox:
    """Queue of messages awaiting delivery. Queued messages are immutable and deduplicated."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.messages = warehouse.table(tables.OUTBOX)

    def queue(
        self, digests: DataFrame, fetches: DataFrame, workspaces: DataFrame
    ) -> WriteResult:
        """Queue the chat messages for these digests; see ``build_chat_messages``."""
        return self.messages.append_new(
            build_chat_messages(digests, fetches, workspaces)
        )

    def queue_missed(self, missed: DataFrame, workspaces: DataFrame) -> WriteResult:
        """Queue a message for each client and day returned by ``runs.missed_digests``."""
        return self.messages.append_new(build_missed_day_messages(missed, workspaces))


class ClientStore:
    """Snapshot history for current clients, optimized for single-client reads.

    Partitioning by client would create too many small files. Clients are hashed into a fixed number
    of buckets and sorted within them, so a read scans one partition and skips most row groups.
    """

    BUCKETS = 32

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(tables.CLIENT_SNAPSHOTS)
        self.clients = warehouse.keyed_table(tables.PUBLISHED_CLIENTS)

    def publish(self, workspaces: DataFrame, snapshots: DataFrame) -> WriteResult:
        """Append new snapshots for the clients in ``workspaces``, and unpublish all other clients."""
        self.clients.overwrite(workspaces.select("client_id"))
        active_df = lookup(snapshots, workspaces, ["client_id"], "left_semi")
        bucket = self._bucket(F.col("client_id"))
        return self.table.append_new(
            active_df.withColumn("client_bucket", bucket), distinct=True
        )

    def read(self, client_ids: Sequence[int]) -> DataFrame:
        """Read snapshots for the given clients only, excluding any that are unpublished."""
        buckets = [
            self._bucket(F.lit(client_id).cast("bigint")) for client_id in client_ids
        ]
        client_filter = F.col("client_id").isin(list(client_ids))
        df = self.table.read().filter(
            F.col("client_bucket").isin(buckets) & client_filter
        )
        active_df = df.join(self.clients.read(client_filter), "client_id", "left_semi")
        return active_df.select(*df.columns).drop("client_bucket")

    def inventory(self, workspaces: DataFrame) -> DataFrame:
        """Summarize the published snapshots for each client."""
        counts = {
            "snapshot_rows": F.count("*"),
            "run_count": F.count_distinct("run_id"),
            "series_count": F.count_distinct("channel", "metric"),
            "stale_rows": F.count_if("is_stale"),
        }
        stats = (
            self.table.read()
            .groupBy("client_id")
            .agg(
                *[count.alias(name) for name, count in counts.items()],
                F.min("period_end").alias("first_period_end"),
                F.max("period_end").alias("last_period_end"),
            )
        )
        published_stats = stats.join(self.clients.read(), "client_id", "left_semi")
        clients = workspaces.select("client_id", "client_name")
        return clients.join(published_stats, "client_id", "left").fillna(
            0, list(counts)
        )

    def _bucket(self, client_id: Column) -> Column:
        return F.pmod(F.xxhash64(client_id), F.lit(self.BUCKETS)).cast("int")
