"""Streaming queries that keep warehouse tables up to date.

Late data is never dropped, so no stream uses a watermark. Results that can be updated from a
fixed-size aggregate keep it in Spark's state store. Input rows that must be retained are stored in
a partitioned table, from which each micro-batch reads only the partitions it needs. Every
micro-batch is idempotent and safe to replay.
"""
