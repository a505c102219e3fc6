"""Distributed duplicate key detection across all blocks of a corpus.

Keys are range-partitioned into shards, and each shard counts its own keys. If every block wrote to
every shard, the message count would grow quadratically with corpus size, until each message held a
single key. Keys are therefore routed through a butterfly network, in which a node writes to at most
``fan_out`` others. Each node merges its input and forwards it, partitioned into narrower key
ranges. Responses hold one duplicate flag bit per key and return along the same paths.

Each node deduplicates keys before forwarding them, so a hot key does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from squallmark.llm.batches import sizes_to_offsets

MAX_FAN_OUT = 4096

# ``size`` is the message's key count. ``note`` is optional metadata echoed back in the response.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
        "note": pa.binary(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


class KeyFormat(Protocol):
    """Sharding and serialization for one key type."""

    def shard_of(self, keys: np.ndarray, num_shards: int) -> np.ndarray:
        """Return the shard index of each key. The mapping must be monotonically non-decreasing."""

    def write(self, keys: np.ndarray, is_duplicate: np.ndarray) -> bytes:
        """Serialize sorted distinct keys with flags marking the known duplicates."""

    def read(self, payload: bytes, num_keys: int) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize ``num_keys`` keys and their duplicate flags from a ``write`` payload."""


class Counted(NamedTuple):
    """Sorted distinct ``keys``, duplicate flags (``twice``) and inverse indices (``which``)."""

    keys: np.ndarray
    twice: np.ndarray
    which: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray) -> "Counted":
        """Deduplicate ``items`` and flag repeated keys. The input need not be sorted."""
        keys, inverse, counts = np.unique(
            items, return_inverse=True, return_counts=True
        )
        return cls(keys, counts > 1, inverse)


@dataclass(frozen=True)
class Tally:
    """A butterfly network of ``hops`` layers after the input blocks, each with one node per shard.

    In base ``fan_out``, the leading digits of a node's id identify its shard range, one digit per
    completed hop. The remaining digits identify its source blocks.
    """

    key_format: KeyFormat
    fan_out: int
    hops: int

    @classmethod
    def spanning(
        cls, key_format: KeyFormat, num_shards: int, max_fan_out: int
    ) -> "Tally":
        """Build a network with at least ``num_shards`` shards, minimizing hops and then fan-out."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        hops = next(n for n in count(1) if max_fan_out**n >= num_shards)
        return cls(key_format, next(n for n in count(1) if n**hops >= num_shards), hops)

    @property
    def shards(self) -> int:
        """The number of nodes per layer."""
        return self.fan_out**self.hops

    def questions(
        self, sender: int, keys: np.ndarray, is_duplicate: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build the requests that send a block's or node's sorted distinct keys to ``hop``."""
        span = self.fan_out ** (self.hops - hop)
        receivers = (
            self.key_format.shard_of(keys, self.shards) // span * span + sender % span
        )
        starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        offsets = np.append(starts, len(keys))
        payloads = [
            self.key_format.write(keys[a:b], is_duplicate[a:b])
            for a, b in pairwise(offsets)
        ]
        senders = np.full(len(starts), sender)
        metadata = [None] * len(starts)
        return _build_messages(
            receivers[starts], senders, np.diff(offsets), payloads, metadata
        )

    def reminder(self, block_id: int, metadata: bytes) -> pa.Table:
        """Build a request with no keys whose response returns ``metadata`` to the block."""
        return _build_messages(
            [block_id % self.shards], [block_id], [0], [b""], [metadata]
        )

    def answers(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return one response per request. Decode each block's with ``decode_duplicate_flags``."""
        grouped_requests = requests.groupBy("receiver")
        if hop == self.hops:
            return grouped_requests.applyInArrow(
                lambda group: self._settle(group), MESSAGE_SCHEMA
            )
        forwarded = grouped_requests.applyInArrow(
            lambda group: self._pass_on(group, hop + 1), MESSAGE_SCHEMA
        )
        grouped_responses = self.answers(forwarded, hop + 1).groupBy("receiver")
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            lambda group, responses: self._pass_back(group, responses), MESSAGE_SCHEMA
        )

    def _pass_on(self, requests: pa.Table, hop: int) -> pa.Table:
        keys, is_duplicate, _ = self._merged(requests)
        return self.questions(requests["receiver"][0].as_py(), keys, is_duplicate, hop)

    def _settle(self, requests: pa.Table) -> pa.Table:
        _, is_duplicate, inverse = self._merged(requests)
        return _build_replies(requests, is_duplicate[inverse])

    def _pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_replies(
            requests, decode_duplicate_flags(responses)[self._merged(requests).which]
        )

    def _merged(self, requests: pa.Table) -> Counted:
        decoded = map(
            self.key_format.read,
            requests["payload"].to_pylist(),
            requests["size"].to_pylist(),
        )
        keys, is_duplicate = map(np.concatenate, zip(*decoded))
        merged = Counted.of(keys)
        merged.twice[merged.which[is_duplicate]] = True
        return merged


def decode_duplicate_flags(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into a duplicate flag per key, in key order."""
    responses = responses.sort_by("sender")
    bits = [
        np.unpackbits(np.frombuffer(payload, np.uint8), count=size)
        for payload, size in zip(
            responses["payload"].to_pylist(), responses["size"].to_pylist()
        )
    ]
    return np.concatenate([np.empty(0, np.uint8), *bits]).view(bool)


def encode_integers(values: np.ndarray) -> bytes:
    """Encode non-negative integers as byte planes, using the smallest width that fits them all.

    The high-order bytes then form long runs of zeros, which shuffle compression removes.
    """
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return (
        bytes([width])
        + values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    )


def decode_integers(payload: bytes) -> np.ndarray:
    """Decode the output of ``encode_integers``. An empty payload yields an empty array."""
    width = payload[0] if payload else 1
    byte_planes = np.frombuffer(payload[1:], np.uint8).reshape(width, -1)
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    value_bytes[:, :width] = byte_planes.T
    return value_bytes.view("<i8").ravel()


def _build_replies(requests: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    offsets = sizes_to_offsets(requests["size"].to_numpy())
    bitmaps = [np.packbits(is_duplicate[a:b]).tobytes() for a, b in pairwise(offsets)]
    return _build_messages(
        requests["sender"],
        requests["receiver"],
        requests["size"],
        bitmaps,
        requests["note"],
    )


def _build_messages(*columns: Sequence) -> pa.Table:
    return pa.table(list(columns), schema=_MESSAGE_ARROW_SCHEMA)
