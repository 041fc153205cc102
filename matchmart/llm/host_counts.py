"""Exact per-host hash counts, aggregated across all parts of a host with no minimum frequency per part.

Each part sends its counts to buckets partitioned by hash range. A bucket sums them and returns only
totals greater than 1. Most hashes occur on a single page, so a first exchange of hash prefixes filters
those out, and a second exchange sends full hashes for the remaining candidates.

One row per hash would be several times the size of the pages, so all entries for a sender/receiver pair
are packed into one row. When a host has so many buckets that these rows would become too small, entries
are routed over multiple hops, each of which resolves one digit of the bucket ID.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

MOST_RECEIVERS = 512
_PARTS_PER_BUCKET = 16
# Ratio of the prefix key space to a host's maximum number of hashes. Keeps prefix collisions infrequent.
_PREFIX_HEADROOM = 4
_MESSAGE_SCHEMA = "host string, parts bigint, receiver bigint, packed binary"

# Takes a part's rows, the ascending indices into its `HashCounts` that received a total, and those totals.
CountsCallback = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


class HashCounts(NamedTuple):
    """One part's distinct unsigned 64-bit `hashes` in ascending order, and their `counts`."""

    hashes: np.ndarray
    counts: np.ndarray


def _pack_entries(entries: np.ndarray) -> bytes:
    """Delta-encode addresses and keys, then byte-shuffle and compress them together with the counts."""
    columns = entries.astype("<u8", order="C")
    columns[1:, 1:] = np.diff(columns[1:])
    return zstandard.compress(columns.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_entries(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    columns = np.stack(byte_planes, axis=1).view("<u8").reshape(3, -1)
    np.cumsum(columns[1:], axis=1, out=columns[1:])
    return columns


def _decode_messages(messages: pa.Table) -> np.ndarray:
    """Decode messages into counts, addresses and keys. An address packs a part ID and an index into its counts."""
    return np.hstack(
        [
            np.zeros((3, 0), np.uint64),
            *map(_unpack_entries, messages["packed"].to_pylist()),
        ]
    )


def _build_messages(
    rows: pa.Table, entries: np.ndarray, receivers: np.ndarray
) -> pa.Table:
    """Group entries into one message per receiver, taking the host from `rows`."""
    order = np.argsort(receivers, kind="stable")
    unique_receivers, offsets = np.unique(receivers[order], return_index=True)
    packed = pa.array(
        [
            _pack_entries(entries[:, indices])
            for indices in np.split(order, offsets)[1:]
        ],
        pa.binary(),
    )
    host = rows.select(["host", "parts"]).take(np.zeros(len(unique_receivers), int))
    return host.append_column(
        "receiver", pa.array(unique_receivers, pa.int64())
    ).append_column("packed", packed)


class Exchange(NamedTuple):
    """One round trip that sends counts, aggregates them and returns the totals, with `hops` hops each way.

    If `part_hashes` (the maximum hashes per part) is set, only prefixes long enough to distinguish most
    hashes are sent.
    """

    hops: int
    part_hashes: int | None = None

    def _bits(self, rows: pa.Table) -> int:
        if self.part_hashes is None:
            return 64
        return min(
            64,
            (
                _PREFIX_HEADROOM * self.part_hashes * rows["parts"][0].as_py() - 1
            ).bit_length(),
        )

    def _radix(self, rows: pa.Table) -> int:
        """Return the smallest base in which `hops` digits can represent all of the host's bucket IDs."""
        min_buckets = -(-rows["parts"][0].as_py() // _PARTS_PER_BUCKET)
        return next(radix for radix in count(1) if radix**self.hops >= min_buckets)

    def _pass_on(
        self, rows: pa.Table, entries: np.ndarray, sender: int, hop: int
    ) -> pa.Table:
        """Route entries one hop: toward their key's bucket while `hop < hops`, then back to their source part."""
        _, addresses, keys = entries
        if hop == 2 * self.hops - 1:
            return _build_messages(rows, entries, addresses >> 32)
        radix = self._radix(rows)
        num_buckets = radix**self.hops
        stride = radix ** (hop % self.hops)
        targets = (
            (keys << (64 - self._bits(rows)) >> 32) * num_buckets >> 32
            if hop < self.hops
            else addresses >> 32
        )
        base_bucket = sender % num_buckets - sender // stride % radix * stride
        return _build_messages(
            rows, entries, base_bucket + targets // stride % radix * stride
        )

    def send(self, rows: pa.Table, indices: np.ndarray, counts: HashCounts) -> pa.Table:
        """Build a part's outgoing messages for the entries of `counts` at `indices`."""
        part_id = rows["part"][0].as_py()
        columns = (
            counts.counts[indices],
            part_id << 32 | indices,
            counts.hashes[indices] >> (64 - self._bits(rows)),
        )
        return self._pass_on(
            rows, np.stack([column.astype(np.uint64) for column in columns]), part_id, 0
        )

    def relay(self, messages: pa.Table, hop: int) -> pa.Table:
        """Forward one bucket's messages. At the destination bucket, sum by key and keep only totals above 1."""
        entries = _decode_messages(messages)
        if hop == self.hops:
            unique_keys, key_indices = np.unique(entries[2], return_inverse=True)
            totals = np.zeros(len(unique_keys), np.uint64)
            np.add.at(totals, key_indices, entries[0])
            entries[0], entries[2] = totals[key_indices], 0
            entries = entries[:, entries[0] > 1]
        return self._pass_on(messages, entries, messages["receiver"][0].as_py(), hop)

    def answer(
        self,
        parts: GroupedData,
        messages_df: DataFrame,
        callback: CountsCallback,
        schema: str,
    ) -> DataFrame:
        """Aggregate the counts in `messages_df` and run `callback` on each part with its totals."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda messages: self.relay(messages, hop)

        def apply_callback(rows: pa.Table, responses: pa.Table) -> pa.Table:
            totals, addresses, _ = _decode_messages(responses).astype(np.int64)
            order = np.argsort(addresses)
            return callback(rows, addresses[order] & 0xFFFFFFFF, totals[order])

        for hop in range(1, 2 * self.hops):
            messages_df = messages_df.groupBy("host", "receiver").applyInArrow(
                make_relay(hop), _MESSAGE_SCHEMA
            )
        return parts.cogroup(messages_df.groupBy("host", "receiver")).applyInArrow(
            apply_callback, schema
        )


class HostCounter(NamedTuple):
    """Counts hashes per host.

    Tuned for up to `most_parts` parts per host and roughly `part_hashes` hashes per part at most.
    Neither setting affects the results.
    """

    most_parts: int
    part_hashes: int

    @property
    def hops(self) -> int:
        """The minimum number of hops that keeps each part's fan-out within `MOST_RECEIVERS`."""
        return next(
            hops
            for hops in count(1)
            if MOST_RECEIVERS**hops * _PARTS_PER_BUCKET >= self.most_parts
        )

    def apply(
        self,
        rows: DataFrame,
        get_hashes: Callable[[pa.Table], np.ndarray],
        count_hashes: Callable[[pa.Table], HashCounts],
        callback: CountsCallback,
        schema: str,
    ) -> DataFrame:
        """Run `callback` on each (`host`, `part`) group with the indices of hashes whose host total exceeds 1.

        `rows` must also have a `parts` column with the host's part count, and is shuffled once. `get_hashes`
        must return the same hashes as `count_hashes`, and neither may depend on row order.
        """
        parts = rows.groupBy("host", "part")
        approx = Exchange(self.hops, self.part_hashes)
        exact = Exchange(self.hops)

        def send_prefixes(part: pa.Table) -> pa.Table:
            hashes = get_hashes(part)
            return approx.send(
                part,
                np.arange(len(hashes)),
                HashCounts(hashes, np.ones(len(hashes), np.int64)),
            )

        def send_counts(part: pa.Table, indices: np.ndarray, _: np.ndarray) -> pa.Table:
            local_counts = count_hashes(part)
            return exact.send(
                part,
                np.union1d(indices, np.flatnonzero(local_counts.counts > 1)),
                local_counts,
            )

        counts = approx.answer(
            parts,
            parts.applyInArrow(send_prefixes, _MESSAGE_SCHEMA),
            send_counts,
            _MESSAGE_SCHEMA,
        )
        return exact.answer(parts, counts, callback, schema)
