"""Shuffle large numbers of small records between tasks without per-record Spark row overhead.

A packet is a single row that holds all records from one sender to one target in columnar format.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import sizes_to_offsets, runs
from tickloom.llm.texts import TextBuffer


def answer(
    packets: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group packets by target and call ``work`` with each target and its packets."""
    return packets.groupBy("target").applyInArrow(
        lambda group: work(group["target"][0].as_py(), group), schema
    )


class PacketCodec:
    """Serializes records to and from packets. Each field's type is a NumPy type or ``bytes``."""

    def __init__(self, **fields: type):
        self._fields = fields

    @property
    def schema(self) -> str:
        """The Spark schema of the packets, as a DDL string."""
        size_columns = [
            f"{name}_sizes" for name, dtype in self._fields.items() if dtype is bytes
        ]
        binary_columns = (f"{name} binary" for name in [*self._fields, *size_columns])
        return ", ".join(["sender int", "target int", *binary_columns])

    def pack(
        self, sender: int, targets: np.ndarray, **values: np.ndarray | pa.Array
    ) -> pa.Table:
        """Serialize the records into one packet per distinct target."""
        downcast_targets = targets.astype(np.min_scalar_type(targets.max(initial=0)))
        order = np.argsort(downcast_targets, kind="stable")
        starts, counts = runs(downcast_targets[order])
        bounds = sizes_to_offsets(counts)

        def to_blobs(sorted_values: np.ndarray) -> TextBuffer:
            return TextBuffer(sorted_values.tobytes(), bounds * sorted_values.itemsize)

        fields = {}
        for name, dtype in self._fields.items():
            if dtype is bytes:
                items = TextBuffer.of(values[name].take(order))
                fields[name] = TextBuffer(items.data, items.bounds[bounds])
                fields[f"{name}_sizes"] = to_blobs(
                    np.diff(items.bounds).astype(np.int32)
                )
            else:
                fields[name] = to_blobs(values[name][order].astype(dtype))
        return pa.table(
            {
                "sender": np.full(len(starts), sender, np.int32),
                "target": downcast_targets[order[starts]].astype(np.int32),
                **{
                    name: field.to_arrow().cast(pa.binary())
                    for name, field in fields.items()
                },
            }
        )

    def post(self, packets: DataFrame) -> DataFrame:
        """Prepare packets for grouping by their final target. A no-op for direct routing."""
        return packets

    def unpack(self, packets: pa.Table) -> SimpleNamespace:
        """Deserialize the fields and ``sender`` of all records, skipping other packet types."""
        records = {}
        for name, dtype in self._fields.items():
            blobs = TextBuffer.of(packets[f"{name}_sizes" if dtype is bytes else name])
            values = np.frombuffer(blobs.data, np.int32 if dtype is bytes else dtype)
            counts = np.diff(blobs.bounds) // values.itemsize
            if dtype is bytes:
                values = TextBuffer(
                    TextBuffer.of(packets[name]).data, sizes_to_offsets(values)
                ).to_arrow()
            records[name] = values
        return SimpleNamespace(
            sender=np.repeat(packets["sender"].to_numpy(), counts), **records
        )


class RelayedPacketCodec(PacketCodec):
    """Two-hop codec for when ``num_addresses`` is so large that direct packets are nearly empty.

    Addresses are arranged in a square grid. Each record is first sent to a relay, determined by its
    sender's row and its target's row, and repacked there. This limits the number of packets per
    task to the grid width.
    """

    def __init__(self, num_addresses: int, **fields: type):
        self._width = math.isqrt(num_addresses - 1) + 1
        # This field holds the final target on the first hop and the original sender on the second.
        self._far_end = f"{next(iter(fields))}_address"
        super().__init__(**fields, **{self._far_end: np.int32})

    def pack(
        self, sender: int, targets: np.ndarray, **values: np.ndarray | pa.Array
    ) -> pa.Table:
        relays = sender - sender % self._width + targets // self._width
        return super().pack(sender, relays, **values, **{self._far_end: targets})

    def post(self, packets: DataFrame) -> DataFrame:
        return answer(packets, self._forward, self.schema)

    def unpack(self, packets: pa.Table) -> SimpleNamespace:
        records = super().unpack(packets)
        records.sender = getattr(records, self._far_end)
        return records

    def _forward(self, relay: int, packets: pa.Table) -> pa.Table:
        records = vars(super().unpack(packets))
        targets, records[self._far_end] = records[self._far_end], records.pop("sender")
        return super().pack(relay, targets, **records)
