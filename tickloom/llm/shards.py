"""Partition a corpus into shards of a few megabytes each.

Corpus-wide operators perform a lookup for every word or byte and need the results co-located with
the text. The text is shuffled once into a bucketed table, so later passes join against it without
reshuffling it. Only the lookups and their results are shuffled, as :mod:`tickloom.llm.packets`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.columns import PassthroughColumns, quoted_col
from tickloom.llm.packets import PacketCodec, RelayedPacketCodec
from tickloom.llm.scratch import materialize_bucketed
from tickloom.llm.texts import TextBuffer, to_arrow_columns

SHARD_BYTES_SETTING = "spark.tickloom.shardBytes"
DEFAULT_SHARD_BYTES = 4 << 20
MOST_DIRECT_SHARDS = 50_000

_ROW_BYTES = 32
_SMALLEST_SHARE = 16
_SHARDS_PER_FILE = 32


@dataclass(frozen=True)
class Shard:
    """One shard's documents, sorted by id and text so the order is deterministic across passes."""

    number: int
    among: int
    rows: pa.Table
    texts: TextBuffer

    @classmethod
    def of(cls, rows: pa.Table, num_shards: int) -> Shard:
        """Build a shard from its rows. ``num_shards`` is the corpus's total shard count."""
        rows = rows.sort_by(
            [("id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        return cls(
            rows["shard"][0].as_py(), num_shards, rows, TextBuffer.of(rows["text"])
        )

    @property
    def ids(self) -> np.ndarray:
        """The non-null document ids. Documents with a null id sort last."""
        return self.rows["id"].drop_null().to_numpy().astype(np.int64)


class ShardedCorpus:
    """Documents with integer ids, hash-partitioned into shards and written to shared storage."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str):
        spark = docs.sparkSession
        passthrough = PassthroughColumns(docs, replaced=[id_column, text_column])
        self._columns = docs.columns
        self._stored_as = dict(zip(passthrough.names, passthrough.aliases))
        self._stored_as |= {id_column: "id", text_column: "text"}
        renamed_df = docs.select(
            *(quoted_col(name).alias(alias) for name, alias in self._stored_as.items())
        )

        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        total_bytes = renamed_df.agg(F.sum(row_bytes)).first()[0] or 1
        shards_for_size = total_bytes / int(
            spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES))
        )
        shards_for_parallelism = min(
            2 * spark.sparkContext.defaultParallelism, shards_for_size * _SMALLEST_SHARE
        )
        self.count = math.ceil(max(shards_for_size, shards_for_parallelism))

        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            self.count, max(num_partitions, self.count // _SHARDS_PER_FILE)
        )
        shard_hash = xxhash64("id", when(col("id").isNull(), col("text")))
        sharded_df = renamed_df.withColumn(
            "shard", pmod(shard_hash, lit(self.count)).cast("int")
        )
        self._rows = materialize_bucketed(sharded_df, "shards", "shard", num_buckets)

    def packets(self, **fields: type) -> PacketCodec:
        """Create a codec for exchanging records between shards and an equal number of buckets."""
        is_direct = self.count <= MOST_DIRECT_SHARDS
        return (
            PacketCodec(**fields)
            if is_direct
            else RelayedPacketCodec(self.count, **fields)
        )

    def stored_name(self, name: str) -> str:
        """Return the name under which an input column is stored in ``Shard.rows``."""
        return self._stored_as[name]

    def scan(
        self,
        func: Callable[[Shard], pa.Table],
        schema: str,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each shard's ids, texts and ``extra_columns`` (by stored name)."""
        shards = self._rows.select("shard", "id", "text", *extra_columns).groupBy(
            "shard"
        )
        num_shards = self.count
        return shards.applyInArrow(
            lambda rows: func(Shard.of(rows, num_shards)), schema
        )

    def receive(
        self,
        packets: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with the packets that target it and apply ``func``."""
        shards = self._rows.select("shard", "id", "text").groupBy("shard")
        num_shards = self.count
        return shards.cogroup(packets.groupBy("target")).applyInArrow(
            lambda rows, shard_packets: func(Shard.of(rows, num_shards), shard_packets),
            schema,
        )

    def finish(
        self,
        packets: DataFrame,
        func: Callable[[Shard, pa.Table], Sequence],
        added_schema: str,
    ) -> DataFrame:
        """Return the documents without their text, plus ``added_schema`` columns from ``func``."""
        added_struct = StructType.fromDDL(added_schema)
        replaced_names = {name.lower() for name in added_struct.names}
        retained_names = [
            name
            for name in self._columns
            if name.lower() not in replaced_names and self._stored_as[name] != "text"
        ]
        stored_names = [self._stored_as[name] for name in retained_names]
        output_schema = StructType(
            [*(self._rows.schema[name] for name in stored_names), *added_struct.fields]
        )
        arrow_schema = to_arrow_schema(added_struct)
        output_names = output_schema.names
        num_shards = self.count

        def process_shard(rows, shard_packets):
            shard = Shard.of(rows, num_shards)
            added_columns = to_arrow_columns(func(shard, shard_packets), arrow_schema)
            return pa.table(
                [*(shard.rows[name] for name in stored_names), *added_columns],
                names=output_names,
            )

        cogrouped = self._rows.groupBy("shard").cogroup(packets.groupBy("target"))
        return cogrouped.applyInArrow(process_shard, output_schema).toDF(
            *retained_names, *added_struct.names
        )
