"""The tick table: unique ``(name, price, ts)`` rows with idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom import files
from tickloom.functions.clock import from_instant, to_instant
from tickloom.operators.extent import BatchExtent
from tickloom.operators.sizing import repartition_by_keys
from tickloom.operators.ticks import dedup_ticks, find_new_ticks
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_KEY
from tickloom.sources.daily import DAY_COLUMN, DayPartitionedTable
from tickloom.workspace import cached


class TickStore(Protocol):
    """The interface of the sink that the consumer writes ticks to."""

    def create_if_absent(self) -> None:
        """Create the namespace and table if they do not exist, preserving existing data."""

    def merge(self, ticks: DataFrame) -> None:
        """Insert the normalized ``ticks`` that are not already in the table."""

    def read(self) -> DataFrame:
        """Read all ticks."""


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TickTable:
    """A Parquet tick table partitioned by UTC day, with each file sorted by key.

    Given a ``name`` such as ``market.ticks``, the table is also registered in the session catalog.
    The files are the source of truth, so a partially failed write is completed by retrying it.
    Supports only one writer at a time.
    """

    spark: SparkSession
    location: str
    name: str | None = None

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> TickTable:
        """The table ``namespace.table`` in the folder ``warehouse``, by default the session's."""
        namespace, _, table = name.partition(".")
        if not namespace or not table or "." in table:
            raise ValueError(
                f"expected a name of the form namespace.table, not {name!r}"
            )
        root = warehouse or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{root.rstrip('/')}/{namespace}.db/{table}", name)

    @property
    def storage(self) -> DayPartitionedTable:
        """The underlying day-partitioned Parquet storage."""
        return DayPartitionedTable(
            self.spark, self.location, STORED_TICKS_SCHEMA, "ts", TICK_KEY
        )

    @property
    def retracted(self) -> TickTable:
        """Tombstones for deleted ticks, which prevent later loads from reinserting them."""
        return TickTable(self.spark, f"{self.location}/_retracted")

    def create_if_absent(self) -> None:
        """Create the directory and, for a named table, the namespace and catalog entry."""
        location = files.make_folder(self.spark, self.location)
        if self.name is None:
            return
        namespace = _quote_identifier(self.name.partition(".")[0])
        parent_dir = _quote_literal(location.rpartition("/")[0])
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {parent_dir}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} ({self.storage.file_schema}) "
            f"USING parquet PARTITIONED BY ({DAY_COLUMN}) LOCATION {_quote_literal(location)}"
        )
        self._register(self.storage.days())

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all ticks, or only the partitions for ``days`` without listing any others."""
        return self.storage.read(days)

    def missing(self, ticks: DataFrame, extent: BatchExtent | None = None) -> DataFrame:
        """Return the distinct normalized ``ticks`` that are neither stored nor retracted."""
        incoming = ticks.select(TICK_KEY)
        extent = extent or BatchExtent.of(incoming)
        if self._is_blank():
            return dedup_ticks(repartition_by_keys(incoming, extent.rows, *TICK_KEY))
        existing = self.storage.read_within(extent)
        if self.retracted.storage.days():
            existing = existing.union(self.retracted.storage.read_within(extent))
        return find_new_ticks(incoming, existing, extent)

    def append(
        self,
        ticks: DataFrame,
        distinct: bool = False,
        extent: BatchExtent | None = None,
    ) -> None:
        """Append normalized ticks known to be new. Set ``distinct`` if a few may be duplicates.

        The batch extent is computed first, unless an ``extent`` covering ``ticks`` is provided.
        """
        if self.name is not None and not self.spark.catalog.tableExists(
            self._identifier
        ):
            self.create_if_absent()
        existing_days = self.storage.days()
        self.storage.append(ticks.select(TICK_KEY), distinct, extent)
        if self.name is not None:
            self._register(self.storage.days() - existing_days)

    def merge(self, ticks: DataFrame) -> BatchExtent:
        """Insert the normalized ``ticks`` that are not already in the table, regardless of age.

        Returns the extent of ``ticks``, so that callers do not need to recompute it.
        """
        with cached(ticks.select(TICK_KEY)) as incoming:
            extent = BatchExtent.of(incoming)
            self.append(self.missing(incoming, extent), extent=extent)
        return extent

    def retract(self, ticks: DataFrame) -> None:
        """Permanently delete ``ticks``, tombstoning even those not stored. Retry on failure."""
        with cached(ticks.select(TICK_KEY)) as keys:
            self.retracted.merge(keys)
            self.storage.delete(keys)
        self._refresh()

    def compact(self, days: Iterable[date] | None = None) -> None:
        """Compact small files in place where needed, in all partitions or only in ``days``."""
        self.storage.compact(days)
        self._refresh()

    def _is_blank(self) -> bool:
        return not (self.storage.days() or self.retracted.storage.days())

    def _refresh(self) -> None:
        if self.name is not None and self.spark.catalog.tableExists(self._identifier):
            self.spark.catalog.refreshTable(self._identifier)

    @property
    def _identifier(self) -> str:
        return _quote_identifier(*self.name.split("."))

    def _register(self, days: Iterable[date]) -> None:
        partition_specs = " ".join(
            f"PARTITION ({DAY_COLUMN} = '{day}')" for day in days
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self._identifier)


@dataclass(frozen=True)
class AutoCompactingTickTable:
    """A tick table that compacts affected partitions after each write, so it can run unattended."""

    table: TickTable

    def create_if_absent(self) -> None:
        """Create the table if it does not exist, and run any pending compaction."""
        self.table.create_if_absent()
        self.table.compact()

    def merge(self, ticks: DataFrame) -> None:
        """Insert the normalized ``ticks`` that are new, then compact the affected partitions."""
        extent = self.table.merge(ticks)
        self.table.compact(filter(extent.reaches, self.table.storage.days()))

    def read(self) -> DataFrame:
        """Read all ticks."""
        return self.table.read()


@dataclass(frozen=True)
class CassandraTickTable:
    """A tick table in Apache Cassandra, where the primary key makes writes idempotent.

    Requires the Spark Cassandra connector on the classpath; ``options`` are passed to it.
    """

    spark: SparkSession
    host: str
    keyspace: str
    table: str
    replication_factor: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    catalog: str = "tick_store"

    def catalog_settings(self) -> dict[str, str]:
        """Return the session configuration that registers the cluster as a Spark catalog."""
        prefix = f"spark.sql.catalog.{self.catalog}"
        options = {"spark.cassandra.connection.host": self.host, **self.options}
        return {
            prefix: "com.datastax.spark.connector.datasource.CassandraCatalog",
            **{f"{prefix}.{key}": value for key, value in options.items()},
        }

    def definitions(self) -> list[str]:
        """Return the DDL statements that create the keyspace and the table."""
        return [
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.catalog, self.keyspace)} "
            "WITH DBPROPERTIES (class = 'SimpleStrategy', "
            f"replication_factor = '{self.replication_factor}')",
            f"CREATE TABLE IF NOT EXISTS {self._identifier} "
            "(name string, price double, `timestamp` timestamp) USING cassandra "
            "PARTITIONED BY (name) TBLPROPERTIES (clustering_key = 'price.asc, timestamp.asc')",
        ]

    def create_if_absent(self) -> None:
        """Register the catalog, and create the keyspace and table if they do not exist."""
        self._attach()
        for statement in self.definitions():
            self.spark.sql(statement)

    def merge(self, ticks: DataFrame) -> None:
        """Upsert normalized ticks; existing rows are unchanged."""
        instant = to_instant(col("ts")).alias("timestamp")
        ticks.select("name", "price", instant).writeTo(self._identifier).append()

    def read(self) -> DataFrame:
        """Read all ticks."""
        self._attach()
        ts = from_instant(col("timestamp")).alias("ts")
        return self.spark.table(self._identifier).select("name", "price", ts)

    @property
    def _identifier(self) -> str:
        return _quote_identifier(self.catalog, self.keyspace, self.table)

    def _attach(self) -> None:
        for key, value in self.catalog_settings().items():
            self.spark.conf.set(key, value)
