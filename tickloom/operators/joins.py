"""Skew-resistant joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickloom.operators.series import RunningAggregate, PartitionedSeries, last_known
from tickloom.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row overhead of a broadcast hash table.
HASH_ENTRY_BYTES = 64

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the sampled rows, which caps the hot key count.
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Map and variant columns are not supported."""
    size = df.agg(
        F.sum(_estimate_bytes(struct("*"), df.schema) + HASH_ENTRY_BYTES)
    ).first()[0]
    return (size or 0) <= get_broadcast_limit(df.sparkSession)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in Spark's internal row format."""
    slot_bytes = lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        size = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
        return coalesce(size, slot_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    is_written: bool = False,
) -> DataFrame:
    """Inner, left or semi join a large ``df`` to a ``lookup`` table with one row per key.

    The lookup is materialized, unless ``is_written`` says it already is, and its size is estimated.
    A small lookup is broadcast in full. For a large one, only the hot keys' entries are broadcast,
    so their rows avoid the shuffle, and the remaining rows use a sort-merge join.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    keys = list(keys)
    if not is_written:
        lookup = materialize(lookup, "lookup")
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), keys, how)

    sample_counts = (
        df.select(keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    )
    is_hot = col("count") * MAX_HOT_KEYS >= sample_counts.agg(F.sum("count")).scalar()
    hot_keys = broadcast(
        materialize(sample_counts.filter(is_hot).select(keys), "hot-keys")
    )
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    broadcast_joined = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
    merge_joined = df.join(hot_keys, keys, "left_anti").join(
        lookup.hint("merge"), keys, how
    )
    return broadcast_joined.unionByName(merge_joined)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_on: str,
    fact_on: str,
    *,
    pick: Callable[[Column], RunningAggregate] = last_known,
    inclusive: bool = True,
) -> DataFrame:
    """Left join each probe row to the nearest fact with the same keys, with nulls if none matches.

    Both sides are unioned into one sorted, sliced series, so a probe never matches multiple facts.
    ``pick`` selects the match: ``last_known`` takes the latest preceding fact, ``next_known`` the
    earliest following fact, and ``running_max`` the greatest preceding fact. Facts are compared by
    their columns from left to right, which also breaks ties on ``fact_on``. If ``inclusive`` is set,
    exact matches are allowed. The two sides must not share column names other than the join keys.
    """
    fact_columns = [name for name in facts.columns if name not in keys]
    if shared_columns := set(fact_columns).intersection(probes.columns):
        raise ValueError(
            f"probes and facts both have the columns {sorted(shared_columns)}"
        )
    fact_value_columns = [name for name in fact_columns if name != fact_on]
    probe_value_columns = [
        name for name in probes.columns if name not in (*keys, probe_on)
    ]

    fact_fields = (
        col("_at" if name == fact_on else name).alias(name) for name in fact_columns
    )
    fact_struct = struct(*fact_fields)
    fact_side = 0 if inclusive != pick(fact_struct).reverse else 1
    is_fact = col("_side") == fact_side

    def tag_side(df: DataFrame, order_column: str, side: int) -> DataFrame:
        return df.withColumnRenamed(order_column, "_at").withColumn("_side", lit(side))

    combined = tag_side(facts, fact_on, fact_side).unionByName(
        tag_side(probes, probe_on, 1 - fact_side), allowMissingColumns=True
    )
    return (
        PartitionedSeries(
            combined, keys, ["_at", "_side", *fact_value_columns, *probe_value_columns]
        )
        .running(_fact=pick(when(is_fact, fact_struct)))
        .filter(~is_fact)
        .withColumnRenamed("_at", probe_on)
        .select(*probes.columns, "_fact.*")
    )
