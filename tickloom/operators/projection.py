"""Projections that prevent the optimiser from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def compute_once(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, without later filters re-evaluating it.

    Predicate pushdown inlines the projected expression into the filter, which would parse each
    message once per reference. The ``explode`` generator added here acts as a pushdown barrier.
    """
    return df.withColumn(column, expr).withColumn(column, explode(array(column)))
