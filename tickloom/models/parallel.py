"""Fit independent Spark ML models concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_FITS = 8

Setting = TypeVar("Setting")
Model = TypeVar("Model")


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Setting], Model], settings: Iterable[Setting]
) -> list[Model]:
    """Fit one model per setting in a thread pool.

    Each fit runs many short Spark jobs, so concurrent fits improve cluster utilisation.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), settings))
