"""Result type for supervised models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class EvaluationResult(NamedTuple):
    """Predictions and their metrics on held-out data. A metric is ``None`` if data is insufficient."""

    predictions: DataFrame
    quality: Mapping[str, float | None]
