"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    translate,
    xxhash64,
)

NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key from the ID and text hash, as IDs may be duplicated or null."""
    return concat_ws(":", quoted_col(id_column), xxhash64(quoted_col(text_column)))


def lowercase_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing A-Z."""
    separators = NON_ALPHANUMERIC_BYTES.decode()
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalized, " "), "")


def aggregate_for_join(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, in a form that can be joined back to skewed input.

    With a plain aggregate, Spark reuses its partitioning for the join and cannot split a skewed
    key, so the whole group goes to one task. Computing the key as an aggregate prevents that reuse.
    """
    grouped = rows.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group")


class PassthroughColumns:
    """Temporarily aliases passthrough columns to avoid name collisions inside an operator."""

    def __init__(self, rows: DataFrame, replaced: Iterable[str] = ()):
        excluded = {name.lower() for name in replaced}
        self.names = [name for name in rows.columns if name.lower() not in excluded]
        self.aliases = [f"carried_{i}" for i in range(len(self.names))]

    def alias(self, name: str) -> str:
        """Return the temporary alias for a column."""
        return self.aliases[self.names.index(name)]

    def hidden(self) -> list[Column]:
        """Return the columns renamed to their temporary aliases."""
        return [
            quoted_col(name).alias(alias)
            for name, alias in zip(self.names, self.aliases)
        ]

    def restored(self) -> list[Column]:
        """Return the columns with their original names restored."""
        return [col(alias).alias(name) for name, alias in zip(self.names, self.aliases)]
