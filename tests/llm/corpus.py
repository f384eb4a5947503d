"""Helpers for building small synthetic corpora and processing text in pure Python."""

from __future__ import annotations

import random
import re

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally and that may also appear in a caller's table.
CONFLICTING_COLUMNS = "id row source shard size node hit words carried_0 target runs length pieces".split()


def random_text(rng: random.Random, word_count: int, vocabulary: int = 100_000) -> str:
    """Return ``word_count`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, DOCS_SCHEMA, rows)


def with_conflicting_columns(df):
    """Add columns with potentially conflicting names, each holding its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that collected rows retain the values added by :func:`with_conflicting_columns`."""
    assert rows and all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))
