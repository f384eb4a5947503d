"""SparkSession setup for the CLI, and the SQL config required for JSON parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with no UI. Master, resources and connectors come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return builder.config(
        map={ALLOW_DUPLICATE_KEYS_CONF: "true", **(extra_conf or {})}
    ).getOrCreate()


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the object.

    The built-in jobs, the producers and the consumer call this on startup. Call it once before
    using the parsing operators in your own session.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def require_duplicate_json_keys_allowed(spark: SparkSession) -> None:
    """Raise if duplicate JSON keys are disallowed, which would silently reject valid messages."""
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"set {ALLOW_DUPLICATE_KEYS_CONF}, or call allow_repeated_json_keys(spark)"
        )
