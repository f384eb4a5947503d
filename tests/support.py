"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tickloom import schemas
from tickloom.operators.graphs import TASK_EDGES_SETTING
from tickloom.operators.joins import BROADCAST_BYTES_SETTING
from tickloom.operators.slicing import SLICE_ROWS_SETTING
from tickloom.plans.sql_parts import HOURLY_RETURN_CTES

EPOCH = datetime(1970, 1, 1)

# In the test session time zone, a DST transition skips 02:00-03:00 on this date.
BASE_TIME = datetime(2024, 3, 10)

# Settings that force small inputs through the code paths meant for large inputs.
LARGE_SCALE_CONF = {
    SLICE_ROWS_SETTING: 23,
    BROADCAST_BYTES_SETTING: 0,
    TASK_EDGES_SETTING: 12,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<key:string,value:binary>>": pa.list_(
        pa.struct({"key": pa.string(), "value": pa.binary()})
    ),
}


def time_at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_flat_message(ts, **prices):
    """Serialize prices and a timestamp as a flat JSON message."""
    fields = {name: str(price) for name, price in prices.items()}
    return json.dumps({**fields, "timestamp": (ts - EPOCH).total_seconds()})


def make_envelope(
    offset, value, sent_at=BASE_TIME, partition=0, topic="market_data", headers=None
):
    """Build a landed Kafka record as a tuple."""
    encoded = value.encode() if isinstance(value, str) else value
    return (offset, partition, topic, sent_at, 0, None, encoded, headers)


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples and a flat DDL schema string."""
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir, name):
    """Read a table from a data directory as a list of tuples."""
    return collect_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def write_landing_file(folder, schema, rows):
    """Add a file to a landing directory, with a later modification time than the existing files."""
    Path(folder).mkdir(exist_ok=True)
    file_index = len(os.listdir(folder))
    path = Path(folder) / f"{file_index:04d}.parquet"
    pq.write_table(create_arrow_table(schema, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(folder)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in schemas.TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = (value for value in row if isinstance(value, float))
    return (
        non_floats,
        [math.inf if math.isnan(value) else value for value in floats],
        repr(row),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def delete_last_commit(checkpoint_dir):
    """Delete a checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def wait_until(condition, timeout_seconds=60):
    """Poll until ``condition`` holds, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def get_positive_price_series(ticks):
    """Return sorted ``(ts, price)`` pairs for each name, keeping only positive, finite prices."""
    series = {}
    for name, price, ts in ticks:
        if 0 < price < math.inf:
            series.setdefault(name, []).append((ts, price))
    return {name: sorted(points) for name, points in series.items()}


def load_returns_matrix(data_dir):
    """Load hourly returns as an hour-by-name pandas DataFrame, with NaN for missing values."""
    returns = run_duckdb_query(
        data_dir, f"WITH {HOURLY_RETURN_CTES} SELECT * FROM hourly"
    ).to_pandas()
    return returns.pivot(index="hour_start", columns="name", values="log_return")


def to_hourly_matrix(values):
    """Convert an array to a pandas DataFrame with an hourly index and numbered column names."""
    hours = pd.date_range(BASE_TIME, periods=len(values), freq="h")
    return pd.DataFrame(
        values, hours, [f"n{column}" for column in range(values.shape[1])]
    )


def create_returns_df(spark, matrix):
    """Unpivot an hour-by-name matrix into the long-format DataFrame that operators expect."""
    rows = [
        (name, hour, value) for (hour, name), value in matrix.stack().dropna().items()
    ]
    return create_df(
        spark, "name string, hour_start timestamp_ntz, log_return double", rows
    )
