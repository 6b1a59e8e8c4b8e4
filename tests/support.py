"""Helpers for building small test inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorelake.cli import get_batch_commands
from scorelake.runtime import create_small_df
from scorelake.schema import INPUT_SCHEMAS

START_TIME = datetime(2025, 1, 1)


def create_input_df(spark, name, records):
    """Create a DataFrame with the schema of input table ``name``; missing fields are null."""
    return create_small_df(spark, records, INPUT_SCHEMAS[name])


def write_parquet(path, name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        ),
        path,
    )


def write_inputs(folder, **tables):
    for name, records in tables.items():
        write_parquet(Path(folder, f"{name}.parquet"), name, records)
    return str(folder)


@cache
def read_table(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def make_fetch(fetch_id, url, html="", status=200, attempt=1, minute=None):
    fetched_at = START_TIME + timedelta(minutes=fetch_id if minute is None else minute)
    return dict(
        fetch_id=fetch_id,
        url=url,
        attempt=attempt,
        status=status,
        html=html,
        fetched_at=fetched_at,
    )


def make_fact(game_url, team, day=1, loaded=0, **overrides):
    base_row = dict(
        game_url=game_url,
        team=team,
        game_date=date(2025, 1, day),
        season="2024-2025",
        team_name=team,
    )
    return base_row | {"loaded_at": START_TIME + timedelta(days=loaded)} | overrides


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in INPUT_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in records(rows)),
        key=_null_safe_sort_key,
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and column order match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert list(left) == list(right)
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {left}"


def _values_equal(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _null_safe_sort_key(row):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _row_sort_key(row):
    """Sort by non-float values first, since doubles may differ by rounding error."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, _null_safe_sort_key(
        value for value in row.values() if isinstance(value, float)
    )


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def without_broadcasts(spark):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def submit_selected_queries(request, spark, folder):
    """Run the query ``name`` of each selected test that uses the calling fixture; return futures of rows by name.

    Queries run concurrently because planning dominates the runtime of small queries.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    commands = get_batch_commands()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: records(query(spark, folder)), commands[name]
            )
            for name in names
        }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, total = [execution.executedPlan()], 0
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif (
            node_type == "ShuffleExchangeExec" and f'"{column}"' in node.schema().json()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total
