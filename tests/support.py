"""Helpers for building small test inputs and comparing results against reference SQL."""

import io
import json
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.plans import plain_sql
from fleetgauge.sources.dataset import TABLE_SCHEMAS, Dataset

START = datetime(2025, 10, 24, 9, 0, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, the base time for most tests."""
    return START + timedelta(seconds=seconds)


def make_request(
    type_id, seconds, latency=100, calls=1, received=None, tokens=10, cost=5
) -> tuple:
    received = seconds if received is None else received
    return (type_id, at(seconds), latency, calls, tokens, cost, at(received))


def event_json(type_id, seconds, latency=100, calls=1) -> str:
    event_time = at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    return json.dumps(
        {
            "type_id": type_id,
            "event_time": event_time,
            "latency_ms": latency,
            "tool_calls_count": calls,
        }
    )


def metric_json(time_label, type_name, average=1.0, median=2.0) -> str:
    metrics = {"avg_latency_ms": average, "median_tool_calls_count": median}
    return json.dumps(
        {"time": time_label, "type_name": type_name, **metrics}, ensure_ascii=False
    )


def make_ordered_messages(payloads, first_offset=0) -> list[tuple]:
    """Build messages for a single partition, with broker timestamps one second apart."""
    indexed_payloads = enumerate(payloads, first_offset)
    return [
        (0, offset, at(offset), None, payload) for offset, payload in indexed_payloads
    ]


def make_arrow_table(records, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def make_df(spark: SparkSession, records, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def write_dataset(data_dir: Path, **tables) -> str:
    """Write every dataset table as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class IncrementalDataset(Dataset):
    """A dataset whose tables are directories, appended to one Parquet file at a time."""

    def add(self, table: str, records) -> None:
        table_dir = Path(self.path(table))
        filename = f"{uuid.uuid4().hex}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(records, TABLE_SCHEMAS[table]), table_dir / f"_{filename}"
        )
        (table_dir / f"_{filename}").rename(table_dir / filename)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over a dataset. It may reference the shared relations in ``plain_sql``."""
    return _run_duckdb(data_dir, plain_sql.with_shared_relations(query))


def assert_equals_plain_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(
        df.toArrow(), _run_duckdb(data_dir, plain_sql.build_statement(query_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
