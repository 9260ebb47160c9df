"""Shared test helpers for building small tables and comparing results."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide.schema import TABLE_SCHEMAS


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def month(offset: int, start: date = date(2024, 1, 1)) -> date:
    """Return the first day of the month ``offset`` months after ``start``."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def make_claim(
    claim_id="C", policy_id="P", admit_date="2025-01-15", amount=100, **overrides
) -> dict:
    """Build a raw claim row. Omitted columns without a default are written as null."""
    row = {
        "claim_id": claim_id,
        "policy_id": policy_id,
        "admit_date": None if admit_date is None else str(admit_date),
        "approved_amount": amount,
        "received_at": datetime(2025, 8, 1),
        **overrides,
    }
    for column in ("approved_amount", "hospital_cost"):
        if row.get(column) is not None:
            row[column] = Decimal(str(row[column]))
    return row


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_lines(path: Path, *lines: str) -> None:
    """Write a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def with_row_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a row is computed."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), counter


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring order; doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    column_types = {field.name: field.type for field in actual.schema}
    assert column_types == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows

    sort_columns = sorted(
        column_types, key=lambda name: column_types[name] == pa.float64()
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in column_types.items():
        if dtype == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-7, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
