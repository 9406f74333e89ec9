"""Helpers for building test tables, comparing results and injecting write failures."""

import math
import uuid
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lendspark.definitions import build_definition_sql
from lendspark.sources.schemas import SCHEMAS
from lendspark.sources.tables import Table
from lendspark.sources.versions import Versions


def _resolve_schema(table_or_ddl):
    return SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)


def _to_arrow_table(schema, rows):
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def to_record(row):
        row_dict = (
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        )
        assert row_dict.keys() <= set(schema.names)
        return {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row_dict.items()
        }

    return pa.Table.from_pylist(
        [to_record(row) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, table_or_ddl, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = _resolve_schema(table_or_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_landing_files(folder, **tables):
    """Add one file to each of these tables of a landing folder, and return the folder."""
    for name, rows in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write then rename, so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path / "_landing")
        (path / "_landing").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def collect_records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def column(df, name):
    """Collect the values of one column in row order."""
    return [row[name] for row in collect_records(df)]


def collect_by_key(df, key):
    """Collect a DataFrame as a dict of rows keyed by a unique column."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(query, folder):
    """The rows that DuckDB gives for a statement over a landing folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        cursor = connection.execute(query)
        column_names = [description[0] for description in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_report_sql(name, folder):
    """Run a report's SQL definition in DuckDB and return the rows."""
    return run_sql(build_definition_sql(name), folder)


def assert_same_rows(result, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""

    def sort_key(row):
        return [
            f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in row.values()
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right and type(left) is type(right)

    actual = result if isinstance(result, list) else collect_records(result)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stored_rows_read():
    """Yield a list that records the total row count of the files each key lookup opens."""
    counts, original_rows_for = [], Table.rows_for

    def rows_for_spy(table, *args):
        df = original_rows_for(table, *args)
        paths = (unquote(urlparse(file).path) for file in df.inputFiles())
        counts.append(
            sum(pq.read_metadata(p).num_rows for p in paths if p.startswith(table.path))
        )
        return df

    with mock.patch.object(Table, "rows_for", rows_for_spy):
        yield counts


class Stopped(Exception):
    """Raised to simulate an application crash."""


def stop_before_publishing(table):
    """Return a context in which table writes crash after writing files but before committing."""
    return _patch_publish_failure(table, is_published=False)


def stop_after_publishing(table):
    """Return a context in which table writes commit but crash before returning to the caller."""
    return _patch_publish_failure(table, is_published=True)


def _patch_publish_failure(table, is_published):
    original_publish = Versions.publish

    def publish_with_failure(versions, *args):
        is_target_table = versions.path.endswith(f"/{table}")
        if is_published or not is_target_table:
            original_publish(versions, *args)
        if is_target_table:
            raise Stopped(table)

    return mock.patch.object(Versions, "publish", publish_with_failure)
