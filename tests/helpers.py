"""Test helpers for reading tables without Spark and comparing results."""

import datetime as dt

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationcast import schemas
from stationcast.sources.tables import create_local_dataframe

NAN = float("nan")


def day(offset: int, start: str = "2020-01-01") -> dt.date:
    return dt.date.fromisoformat(start) + dt.timedelta(offset)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_series(data_dir: str, split: str) -> dict[str, tuple[dt.date, np.ndarray]]:
    """Return the start date and values of each series in a split, with NaN for missing values."""
    return {
        row["item_id"]: (row["start_ts"].date(), np.array(row["target"], dtype=float))
        for row in read_rows(data_dir, "prepared_series")
        if row["split"] == split
    }


def make_series_df(
    spark: SparkSession, targets: dict[str, list], split: str = "test"
) -> DataFrame:
    """Create a DataFrame of series starting on 2020-01-01, with valid static features."""
    rows = [
        (
            item_id,
            split,
            dt.datetime(2020, 1, 1),
            list(target),
            [index],
            [50.0, 30.0, 100.0],
        )
        for index, (item_id, target) in enumerate(targets.items())
    ]
    return create_local_dataframe(spark, rows, schemas.SERIES)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    projected = df.select(*(columns or df.columns))
    return [tuple(row) for row in projected.orderBy(*projected.columns).collect()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    sort_keys += [(f.name, "ascending") for f in _stringify_list_keys(expected).schema]
    actual, expected = (_sort_table(table, sort_keys) for table in (actual, expected))
    for name in expected.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _stringify_list_keys(table: pa.Table) -> pa.Table:
    """Convert int32 list columns to strings so that Arrow can sort by them."""
    list_columns = [
        f.name
        for f in table.schema
        if f.type.num_fields and f.type.value_type == pa.int32()
    ]
    string_list_type = pa.list_(pa.string())
    return pa.table(
        {
            f"{n} text": pc.binary_join(table[n].cast(string_list_type), ",")
            for n in list_columns
        }
    )


def _sort_table(table: pa.Table, sort_keys: list[tuple[str, str]]) -> pa.Table:
    list_keys = _stringify_list_keys(table)
    sortable = pa.table(
        [*table.columns, *list_keys.columns],
        [*table.column_names, *list_keys.column_names],
    )
    return table.take(pc.sort_indices(sortable, sort_keys))


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, f"types differ in {name}"
    if pa.types.is_floating(expected.type):
        rtol = 2e-7 if pa.types.is_float32(expected.type) else 1e-9
        values = [array.to_numpy(zero_copy_only=False) for array in (actual, expected)]
        np.testing.assert_allclose(*values, rtol=rtol, atol=1e-9, err_msg=name)
    else:
        mismatch_mask = pc.not_equal(actual, expected)
        actual_sample, expected_sample = (
            array.filter(mismatch_mask)[:5].to_pylist() for array in (actual, expected)
        )
        assert actual_sample == expected_sample, f"values differ in {name}"
