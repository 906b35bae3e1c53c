"""Parity tests for every query that has a reference SQL implementation."""

import importlib
import pkgutil
from collections.abc import Iterator

import pytest

from stationcast import queries
from tests.helpers import assert_same_table, run_sql

# These preparation queries raise an error instead of publishing an empty result.
QUERIES_REQUIRING_STATION = {"prepare_dataset", "prepare_legacy_dataset"}


def discover_queries_with_sql() -> Iterator:
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and hasattr(query_module, name.lower()):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_handles_empty_tables(spark, empty_dir, query, sql):
    if query.__name__ in QUERIES_REQUIRING_STATION:
        with pytest.raises(ValueError, match="no station qualifies"):
            query(spark, empty_dir)
    else:
        assert_same_table(query(spark, empty_dir).toArrow(), run_sql(sql, empty_dir))
