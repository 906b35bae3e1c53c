"""Upsert the daily feed of new observations and corrections into stored station-days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from stationcast.operators.daily_calendar import STATION_DAY
from stationcast.operators.deduplication import last_per_key
from stationcast.operators.lookup import split_by_possible_match

# Sort columns that determine the latest update for a station-day.
UPDATE_ORDER = ("issued_at", "update_id")


def layout(elements: Sequence[str]) -> str:
    """Return the DDL schema of stored station-days, including metadata on their last update."""
    element_fields = ", ".join(f"{name} double" for name in elements)
    return (
        f"station string, obs_date date, {element_fields},"
        " origin string, update_id bigint, issued_at timestamp_ntz"
    )


def to_archive_rows(days: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Convert station-days to the storage schema, as archive rows with null update metadata."""
    return days.selectExpr(
        *STATION_DAY,
        *elements,
        "'archive' AS origin",
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each station-day."""
    return last_per_key(updates, STATION_DAY, UPDATE_ORDER)


def compute_upserts(
    stored_df: DataFrame, updates: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert into the stored station-days, given parsed updates.

    An update overwrites all elements of its day, even with nulls. Updates that are no newer than
    the stored one are ignored, so merging is idempotent and feeds can arrive out of order.
    """
    keys = list(STATION_DAY)
    # Prefilter the stored rows to possible matches to avoid shuffling the whole table.
    candidates_df, _ = split_by_possible_match(stored_df, updates, keys)
    existing_df = candidates_df.select(
        *keys, struct("origin", *UPDATE_ORDER).alias("known")
    )
    is_newer = struct(*UPDATE_ORDER) > col("known").dropFields("origin")
    return (
        get_latest_updates(updates.select(*keys, *UPDATE_ORDER, *elements))
        .join(existing_df, keys, "left")
        .filter(isnull("known.update_id") | is_newer)
        .selectExpr(
            *keys,
            *elements,
            "if(known.origin IN ('archive', 'updated'), 'updated', 'inserted') AS origin",
            "update_id",
            "issued_at",
        )
    )
