"""Read station CSV files whose columns and column order vary between files.

Spark's CSV reader applies one header to all files, which would silently put one element's values
into another's column. This module parses each line against its own file's header, in a single
scan regardless of the number of distinct layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    left,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring_index,
    to_json,
    when,
)

from stationcast.functions.parsing import number
from stationcast.operators.lookup import LookupTable
from stationcast.settings import ELEMENTS, LOCATION_COLUMNS
from stationcast.sources.text_files import list_files, scan_text, summarize_files
from stationcast.storage.scratch import checkpointed

# Maps each raw table column to its CSV header name.
HEADER_NAMES = {
    "station": "STATION",
    "obs_date": "DATE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "elevation": "ELEVATION",
    "station_name": "NAME",
    "prcp": "PRCP",
    "prcp_attributes": "PRCP_ATTRIBUTES",
    "tmax": "TMAX",
    "tmax_attributes": "TMAX_ATTRIBUTES",
    "tmin": "TMIN",
    "tmin_attributes": "TMIN_ATTRIBUTES",
    "tavg": "TAVG",
    "tavg_attributes": "TAVG_ATTRIBUTES",
    "snwd": "SNWD",
    "snwd_attributes": "SNWD_ATTRIBUTES",
}

# Sort columns that define the logical read order. The header is line 0.
READING_ORDER = ("file_path", "line")

CSV_PATTERN = "*.csv"

# Files up to this size are read whole. Larger files and compressed files (whose uncompressed size
# is unknown) are read line by line, across multiple tasks if the format is splittable.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# A quoted field ends at its closing quote; an unquoted field ends at the next comma. A field with
# an unclosed quote runs to the end of the line and keeps the quote, so that a truncated number
# is not parsed as a valid value.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = rf'(?<="){_QUOTED_CONTENT_PATTERN}(?=",)'
_UNCLOSED_QUOTE_PATTERN = rf'(?<!")(?="{_QUOTED_CONTENT_PATTERN}\z)(?s:.*)'
_UNQUOTED_FIELD_PATTERN = r'(?<!")[^,]*+'
_FIELD_AND_COMMA_PATTERN = rf'\G"?({_QUOTED_FIELD_PATTERN}|{_UNCLOSED_QUOTE_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'

_IS_DATA_LINE = r"line > 0 AND text NOT IN ('', '\r')"


def read_station_csv(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_PATTERN,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read a folder's CSV files into one raw row per data line, with `file_path` and `line`.

    Missing columns and empty fields become null; unknown columns are dropped. Pass full paths in
    `only` to restrict the read to specific files in the folder, such as newly arrived ones.
    """
    return _parse_raw_rows(_read_lines(spark, folder, pattern, whole_file_bytes, only))


def build_file_inventory(
    spark: SparkSession,
    folder: str,
    pattern: str = CSV_PATTERN,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return each file's size, header, data line count and the number of files with that header.

    Also logs how many files were found and how many hidden files were skipped.
    """
    listing_df = checkpointed(list_files(spark, folder, pattern))
    summarize_files(listing_df)
    file_stats_df = (
        _read_lines(spark, folder, pattern, whole_file_bytes)
        .groupBy("file_path")
        .agg(
            collect_list(expr("CASE WHEN line = 0 THEN header END")).alias("headers"),
            count_if(expr(_IS_DATA_LINE)).alias("data_lines"),
        )
    )
    inventory_df = (
        listing_df.filter("NOT hidden")
        .join(file_stats_df, "file_path", "left")
        .selectExpr(
            "file_path",
            "size_bytes",
            "coalesce(get(headers, 0), array()) AS header",
            "coalesce(data_lines, 0) AS data_lines",
        )
        .withColumn("layout", sha2(to_json("header"), 256))
        .transform(checkpointed)
    )
    layout_counts_df = inventory_df.groupBy("layout").agg(
        count("*").alias("files_with_header")
    )
    element_headers = lit([HEADER_NAMES[element] for element in ELEMENTS])
    return (
        LookupTable(layout_counts_df, ["layout"])
        .join(inventory_df)
        .select(
            "file_path",
            "size_bytes",
            "header",
            "data_lines",
            array_except(element_headers, "header").alias("absent_elements"),
            "files_with_header",
        )
    )


def _read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str,
    whole_file_bytes: int,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read each line as `text`, along with its line number and its file's header layout.

    Name and size filters are pushed down to the file listing, so each scan opens only the files
    it needs.
    """
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & ~is_compressed
    small_files_df = scan_text(spark, folder, pattern, True, only).filter(is_small)
    large_files_df = scan_text(spark, folder, pattern, False, only).filter(~is_small)
    lines_df = _explode_whole_file_lines(small_files_df)
    return (
        lines_df
        if large_files_df.isEmpty()
        else lines_df.unionByName(_number_split_file_lines(large_files_df))
    )


def _explode_whole_file_lines(files_df: DataFrame) -> DataFrame:
    with_header_df = _with_header_positions(files_df, substring_index("value", "\n", 1))
    explode_expr = r"posexplode(split(value, '\n')) AS (line, text)"
    return with_header_df.selectExpr("file_path", "header", "places", explode_expr)


def _number_split_file_lines(text_df: DataFrame) -> DataFrame:
    """Number lines consecutively across each file's splits and attach the file's header."""
    lines_df = checkpointed(
        text_df.selectExpr(
            "file_path",
            "_metadata.file_block_start AS offset",
            "monotonically_increasing_id() AS row",
            "value AS text",
        )
    )
    splits_df = lines_df.groupBy("file_path", "offset").agg(
        count("*").alias("n_lines"),
        F.min("row").alias("first_row"),
        min_by("text", "row").alias("first_text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("offset")
    line_offset = F.sum("n_lines").over(file_window) - col("n_lines") - col("first_row")
    splits_df = _with_header_positions(
        splits_df.withColumn("shift", line_offset),
        first("first_text").over(file_window),
    )
    join_keys = ["file_path", "offset"]
    joined_df = LookupTable(
        splits_df.select(*join_keys, "header", "places", "shift"), join_keys
    ).join(lines_df, "inner")
    return joined_df.selectExpr(
        "file_path", "header", "places", "row + nvl(shift, 0) AS line", "text"
    )


def _with_header_positions(df: DataFrame, header_line: Column) -> DataFrame:
    """Add `header` (the parsed column names) and `places` (each known column's index in it)."""
    header_fields = _split_fields(regexp_replace(header_line, "\\A\ufeff", ""))
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in HEADER_NAMES.values()
    )
    return (
        df.withColumn("header", header_fields)
        .withColumn(
            "header", expr(f"transform(header, name -> {_unescape_quotes('name')})")
        )
        .withColumn("places", expr(f"array({positions_sql})"))
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes but leaving inner quotes escaped."""
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return regexp_extract_all(concat(text, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))


def _unescape_quotes(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def _parse_raw_rows(lines_df: DataFrame) -> DataFrame:
    column_exprs = [
        f"nullif({_unescape_quotes(f'get(fields, places[{index}])')}, '') AS {name}"
        for index, name in enumerate(HEADER_NAMES)
    ]
    return (
        lines_df.filter(_IS_DATA_LINE)
        .withColumn("fields", _split_fields(col("text")))
        .selectExpr("file_path", "bigint(line) AS line", *column_exprs)
        .withColumns({name: number(name) for name in LOCATION_COLUMNS})
    )
