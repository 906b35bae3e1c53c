"""List and read text files, and extract them from archives of `(file_path, body)` rows.

Files are identified by their path relative to the folder. File names are escaped only in folders
written by `extract_files`, and are decoded back to the original archive paths on read.
"""

import logging
import posixpath
import re
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    unix_millis,
)

from stationcast.session import session_for_file_listing
from stationcast.sources.tables import create_local_dataframe
from stationcast.storage import files

log = logging.getLogger(__name__)

ALL_FILES = "*"

# Characters that would make Spark treat a file as hidden or compressed, or allow path traversal.
_MISLEADING = re.compile(r"(?:^|(?<=/))[_./]|/$|\.(?!(?:csv|txt)$)")
# Marker file indicating that a folder's file names are escaped.
_ESCAPED = "_ESCAPED_NAMES"
# Matches the hidden paths that Spark's readers skip.
_HIDDEN = r"(\A|/)(\.|_[^=/]*/|_[^/]*\z)|\._COPYING_\z"
_LISTING = "path string, is_folder boolean, size_bytes bigint, modified_ms bigint"
_ENTRIES_PER_BATCH = 10_000


def escape_file_path(file_path: str) -> str:
    """Escape a relative path so that Spark discovers the file and reads it as plain text."""
    return _MISLEADING.sub(lambda match: f"%{ord(match[0]):02X}", quote(file_path))


def extract_files(archive_df: DataFrame, folder: str) -> None:
    """Write each `body` to its `file_path` under the folder, from the executors.

    Each file is written under a temporary name and renamed once complete, so the folder can be
    watched safely during extraction. Task retries are idempotent.
    """
    spark = archive_df.sparkSession
    if not files.exists(spark, f"{folder}/{_ESCAPED}"):
        files.write_bytes(spark, f"{folder}/{_ESCAPED}", b"")
    uri = _arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_name = f".draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
                path = f"{root}/{escape_file_path(file_path)}"
                parent = posixpath.dirname(path)
                fs.create_dir(parent)
                with fs.open_output_stream(f"{parent}/{temp_name}") as stream:
                    stream.write(body.as_buffer())
                fs.move(f"{parent}/{temp_name}", path)
            yield batch.select(["file_path"])

    written_df = archive_df.select("file_path", "body").mapInArrow(
        write_files, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def scan_text(
    spark: SparkSession,
    folder: str,
    pattern: str,
    whole: bool,
    only: Sequence[str] = (),
) -> DataFrame:
    """Recursively read matching files into `file_path` and `value` columns.

    Returns one row per file if `whole` is set, otherwise one per line. Pass full paths in `only`
    to read specific files without listing the rest of the folder. The `_metadata` column is
    preserved.
    """
    session = session_for_file_listing(spark) if only else spark
    reader = session.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    # Treat paths literally, even if they contain glob characters.
    reader = reader.option("__globPaths__", False)
    text_df = reader.text(list(only) or folder, wholetext=whole, lineSep="\n")
    path = _percent_decode(_strip_scheme(col("_metadata.file_path")))
    return text_df.select(_file_path(spark, folder, path), "value", "_metadata")


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching files with their `file_path`, `size_bytes`, `modified_ms` and `hidden` flag.

    Spark's readers skip empty files and hidden files (whose name or folder name starts with `_`
    or `.`), so the executors list folders with PyArrow instead. If PyArrow cannot open the file
    system, this falls back to Spark's listing, which omits empty and hidden files.
    """
    uri = _arrow_uri(spark, folder)
    try:
        _, root = FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        log.warning("empty and hidden files in %s cannot be listed: %s", folder, error)
        root, entries_df = None, _list_files_with_spark(spark, folder)
    else:
        top_level_df = _expand_folders(
            create_local_dataframe(spark, [(root, True)], _LISTING),
            uri,
            recursive=False,
        )
        entries_df = _expand_folders(
            top_level_df.repartition(spark.sparkContext.defaultParallelism, "path"),
            uri,
            True,
        )
    name = substring_index("path", "/", -1)
    is_match = name.rlike(rf"(?s)\A(?:{files.glob_to_regex(spark, pattern)})\z") & (
        name != _ESCAPED
    )
    return entries_df.filter(
        is_match & ~name.like(".%.crc") & ~col("is_folder")
    ).select(
        _file_path(spark, folder, col("path"), root),
        "size_bytes",
        "modified_ms",
        _relative_path(spark, folder, col("path"), root).rlike(_HIDDEN).alias("hidden"),
    )


def summarize_files(listing_df: DataFrame) -> dict:
    """Log file counts and return a fingerprint of the readable files plus a hidden file count."""
    readable_filter = "FILTER (WHERE NOT hidden)"
    summary = listing_df.selectExpr(
        f"count(*) {readable_filter} AS found",
        f"sum(size_bytes) {readable_filter} AS total_bytes",
        f"max(modified_ms) {readable_filter} AS newest_ms",
        f"bit_xor(xxhash64(file_path, size_bytes, modified_ms)) {readable_filter} AS digest",
        "count_if(hidden) AS skipped",
        "min(file_path) FILTER (WHERE hidden) AS first_skipped",
    ).first()
    log.info("found %d files", summary.found)
    if summary.skipped:
        log.warning(
            "skipping %d hidden files, such as %s",
            summary.skipped,
            summary.first_skipped,
        )
    return summary.asDict()


def read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read matching non-hidden files as `(file_path, body)` rows. Intended for small files."""
    contents_df = scan_text(spark, folder, pattern, whole=True)
    return (
        list_files(spark, folder, pattern)
        .filter("NOT hidden")
        .join(contents_df, "file_path", "left")
        .select("file_path", coalesce("value", lit("")).alias("body"))
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, folder))


def _expand_folders(entries_df: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder in a listing with the entries it contains."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
            for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                selector = FileSelector(path, allow_not_found=True, recursive=recursive)
                child_entries = (
                    (
                        info.path,
                        not info.is_file,
                        info.size,
                        (info.mtime_ns or 0) // 10**6,
                    )
                    for info in fs.get_file_info(selector)
                )
                for rows in batched(child_entries, _ENTRIES_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=batch.schema)

    return entries_df.mapInArrow(expand_batches, _LISTING)


def _list_files_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        _strip_scheme(col("path")).alias("path"),
        lit(False).alias("is_folder"),
        col("length").alias("size_bytes"),
        unix_millis("modificationTime").alias("modified_ms"),
    )


def _strip_scheme(uri: Column) -> Column:
    return regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")


def _relative_path(
    spark: SparkSession, folder: str, path: Column, root: str | None
) -> Column:
    """Return `path` relative to `root`, which defaults to the folder's absolute path."""
    root = root or unquote(urlsplit(files.qualify_path(spark, folder)).path)
    return substr(path, lit(len(root) + 2))


def _file_path(
    spark: SparkSession, folder: str, path: Column, root: str | None = None
) -> Column:
    relative_path = _relative_path(spark, folder, path, root)
    is_escaped = files.exists(spark, f"{folder}/{_ESCAPED}")
    return (_percent_decode(relative_path) if is_escaped else relative_path).alias(
        "file_path"
    )


def _percent_decode(text: Column) -> Column:
    plus_escaped = replace(text, lit("+"), lit("%2B"))
    return coalesce(try_url_decode(plus_escaped), text)
