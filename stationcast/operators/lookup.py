"""Skew-aware lookup joins that avoid sending all rows of a hot key to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stationcast.functions.draws import uniform
from stationcast.storage.scratch import checkpointed

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 24
_CELLS_PER_PARTITION = 16
_LEAST_ROWS_PER_SALT = 16
_SIEVE_WORDS = 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_columns: Sequence[str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join with salting, so no key of `rows` fills more than about half a partition.

    Skew is detected by counting `rows` per hash bucket of the join keys. Pass `counted` to count a
    cheaper DataFrame with the same keys instead. Rows in hot buckets are salted by the hash of
    `salt_columns` (all columns by default), and only those buckets of `lookup_df` are replicated.
    The driver collects one count per bucket, with a fixed number of buckets per shuffle partition.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(_CELLS_PER_PARTITION * num_partitions))
    counts = dict(
        (rows if counted is None else counted).groupBy(bucket).count().collect()
    )
    rows_per_salt = max(
        sum(counts.values()) / (2 * num_partitions), _LEAST_ROWS_PER_SALT
    )
    salt_counts = [
        (key, math.ceil(n / rows_per_salt))
        for key, n in counts.items()
        if n > rows_per_salt
    ]
    if not salt_counts:
        return rows.join(lookup_df, list(keys), how)
    bucket_col, num_salts_col, salt_col = (
        unique_column_name(n, rows, lookup_df) for n in ("key", "of", "salt")
    )
    hot_buckets = rows.sparkSession.sql(f"VALUES {', '.join(map(str, salt_counts))}")
    hot_buckets = hot_buckets.toDF(bucket_col, num_salts_col)
    num_salts = coalesce(num_salts_col, lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_buckets), bucket == col(bucket_col), "left")
        return joined_df.withColumn(salt_col, salt).drop(bucket_col, num_salts_col)

    salted_df = with_salt(
        rows, floor(uniform(*(salt_columns or rows.columns)) * num_salts)
    )
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def split_by_possible_match(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches, without shuffling them.

    The keys of `lookup_df` are broadcast as a Bloom filter of bounded size, and key types must be
    the same on both sides. Follow this with an inner or outer join: Spark would push a semi or anti
    join below the filter.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 48)
    )
    first_bit, second_bit = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    word_col, bits_col = (unique_column_name(name, rows) for name in ("word", "bits"))
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = rows.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    may_match = coalesce(bits_col, lit(0)).bitwiseAND(mask) == mask
    candidates_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates_df.drop(word_col, bits_col), unmatched_df.drop(word_col, bits_col)


def prefiltered_anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `rows` to `lookup_df`, shuffling only the rows that pass the Bloom filter."""
    candidates_df, unmatched_df = split_by_possible_match(rows, lookup_df, keys)
    found_col = unique_column_name("found", rows)
    joined_df = candidates_df.join(
        lookup_df.select(*keys, lit(True).alias(found_col)), list(keys), "left"
    )
    return unmatched_df.unionByName(joined_df.filter(isnull(found_col)).drop(found_col))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind), lit(0)
        )
    else:
        return lit(8)
    return 8 + coalesce(payload_bytes, lit(0))


class LookupTable:
    """A checkpointed lookup table whose estimated size in bytes determines the join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = checkpointed(table)
        self.keys = list(keys)
        field_bytes = (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        row_bytes = sum(field_bytes, lit(_ROW_OVERHEAD_BYTES))
        self.size, total_bytes = self.table.agg(count("*"), F.sum(row_bytes)).first()
        self.bytes = total_bytes or 0

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        salt_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join `rows` to the table, with a broadcast join if it is small or else a salted join.

        A table without join keys must have a single row, whose values are added to every row.
        """
        if not self.keys:
            return rows.withColumns(
                {n: self.table.select(n).scalar() for n in self.table.columns}
            )
        if self.bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how, salt_columns)

    def join_series(self, series: DataFrame) -> DataFrame:
        """Inner join large series rows, one per key, without broadcasting or sorting them.

        Spark's size estimate assumes one element per array, so without a hint it would treat the
        series as the smaller side.
        """
        strategy = "broadcast" if self.bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
        return series.join(self.table.hint(strategy), self.keys)
