import random
from collections import Counter

from pyspark.sql.functions import expr

from stationcast.llm import queries
from stationcast.llm.sharding import assign_shards, read_shards, write_shards
from stationcast.operators import lookup
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    without_python_workers,
)

MAX_SHARD_BYTES = 2000


def make_variable_size_rows(count: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [(doc_id, "é" * rng.choice([5, 40, 200, 900])) for doc_id in range(count)]


def compute_expected_shards(rows: list[tuple], prefix: str = "") -> list[tuple]:
    """Map (doc_id, hash bits, size) rows to (doc_id, shard, shard_bytes, oversized) by hash prefix."""
    total_bytes = sum(size for *_, size in rows)
    if total_bytes <= MAX_SHARD_BYTES or len({bits for _, bits, _ in rows}) == 1:
        return [
            (doc_id, f"b{prefix}", total_bytes, total_bytes > MAX_SHARD_BYTES)
            for doc_id, *_ in rows
        ]
    buckets = {
        prefix + bit: [row for row in rows if row[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in compute_expected_shards(bucket, child_prefix)
    ]


def test_shards_match_reference_without_python_workers(spark):
    docs = make_documents_df(
        spark, [*make_variable_size_rows(300), *make_edge_case_rows(1000)]
    )
    hash_bits = expr(
        "lpad(bin(if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))), 64, '0')"
    )
    hashed_rows = docs.select(
        "doc_id", hash_bits, expr("coalesce(octet_length(text), 0)")
    ).collect()
    with without_python_workers(spark):
        actual = assign_shards(docs, MAX_SHARD_BYTES).select(
            "doc_id", "shard", "shard_bytes", "oversized"
        )
        assert Counter(map(tuple, actual.collect())) == Counter(
            compute_expected_shards(hashed_rows)
        )


def test_bucket_at_size_limit_is_not_split(spark):
    docs = make_documents_df(spark, [(1, "aaaaa"), (2, "bbbbb")])
    assert {row.shard for row in assign_shards(docs, 10).collect()} == {"b"}
    assert {row.shard_bytes for row in assign_shards(docs, 9).collect()} == {5}


def test_adding_documents_preserves_shard_prefixes(spark):
    before, after = (
        collect_by_id(
            assign_shards(make_documents_df(spark, make_variable_size_rows(n)), 20_000)
        )
        for n in (300, 400)
    )
    assert all(
        after[doc_id].shard.startswith(row.shard) for doc_id, row in before.items()
    )


def test_shards_round_trip_with_one_file_per_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    docs = make_documents_df(
        spark, [*make_variable_size_rows(200), *make_edge_case_rows(1000)]
    )
    write_shards(docs, str(tmp_path), 50_000)
    stored_df, directory = read_shards(spark, str(tmp_path))
    assert Counter(stored_df.collect()) == Counter(docs.collect())
    partition_values = [
        file.parent.name.partition("=")[2] for file in tmp_path.glob("*/shards/*/part*")
    ]
    assert sorted(partition_values) == sorted(
        {row.shard for row in directory.slots.collect()}
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(make_documents_df(spark, []), str(tmp_path))
    stored_df, directory = read_shards(spark, str(tmp_path))
    assert stored_df.count() == directory.slots.count() == 0


def test_manifest_lists_every_document(spark, tiny_dir):
    manifest = queries.shard_manifest(spark, tiny_dir).collect()
    assert len(manifest) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    shard_sizes = {row.shard: row.shard_bytes for row in manifest}
    assert sum(shard_sizes.values()) == sum(row.n_bytes for row in manifest)
