import numpy as np
import pyarrow as pa

from stationcast.llm.documents import small_batches
from stationcast.llm.totals import sum_over_tasks


def test_sums_multi_chunk_arrays_across_tasks(spark):
    def compute_histogram(batches):
        ids = pa.Table.from_batches(batches)["id"].to_numpy()
        return np.bincount(ids * ids % 9001, minlength=9001)

    df = spark.range(30_000, numPartitions=5).filter("id >= 6000")
    expected = np.bincount(np.arange(6000, 30_000) ** 2 % 9001, minlength=9001)
    np.testing.assert_array_equal(sum_over_tasks(df, compute_histogram, 9001), expected)


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    df = spark.range(24, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )

    def count_batches() -> float:
        return sum_over_tasks(df, lambda batches: np.array([len(list(batches))]), 1)[0]

    with small_batches(spark):
        assert count_batches() >= 4
    assert count_batches() == 1
