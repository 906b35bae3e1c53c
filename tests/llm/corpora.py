"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from stationcast.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "keep_id",
    "size",
    "count",
    "rank",
    "row",
    "score",
    "host",
    "shard",
    "slot",
    "bucket",
    "target",
    "copies",
    "digest",
    "suspect",
    "satisfied",
    "token_ids",
    "_salt",
    "_key",
    "_slot",
    "_shard",
    "_copies",
    "_weight",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two Words",
    "no break space \x1c \x00 ÄÖÜ ß İ 漢字 😀😀",
    "x" * 70_000,
    " ".join(f"w{index % 40_009}" for index in range(150_000)),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "tu")
) -> str:
    """Generate `n_words` random words of one to five syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create documents from `(id, text[, lang, source])` rows, adding conflicting column names."""
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        n_partitions
    )
    return docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows for the edge-case texts, then two identical rows and a row with a null ID."""
    duplicate_row = (first_id + len(EDGE_CASE_TEXTS), generate_text(-1, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(10**6, 60)),
    ]


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def without_python_workers(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs at least one query and that none uses Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        executions = (recent.apply(index) for index in range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_recent_plans()
    yield
    new_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    ]
    assert new_plans and not any(
        re.search("EvalPython|InPandas|InArrow", plan) for plan in new_plans
    )
