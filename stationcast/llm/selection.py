"""Filter documents by an operator's keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stationcast.operators.lookup import LookupTable


def drop_rejected_documents(
    docs: DataFrame, decisions: DataFrame, keep_condition: Column, once: bool = False
) -> DataFrame:
    """Drop documents whose id has no row in `decisions` that satisfies `keep_condition`.

    `decisions` has one row per row of `docs`. If `once` is set, rows are also deduplicated by id.
    Rows with a null id are always kept. Only ids with rows to drop are looked up, so the texts are
    not shuffled unless there are too many such ids to broadcast.
    """
    per_id = decisions.dropna(subset=["doc_id"]).groupBy("doc_id")
    id_stats = per_id.agg(F.max(keep_condition).alias("kept"), count("*").alias("rows"))
    has_rows_to_drop = ~col("kept") | (lit(once) & (col("rows") > 1))
    affected = LookupTable(
        id_stats.filter(has_rows_to_drop).select("doc_id", "kept"), ["doc_id"]
    )
    retained_docs = affected.join(docs, "left_anti", ["text"])
    duplicate_ids = affected.table.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_docs = LookupTable(duplicate_ids, ["doc_id"]).join(
            docs, "left_semi", ["text"]
        )
        retained_docs = retained_docs.unionByName(
            duplicate_docs.dropDuplicates(["doc_id"])
        )
    return retained_docs.select(*quoted_columns(docs))


def quoted_columns(docs: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to allow special characters in their names."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
