"""Mixing sources to target weights by Pareto order sampling, with SQL functions alone.

A source's target first buys whole copies of all its documents. What is left over buys one more
copy of a sample of them. That sample has a fixed size and unequal probabilities: documents are
ranked by their random odds over their inclusion odds (Rosén, "On sampling with probability
proportional to size", 1997). It is drawn within classes of similar length, so that a fixed number
of documents is also a nearly fixed number of words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from stationcast.functions.draws import uniform
from stationcast.llm.documents import doc_id, open_uniform, word_count
from stationcast.llm.selection import quoted_columns
from stationcast.operators.lookup import LookupTable, unique_column_name
from stationcast.operators.ranking import with_cumulative_offset
from stationcast.storage.scratch import checkpointed, temporary_tables

# A length class is ranked in random lots of about this many documents, so no source is hot.
_DOCUMENTS_PER_LOT = 512
# How far probabilities lean from equal (0) towards proportional to size (1) in a sample of a
# given share. Sizes within a class differ by less than a factor of two, so none exceeds 1.
_TILT = "if({share} <= 0.5, 1, (1 - {share}) / {share})"
_LENGTH_CLASS_KEYS = ["origin", "length_class"]


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Column = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    `weights` are dealt in turn to the sources in code-point order, with the null source last, or
    are an expression of `source`. The sources share `total_share` times all words by weight. No
    target exceeds `max_copies` times its source; the excess goes to the others by weight. Within
    a length class, a document's chance of the extra copy rises with its size.

    Returns a row per input row: `doc_id`, `size` in words, its source's `source_size` and
    `target`, the words `taken`, `source`, `copies`, and the `inclusion` probability of the extra
    copy. Draws depend only on ids and the seed, so reruns agree; equal ranks go by id and size.
    A null or blank text has size 0 and is never taken. Repeated rows are documents of their own,
    as are rows without an id.
    """
    source = col("source").cast("string").alias("source")
    with temporary_tables(docs.sparkSession, "source-mix") as store:
        # As a struct, the null source is a join key like any other.
        sized = docs.select(
            doc_id(), struct(source).alias("origin"), word_count().alias("size")
        )
        length_class = expr("if(size = 0, 0, length(bin(size)))")
        sized = store(sized).withColumn("length_class", length_class)
        classes = store(
            sized.groupBy(*_LENGTH_CLASS_KEYS).agg(
                count("*").alias("documents"),
                F.sum("size").alias("words"),
                expr("sum(CAST(size * size AS decimal(20)))").alias("squares"),
            )
        )
        sources = classes.groupBy("origin").agg(F.sum("words").alias("source_size"))
        targets = _with_targets(
            store(_with_weights(sources, weights)), total_share, max_copies
        )
        placed = LookupTable(
            _allocate_sample_sizes(classes, targets), _LENGTH_CLASS_KEYS
        ).join(sized, "inner")
        drawn = _with_pareto_sample(placed, seed)
        copies = expr("if(size = 0, 0, whole_copies + int(sampled))")
        return checkpointed(
            drawn.withColumn("copies", copies).selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "size * copies AS taken",
                "origin.source",
                "copies",
                "inclusion",
            )
        )


def mix_sources(docs: DataFrame, **settings: object) -> DataFrame:
    """Each document with all its columns, as many times as `plan_mix` takes it.

    Rows that share both id and source are all taken as often as the most taken of them.
    """
    key, copies, copy = (
        unique_column_name(name, docs) for name in ("key", "copies", "copy")
    )
    identity = struct(doc_id(), col("source").cast("string").alias("source"))
    plan = plan_mix(docs, **settings).groupBy(identity.alias(key))
    taken = plan.agg(F.max("copies").alias(copies)).filter(col(copies) > 0)
    joined = docs.withColumn(key, identity).join(taken.hint("shuffle_hash"), key)
    repeated = joined.withColumn(copy, explode(sequence(lit(1), col(copies))))
    return repeated.select(*quoted_columns(docs))


def _with_weights(sources: DataFrame, weights: Sequence[float] | Column) -> DataFrame:
    named = sources.withColumn("source", col("origin.source"))
    if isinstance(weights, Column):
        return named.withColumn("weight", greatest(weights.cast("double"), lit(0.0)))
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given and must not be negative")
    ordered = named.withColumn("unnamed", isnull("source"))
    ranked = with_cumulative_offset(ordered, ["unnamed", "source"], lit(1), "rank")
    in_turn = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return ranked.withColumn("weight", in_turn)


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until the sources below their cap take up the rest."""
    cap = col("source_size") * max_copies
    level, settled = 0.0, -1
    while True:
        is_capped = col("weight") * level > cap
        words, capped, capped_words, free_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped <= settled or not free_weight:
            return sources.withColumn("target", least(col("weight") * level, cap))
        level = (total_share * words - capped_words) / free_weight
        settled = capped


def _allocate_sample_sizes(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per length class, the whole copies and the number of documents that get one more.

    Every class owes the same share of its words. Classes are settled from long to short, and each
    hands what rounding left over to the next, which can pay it in smaller coin.
    """
    described = struct("length_class", "documents", "words", "squares")
    longest_first = sort_array(collect_list(described), asc=False).alias("classes")
    # The mean size of a drawn document under the probabilities of `_with_pareto_sample`.
    tilt = _TILT.format(share="share")
    drawn = f"((1 - {tilt}) * class.words / class.documents + {tilt} * class.squares / class.words)"
    due = "so_far.owed + share * class.words"
    wanted = f"least(greatest(bigint(round(({due}) / {drawn})), 0), class.documents)"
    settle = f"""aggregate(
        filter(classes, class -> class.words > 0),
        struct(0D AS owed, cast(array() AS array<bigint>) AS sizes),
        (so_far, class) -> struct(
            {due} - {wanted} * {drawn} AS owed,
            array_append(so_far.sizes, {wanted}) AS sizes)).sizes"""
    return (
        classes.groupBy("origin")
        .agg(longest_first)
        .join(targets.select("origin", "source_size", "target"), "origin")
        .withColumn(
            "whole_copies", expr("coalesce(int(try_divide(target, source_size)), 0)")
        )
        .withColumn("share", expr("try_divide(target, source_size) - whole_copies"))
        .withColumn("sizes", expr(settle))
        .select("*", posexplode("classes").alias("place", "class"))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "whole_copies",
            "class.length_class",
            "class.documents",
            "class.words",
            "coalesce(get(sizes, place), 0) AS sample_size",
        )
    )


def _with_pareto_sample(placed: DataFrame, seed: int) -> DataFrame:
    """Add each document's `inclusion` probability and whether it is `sampled`.

    A class's probabilities add up to its sample size.
    """

    def odds(probability: Column) -> Column:
        return try_divide(probability, 1 - probability)

    share = "(sample_size / documents)"
    above_mean = "coalesce(try_divide(double(size) * documents, words) - 1, 0)"
    inclusion = expr(f"{share} * (1 + {_TILT.format(share=share)} * {above_mean})")
    # A certain document has infinite inclusion odds, and so comes first.
    ranking = try_divide(odds(open_uniform("doc_id", lit(seed))), odds(inclusion))
    lots = ceil(col("documents") / _DOCUMENTS_PER_LOT)
    in_lots = placed.withColumns(
        {
            "inclusion": inclusion,
            "ranking": coalesce(ranking, lit(0.0)),
            "lot": floor(uniform(lit("lot"), "doc_id", lit(seed)) * lots),
        }
    )
    lot = Window.partitionBy(*_LENGTH_CLASS_KEYS, "lot")
    its_part = count("*").over(lot) * col("sample_size") / col("documents")
    places = floor(its_part + uniform(*_LENGTH_CLASS_KEYS, "lot", lit(seed)))
    rank = row_number().over(lot.orderBy("ranking", "doc_id", "size"))
    return in_lots.withColumn("sampled", rank <= places)
