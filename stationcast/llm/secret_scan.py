"""Secret scanning: a trigram index selects candidate documents, and regexes verify them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    split,
    transform,
    when,
    xxhash64,
)

from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.trigram_index import build_index, search_index
from stationcast.llm.trigram_queries import MATCH_ALL, build_trigram_query
from stationcast.operators.lookup import LookupTable


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches whose `group` is shorter than `least_length` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by a documented prefix or delimiter.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]{6,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: `doc_id`, `rule` (index in `rules`), `kind`, `start` and `end`.

    Spans cover full matches, leftmost and non-overlapping per rule, as zero-based, end-exclusive
    code point offsets. A rule runs only on documents that satisfy its trigram query, or on all if
    it has no required trigrams. `index` may be a precomputed `build_index` of the documents.

    Null and empty texts yield no matches. Duplicate rows are reported once. Rows with a null id
    are not indexed, so they are scanned with every rule.
    """
    texts = docs.select(doc_id(), text_or_empty())
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index_queries = [query for query in queries if query != MATCH_ALL]
    candidates = search_index(
        build_index(texts) if index is None else index, index_queries
    )

    def is_candidate(rule_index: int) -> Column:
        if queries[rule_index] == MATCH_ALL:
            return lit(True)
        return (
            isnull("doc_id")
            | col("satisfied")[index_queries.index(queries[rule_index])]
        )

    match_columns = [
        when(is_candidate(i), _matches(rule)) for i, rule in enumerate(rules)
    ]
    matches = (
        LookupTable(candidates, ["doc_id"])
        .join(texts, "left")
        .select(
            "doc_id", "text", posexplode(array(*match_columns)).alias("rule", "matches")
        )
        .filter("matches IS NOT NULL")
        .select("doc_id", xxhash64("text").alias("text_hash"), "rule", "matches")
        .dropDuplicates(["doc_id", "text_hash", "rule"])
        .select(
            "doc_id", "text_hash", "rule", posexplode("matches").alias("place", "match")
        )
    )
    match_window = Window.partitionBy("doc_id", "text_hash", "rule").orderBy("place")
    end = F.sum(col("match.gap") + col("match.length")).over(match_window)
    kind = lit([rule.kind for rule in rules])[col("rule")].alias("kind")
    return (
        matches.withColumn("end", end)
        .filter("match.accepted")
        .select(
            "doc_id", "rule", kind, expr("end - match.length").alias("start"), "end"
        )
    )


def _matches(rule: Rule) -> Column:
    """Return each match's preceding gap, length and accepted flag, or null if nothing matches."""
    pattern = lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    group_lengths = get_lengths(regexp_extract_all("text", pattern, rule.group))
    matches = arrays_zip(
        get_lengths(split("text", pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", pattern, 0)).alias("length"),
        transform(group_lengths, lambda length: length >= rule.least_length).alias(
            "accepted"
        ),
    )
    return when(rlike("text", pattern), matches)
