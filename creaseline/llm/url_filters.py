"""Match URLs against allowlists and blocklists of any size using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form a contiguous
interval in sorted order. Rules and URLs are sorted together and scanned once: a rule is pushed onto a stack at the
start of its interval and popped at the end, so at each URL the stack holds exactly the matching rules. One pass
matches hosts and a second matches paths. No list is broadcast, skewed hosts are spread across partitions by path,
and only built-in Spark SQL is used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    bool_or,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    right,
    shiftright,
    size,
    split,
    struct,
    translate,
    when,
)

from creaseline.llm.columns import column, null_to_empty, unpack_row, pack_row
from creaseline.llm.prefix_sums import with_prefix_sums
from creaseline.operators.joins import join_salted
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import Materializer, materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples. Prefer reading large lists from files."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return (
        spark.range(1)
        .select(explode(rules_array))
        .selectExpr("col[0] AS verdict", "col[1] AS host", "col[2] AS path")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (host and path, or null) and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Duplicate rows are all evaluated,
    URLs are never truncated, and input columns with one of the four output names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path, which
    may be empty or null, is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to blocking. Rules without a host are ignored, any verdict other than ``allow`` blocks, and unmatched
    URLs get the ``default`` verdict. Either input may be empty.
    """
    url = null_to_empty(column(url_column))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        _ascii_lower(host).alias("host"), path.alias("path"), pack_row(pages)
    )
    with temporary_tables(pages.sparkSession) as keep:
        url_counts = keep(parsed.groupBy("host", "path").count())
        best_rules = materialize(
            _find_best_rules(
                url_counts.drop("count"), keep(_normalize_rules(rules)), keep
            )
        )
        joined = join_salted(parsed, best_rules, ["host", "path"], counts=url_counts)
    return unpack_row(
        joined,
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=when(col("best").isNull(), default)
        .when(col("best.blocks"), BLOCK)
        .otherwise(ALLOW),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    group_keys = _ascii_lower(col("host")).alias("host"), null_to_empty(
        col("path")
    ).alias("path")
    return (
        rules.filter("host != ''")
        .groupBy(*group_keys)
        .agg(bool_or(~col("verdict").eqNullSafe(ALLOW)).alias("blocks"))
    )


def _reversed_host_key(host: str) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``.

    The trailing dot prevents ``com.example`` from matching ``com.examples``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _find_best_rules(
    urls: DataFrame, rules: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the ``best`` rule for each (host, path) that matches at least one rule.

    A rule can be reconstructed from any URL it matches, so the stacks store only lengths and a verdict bit.
    """
    host_prefixes = rules.select(
        _reversed_host_key("host").alias("key"), length("host").alias("value")
    ).distinct()
    host_matches = _match_prefixes(
        urls.withColumn("key", _reversed_host_key("host")), host_prefixes, keep
    )
    probes = host_matches.select("host", "path", explode("stack")).withColumn(
        "rule_host", right("host", "col")
    )

    slash = lit("/")
    length_and_verdict = 2 * (length("path") + 1) + col("blocks").cast("int")
    path_prefixes = rules.select(
        concat("host", slash, "path").alias("key"), length_and_verdict.alias("value")
    )
    path_matches = _match_prefixes(
        probes.drop("col").withColumn("key", concat("rule_host", slash, "path")),
        path_prefixes,
        keep,
    )

    longest_match = array_max("stack")
    rule = concat(
        "rule_host", left("path", (shiftright(longest_match, 1) - 1).cast("int"))
    )
    sort_key = struct(
        length(rule),
        length("rule_host"),
        rule.alias("rule"),
        (longest_match % 2 == 1).alias("blocks"),
    )
    best_rules = (
        path_matches.filter(size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(sort_key).alias("best"))
    )
    return best_rules.withColumn("best", struct("best.rule", "best.blocks"))


def _match_prefixes(
    points: DataFrame, prefixes: DataFrame, keep: Materializer
) -> DataFrame:
    """Replace each point's ``key`` with a ``stack`` array holding the ``value`` of every matching prefix.

    Prefixes must be distinct and their values positive. Slot ``n`` of the stack is a running sum: prefixes at
    nesting depth ``n`` add their value at the start of their interval and subtract it at the end. This carries
    the stack state across partition boundaries.
    """
    key = col("key").cast("binary")
    # The byte 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    interval_start = struct(key.alias("key"), lit(1).alias("step"))
    interval_end = struct(concat(key, lit(b"\xff")).alias("key"), lit(-1).alias("step"))
    endpoints = prefixes.select("value", inline(array(interval_start, interval_end)))
    with_open_counts = with_prefix_sums(endpoints, ["key"], {"open": col("step")}, keep)
    endpoints = keep(
        with_open_counts.selectExpr(
            "key", "step * value AS change", "open - int(step > 0) AS depth"
        )
    )

    depths = range((endpoints.agg(F.max("depth")).first()[0] or 0) + 1)
    slots = {
        f"slot_{depth}": when(col("depth") == depth, col("change")).otherwise(0)
        for depth in depths
    }
    passthrough_columns = [name for name in points.columns if name != "key"]
    events = union_all([endpoints, points.withColumn("key", key)]).withColumn(
        "is_point", col("change").isNull()
    )
    with_slot_sums = with_prefix_sums(
        events, ["key", "is_point", *passthrough_columns], slots, keep
    )
    return with_slot_sums.filter("is_point").select(
        *passthrough_columns, array_remove(array(*slots), 0).alias("stack")
    )
