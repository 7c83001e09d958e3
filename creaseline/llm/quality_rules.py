"""Rule-based text quality filtering that computes metrics once and applies policies afterwards.

The metrics table (the quality ledger) holds each document's metrics and one failure bit per rule. A *policy* is a
versioned set of rules, applied as a bitmask. The impact of a rule or a new policy is computed by aggregating over
the few distinct bit patterns, without rescanning the text. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    bitwise_not,
    col,
    exists,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from creaseline.llm.columns import (
    WORD_PATTERN,
    column,
    let,
    null_to_empty,
    total,
    unpack_row,
    pack_row,
    extract_words,
)

_REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = "the of and to in a is that der die und das zu den von le la de et les des el que y en los".split()


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``fails`` is a SQL predicate over the metrics. Bit positions must never be reused."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "mostly_repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "mostly_capitals", "100 * n_capitals > 70 * n_letters"),
    Rule(6, "few_letters", "100 * n_letters < 40 * word_chars"),
    Rule(7, "stuttering", "100 * n_echo_words > 35 * n_words"),
    Rule(8, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "short", "n_words < 50"),
    Rule(10, "no_stop_word", "NOT has_stop_word"),
    Rule(11, "unfinished_lines", "2 * n_finished_lines < n_lines"),
)
_RULE_MASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject documents. Published versions are immutable; changes need a new version."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(_RULE_MASKS):
            raise ValueError(f"No such rules: {sorted(unknown)}")

    @property
    def failures(self) -> Column:
        """The ``failure_bits`` column masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(
            sum(_RULE_MASKS[name] for name in set(self.rules))
        )


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "stuttering",
    ),
)
STRICT_POLICY = Policy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "short",
        "no_stop_word",
        "unfinished_lines",
    ),
)


def compute_quality_metrics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, the metrics for its full text, and ``failure_bits``. Persist the result to reuse it.

    * ``n_words``, ``word_chars`` (code points in words), ``n_letters``, ``n_capitals``, ``n_symbols`` (``#*$%&|<>``);
    * ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line), ``n_finished_lines``;
    * ``n_repeat_words`` (words in a 5-gram that repeats within the text), ``n_echo_words`` (words equal to the
      previous word) and ``has_stop_word``.

    Null or empty text scores 0 on every metric and therefore fails ``too_few_words``. Rows are evaluated
    independently, regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    return _with_failure_bits(
        docs.select(column(id_column), _compute_text_metrics(text_column))
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the rejection ``reasons`` and the ``policy`` version to each row."""
    failed_rules = (
        when(policy.failures.bitwiseAND(mask) != 0, name)
        for name, mask in _RULE_MASKS.items()
    )
    return metrics.withColumns(
        {
            "kept": policy.failures == 0,
            "reasons": array_compact(array(*failed_rules)),
            "policy": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the full rows that pass the policy. Each row is packed alongside its metrics to avoid a shuffle."""
    return unpack_row(
        _with_failure_bits(
            docs.select(pack_row(docs), _compute_text_metrics(text_column))
        ).filter(policy.failures == 0)
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose outcome depends on it alone.

    The latter would be kept if the rule were removed from the policy or, if it is not ``in_policy``, rejected if
    it were added. ``fails_with`` is a bitmask of the other rules that fail together with it on any document.
    """
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(mask).alias("mask"))
            for name, mask in _RULE_MASKS.items()
        )
    )
    fails_rule = col("failure_bits").bitwiseAND(col("mask")) != 0
    is_sole_failure = fails_rule & (
        policy.failures.bitwiseAND(bitwise_not("mask")) == 0
    )
    return (
        _count_by_failure_bits(metrics)
        .select("*", inline(rules))
        .groupBy("rule", col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_sole_failure, col("documents")).otherwise(0)).alias(
                "decided"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(
                when(fails_rule, col("failure_bits").bitwiseXOR(col("mask"))).otherwise(
                    0
                )
            ).alias("fails_with"),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``documents`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    outcomes = (old.failures == 0).alias("kept_before"), (new.failures == 0).alias(
        "kept_after"
    )
    return (
        _count_by_failure_bits(metrics)
        .groupBy(*outcomes)
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _count_by_failure_bits(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _with_failure_bits(metrics: DataFrame) -> DataFrame:
    bitmask_sql = " | ".join(
        f"shiftleft(bigint({rule.fails}), {rule.bit})" for rule in RULES
    )
    return metrics.withColumn("failure_bits", expr(bitmask_sql))


def _compute_text_metrics(text_column: str) -> Column:
    """Return all metrics as one generator expression so that Spark does not inline them into downstream filters."""
    text = null_to_empty(column(text_column))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(parsed: Column) -> Column:
        characters = array_join(parsed.words, "")
        counts = {
            "n_words": size(parsed.words),
            "word_chars": length(characters),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_ngram_words(parsed.words),
            "n_lines": size(parsed.lines),
            "n_finished_lines": size(F.filter(parsed.lines, _has_terminal_punctuation)),
            "n_letters": let(
                characters,
                lambda joined: length(joined)
                - _count_matches(joined, r"[^\p{L}\p{M}]"),
            ),
            "n_capitals": _count_matches(text, r"\p{Lu}"),
            "n_echo_words": _count_consecutive_duplicates(parsed.words),
        }
        has_stop_word = exists(parsed.words, lambda word: lower(word).isin(_STOP_WORDS))
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields, has_stop_word.alias("has_stop_word"))

    return inline(
        transform(
            array(struct(extract_words(text).alias("words"), lines.alias("lines"))),
            build_metrics,
        )
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”’»。")


def _count_consecutive_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, which a cheap hash check detects. Only the rest sort their n-grams to locate them.
    """
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def get_ngram(start: Column) -> Column:
        return array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, index - 1).words) | (
                ngram.words == get(sorted_ngrams, index + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        return total(
            transform(
                repeat_starts,
                lambda start, i: least(
                    get(repeat_starts, i + 1) - start, lit(_REPEAT_WINDOW)
                ),
            )
        )

    n_distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    )
    ngrams = transform(
        starts,
        lambda start: struct(get_ngram(start).alias("words"), start.alias("start")),
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(n_distinct == size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
        )
    )
