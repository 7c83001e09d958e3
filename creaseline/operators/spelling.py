"""Fuzzy matching of words at edit distance 1 without a cross join."""

from pyspark.sql import DataFrame


def find_pairs_within_one_edit(words: DataFrame) -> DataFrame:
    """Find all pairs (``word_a``, ``word_b``) at edit distance 1 among distinct, non-empty ``word`` values.

    Each word is exploded into its single-character deletion variants. Two words differ by a
    substitution if they share a variant at the same position, so each join key has at most one word
    per letter of the alphabet. They differ by an insertion if one is a variant of the other. The
    joins therefore produce no false positives. Each pair is returned once, in either order.
    """
    deletions = words.selectExpr(
        "word", "explode(sequence(1, length(word))) AS position"
    ).selectExpr(
        "word", "position", "overlay(word PLACING '' FROM position FOR 1) AS rest"
    )
    left, right = (
        deletions.withColumnRenamed("word", name) for name in ("word_a", "word_b")
    )
    substitution_pairs = (
        left.join(right, ["position", "rest"])
        .filter("word_a < word_b")
        .select("word_a", "word_b")
    )
    insertion_candidates = deletions.selectExpr("word AS word_a", "rest AS word_b")
    insertion_pairs = insertion_candidates.join(
        words.selectExpr("word AS word_b"), "word_b", "left_semi"
    ).distinct()
    return substitution_pairs.unionByName(insertion_pairs)
