"""End-to-end text queries over the ``documents``, ``pages`` and ``benchmark`` tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from creaseline.llm.columns import null_to_empty, extract_words
from creaseline.llm.decontamination import flag_contaminated
from creaseline.llm.jaccard_join import similarity_components
from creaseline.llm.packing import pack_pieces
from creaseline.llm.pii import replace_entities
from creaseline.llm.quality_rules import (
    BASE_POLICY,
    STANDARD_POLICY,
    apply_policy,
    compute_quality_metrics,
)
from creaseline.llm.sharding import assign_shards, text_size
from creaseline.llm.substring_dedup import remove_repeated_passages
from creaseline.llm.tokens import tokenize_pieces
from creaseline.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from creaseline.sources.readers import input_path
from creaseline.sources.scratch import materialize

SURROGATE_SECRET_CONF = "spark.creaseline.surrogateSecret"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence placement of each document piece, with its token ids replaced by a checksum.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether it passes the standard policy."""
    metrics = materialize(
        compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    evaluated = apply_policy(metrics, STANDARD_POLICY).withColumn(
        "base_failed", BASE_POLICY.failures != 0
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_columns, "failure_bits", "reasons", "policy")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2(array_join(extract_words(col("kept_text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 16 shards of nearly equal byte size."""
    checksum = crc32(null_to_empty(col("text")).cast("binary"))
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(doc_sizes, 16, size=col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match location."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_entities(docs, spark.conf.get(SURROGATE_SECRET_CONF, None))
    return pseudonymized.withColumn("n_replaced", size("entity_kinds").cast("long"))
