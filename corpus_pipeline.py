"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns, regardless of their names. All stages process text of any length without truncation
and return an empty DataFrame for empty input. To run the full pipeline::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from creaseline.llm.decontamination import drop_contaminated
from creaseline.llm.jaccard_join import drop_near_duplicates
from creaseline.llm.pii import replace_entities
from creaseline.llm.quality_rules import STANDARD_POLICY, filter_by_policy
from creaseline.llm.queries import SURROGATE_SECRET_CONF, packing_plan, read_table
from creaseline.session import create_session
from creaseline.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including all those with null or empty text."""
    return filter_by_policy(docs, STANDARD_POLICY)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Rows with no words or no ID never match."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``. Null or empty text never matches."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogates in every row and recompute ``n_chars`` if present. Null text stays null."""
    pseudonymized = replace_entities(
        docs, spark.conf.get(SURROGATE_SECRET_CONF, None), kinds_column=None
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text counts as one EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, data_dir, "documents")
    with scratch_scope(spark) as materialize_result:
        for _, stage in STAGES:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, data_dir))
        return materialize_result(docs)


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(create_session(), source).write.parquet(output)
