"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "no\xa0break\u2003here or\x1fhere",
    "😀 é 字 \x00 end",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row text_hash count size digest block kind value matches changes partition stream odd.name".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [
        "".join("bodaferuni"[int(digit)] for digit in f"{rng.randrange(vocabulary):04}")
        for _ in range(length)
    ]


def apply_random_edits(tokens: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of the tokens with random substitutions, insertions and deletions."""
    rng, edited = random.Random(seed), list(tokens)
    for word in generate_words(seed, num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.choice([0, 1, 1])] = [word] * rng.choice([0, 1, 1])
    return edited


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow", get_physical_plan(df))
