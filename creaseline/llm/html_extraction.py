"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The model is trained on labelled pages and has a few hundred weights regardless of training set size. Extraction
processes each page independently, with no shuffle.
"""

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    xxhash64,
)

from creaseline.llm.columns import column, null_to_empty
from creaseline.llm.crf import LabelledSequence, CRFModel, fit_crf
from creaseline.llm.html_blocks import (
    extract_features,
    is_marked_as_article,
    extract_leaf_blocks,
)
from creaseline.llm.workers import ship_library
from creaseline.sources.scratch import materialize

_SEPARATOR = "\n\n"
_N_RELATIONS = 3
_SEQUENCE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "relations": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def label_by_markup(
    pages: DataFrame, max_pages: int = 500, html_column: str = "html"
) -> DataFrame:
    """Automatically label up to ``max_pages`` pages that have exactly one ``article`` element, sampled by hash.

    This gives in-domain training data. Layouts without such markup need labels from another source.
    """
    html = null_to_empty(column(html_column)).alias("html")
    article_pages = pages.select(html).filter(
        regexp_count("html", lit(r"<article[\s>]")) == 1
    )
    return _with_text(
        _sample_pages(article_pages, max_pages),
        "html",
        "main_text",
        extract_text_by_markup,
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, penalty: float = 1.0
) -> CRFModel:
    """Train a CRF on pages with ``html`` and ``main_text`` columns, where blank lines separate the text's blocks.

    At most ``max_pages`` pages are sampled by hash and parsed on the executors; the model is fitted on the driver.
    Pages with null main text are skipped as unlabelled. A model trained on no pages extracts nothing.
    """
    ship_library(labelled_pages.sparkSession)
    pages = labelled_pages.filter("main_text IS NOT NULL").select(
        null_to_empty(col("html")).alias("html"), "main_text"
    )
    sample = _sample_pages(pages, max_pages).repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    sequences = sample.mapInArrow(
        _label_batches,
        "features array<array<string>>, relations array<int>, labels array<boolean>",
    )
    sorted_sequences = sorted(
        tuple(sequence.values()) for sequence in sequences.toArrow().to_pylist()
    )
    return fit_crf(
        [LabelledSequence(*sequence) for sequence in sorted_sequences],
        _N_RELATIONS,
        penalty,
    )


def extract_main_text(
    pages: DataFrame, model: CRFModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main content, in page order, separated by blank lines.

    Scripts, styles, hidden elements and markup are always excluded. Pages are parsed in full regardless of length
    or nesting depth. Null or empty HTML gives empty text. Each row is processed independently, including duplicates.
    An existing ``text`` column is overwritten, and empty input returns no rows.
    """
    return _with_text(pages, html_column, "text", partial(main_text, model=model))


def main_text(html: str | None, model: CRFModel) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(*extract_features(blocks))
    return _SEPARATOR.join(block.text for block in compress(blocks, labels))


def extract_text_by_markup(html: str | None) -> str:
    """Extract the article text of a single page using only its markup."""
    return _SEPARATOR.join(
        block.text for block in filter(is_marked_as_article, extract_leaf_blocks(html))
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages. A hash prefilter limits the shuffle to a few times that many."""
    bucket = pmod(xxhash64(*pages.columns), lit(max(pages.count(), 1)))
    return materialize(
        pages.filter(bucket < 4 * max_pages)
        .distinct()
        .orderBy(bucket, *pages.columns)
        .limit(max_pages)
    )


def _with_text(
    pages: DataFrame,
    html_column: str,
    output_column: str,
    extractor: Callable[[str], str],
) -> DataFrame:
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def extract_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array((extractor(html.as_py()) for html in html_batch), pa.string())

    return pages.withColumn(
        output_column,
        extract_texts(make_valid_utf8(null_to_empty(column(html_column)))),
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_label_page_blocks(**page) for page in batch.to_pylist()], _SEQUENCE_SCHEMA
        )


def _label_page_blocks(html: str, main_text: str) -> dict:
    """Label the page's blocks by aligning them with those of its main text."""
    blocks = extract_leaf_blocks(html)
    targets = [" ".join(text.split()) for text in main_text.split(_SEPARATOR)]
    labels = [False] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, [block.text for block in blocks], targets, False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return dict(zip(_SEQUENCE_SCHEMA.names, [*extract_features(blocks), labels]))
