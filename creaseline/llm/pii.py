"""Pseudonymize PII and credentials with surrogate values, so that texts still read naturally.

Every mention of an entity gets the same surrogate throughout the corpus, regardless of punctuation or case.
Different entities get different surrogates, and except for given names no surrogate collides with a real value.
Only documents with a mention are shuffled, and only built-in Spark SQL functions are used.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from creaseline.llm.columns import DOCUMENT_KEY, with_document_key, let, unpack_row
from creaseline.llm.entities import GIVEN_NAME, mention_pattern, parse_mention
from creaseline.llm.surrogates import (
    generate_surrogate,
    given_name_surrogate,
    apply_mention_format,
)
from creaseline.operators.joins import (
    choose_join_strategy,
    join_bitmap_filtered,
    never_broadcast,
)
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import Materializer, materialize, temporary_tables

_ENTITY_KEY = ["kind", "value"]


def replace_entities(
    docs: DataFrame,
    key: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    kinds_column: str | None = "entity_kinds",
) -> DataFrame:
    """Replace entity mentions with surrogates, and list the kind of each replaced mention in ``kinds_column``.

    See :mod:`creaseline.llm.entities` for what is detected and :mod:`creaseline.llm.surrogates` for what replaces it.
    Keep the ``key`` secret, as well as query plans, which expose a digest of it. With the same key, an entity gets
    the same surrogate in another corpus, unless it collides there. The default key is a digest of all detected
    entities, which cannot be derived without knowing all of them.

    Texts without mentions, including null and empty ones, are returned unchanged. Texts are never truncated.
    Ids do not affect the result, and duplicate rows are rewritten identically. Other columns are preserved,
    except that an existing ``kinds_column`` is overwritten. Empty input returns no rows.
    """
    texts = with_document_key(docs, id_column, text_column)
    with temporary_tables(docs.sparkSession) as keep:
        mentions = keep(_extract_mentions(texts))
        entities = keep(mentions.select(*_ENTITY_KEY).distinct())
        surrogates = _assign_surrogates(
            entities, _hash_entities(entities) if key is None else key, keep
        )
        mapped_mentions = choose_join_strategy(mentions)(
            mentions, never_broadcast(surrogates), _ENTITY_KEY
        )
        change = struct(
            "place",
            "kind",
            apply_mention_format(col("mention"), col("surrogate")).alias("written"),
        )
        changes_by_doc = mapped_mentions.select(
            *DOCUMENT_KEY, change.alias("change")
        ).groupBy(*DOCUMENT_KEY)
        changes_by_doc = materialize(
            changes_by_doc.agg(sort_array(collect_set("change")).alias("changes"))
        )

    text = col("row")[text_column]
    changes = col("changes")
    output_columns = {
        text_column: when(changes.isNull(), text).otherwise(
            _apply_replacements(text, changes.written)
        )
    }
    if kinds_column:
        output_columns[kinds_column] = coalesce(changes.kind, array())
    return unpack_row(
        join_bitmap_filtered(texts.drop("text"), changes_by_doc, DOCUMENT_KEY, "left"),
        **output_columns
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    matches = regexp_extract_all("text", mention_pattern(col("text")), 0)
    mentions = transform(matches, lambda mention: parse_mention(mention))
    return texts.select(
        *DOCUMENT_KEY, posexplode(mentions).alias("place", "mention")
    ).select("*", "mention.kind", "mention.value")


def _hash_entities(entities: DataFrame) -> str:
    return str(
        tuple(
            entities.agg(
                *(bit_xor(xxhash64(lit(seed), *_ENTITY_KEY)) for seed in range(4))
            ).first()
        )
    )


def _assign_surrogates(entities: DataFrame, key: str, keep: Materializer) -> DataFrame:
    """Assign a ``surrogate`` to each entity.

    Each attempt generates a candidate for every pending entity. Candidates that match a real value or an assigned
    surrogate are rejected. If several entities get the same candidate, the smallest value keeps it. The rest retry.
    """
    is_given_name = col("kind") == GIVEN_NAME
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", given_name_surrogate(col("value"), key)
        )
    ]
    reserved = [entities.selectExpr("kind", "value AS surrogate")]
    candidate = generate_surrogate(col("kind"), col("value"), key, col("attempt"))
    pending = entities.filter(~is_given_name)
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt)).select(
            *_ENTITY_KEY, candidate.alias("surrogate")
        )
        by_surrogate = union_all([candidates, *reserved]).groupBy("kind", "surrogate")
        resolved = by_surrogate.agg(
            F.min("value").alias("value"),
            bool_and(col("value").isNotNull()).alias("is_free"),
        )
        assigned.append(keep(resolved.filter("is_free").drop("is_free")))
        reserved.append(assigned[-1].drop("value"))
        pending = keep(
            pending.join(never_broadcast(assigned[-1]), _ENTITY_KEY, "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)


def _apply_replacements(text: Column, replacements: Column) -> Column:
    segments = let(mention_pattern(text), lambda pattern: split(text, pattern))
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
