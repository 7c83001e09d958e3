"""Exact n-gram Jaccard self-join using prefix filtering under multiple global orderings.

Given a global ordering of shingles, two sets that overlap in ``k`` shingles must share one among the first
``size - k + 1`` of each. This holds for any ordering, so a pair is verified only if it passes under three
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). All three start with the
shingles unique to one document, which cannot match, and sort the rest

1. by ascending frequency: these prefixes are the join keys, and a shingle's documents form its *bucket*;
2. by ascending hash;
3. by descending hash.

Identical sets are deduplicated before the join. When only components are needed, a large bucket is first compared
with one leader, which links a cluster of near-duplicates in linear time; after that only cross-component pairs are
checked. A candidate is skipped only if its documents are already connected. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
)

from creaseline.llm.columns import with_document_key, unpack_row
from creaseline.llm.shingles import build_shingle_sets
from creaseline.operators.components import connected_components, with_component
from creaseline.operators.joins import (
    choose_join_strategy,
    join_bitmap_filtered,
    never_broadcast,
    bitmap_filter,
)
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import materialize, scratch_scope

# Buckets with more documents than this are compared with a leader first.
_LARGE_BUCKET_THRESHOLD = 8
_BLOCK_BYTES = 4 << 20


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text is one
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, in exact arithmetic.

    Texts without words are never linked. Neither are rows with a null id, whose component is null. Rows that
    share an id form one node with the links of all their texts. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.

    ``block_bytes`` is how much text a task counts shingles for at a time, and does not affect the result.
    """
    texts = with_document_key(docs, id_column, text_column)
    with scratch_scope(docs.sparkSession) as materialize_result:
        components = _JaccardSelfJoin(
            texts, shingle_words, threshold, block_bytes
        ).components()
        return materialize_result(
            components.toDF(id_column, "n_shingles", "component_id")
        )


def similarity_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all links behind :func:`similarity_components`: id pairs ``a`` < ``b`` with their exact ``similarity``.

    Documents with identical sets are represented by their smallest id, to which each of the others links with
    similarity 1. Every link between two representatives is returned, so a cluster of near-duplicates gives one row
    per similar pair. Edge cases are handled as for the components, and empty input returns no rows.
    """
    texts = with_document_key(docs, id_column, text_column)
    with scratch_scope(docs.sparkSession) as materialize_result:
        return materialize_result(
            _JaccardSelfJoin(texts, shingle_words, threshold, _BLOCK_BYTES).links()
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`similarity_components`, with all its columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    components = similarity_components(
        docs, shingle_words, threshold, id_column, text_column
    )
    id_counts = (
        components.toDF("id", "size", "component")
        .dropna()
        .groupBy("id", "component")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("id != component OR count > 1"))
    keyed_docs = with_document_key(docs, id_column, text_column)
    deduplicated = join_bitmap_filtered(
        keyed_docs.select("id", "row"), duplicate_ids, ["id"], "left_anti"
    )
    tied_ids = duplicate_ids.filter("id = component")
    if not tied_ids.isEmpty():
        tied_docs = join_bitmap_filtered(keyed_docs, tied_ids, ["id"], "left_semi")
        first_row = min_by("row", struct("text", col("row").cast("string")))
        deduplicated = deduplicated.unionByName(
            tied_docs.groupBy("id").agg(first_row.alias("row"))
        )
    return unpack_row(deduplicated)


class _JaccardSelfJoin:
    """Self-join of the texts' shingle sets, using one representative for each group of identical sets.

    A *posting* assigns a set to the bucket of one of its rarest shingles. Its ``rest`` is the set's suffix length
    from that shingle on, which is an upper bound on the overlap with any set it first matches in that bucket.
    """

    def __init__(
        self, texts: DataFrame, width: int, threshold: float, block_bytes: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._rows = materialize(
            build_shingle_sets(
                texts.select("id", "text"), width, self._threshold, block_bytes
            )
        )
        self._sets = self._rows.filter("digest IS NOT NULL AND id IS NOT NULL")
        self._join_rows = join = choose_join_strategy(self._rows)

        representatives = self._sets.groupBy("digest").agg(
            F.min("id").alias("a"), F.max("id").alias("last")
        )
        exact_matches = join(
            self._sets.select("id", "digest"),
            representatives.filter("a < last"),
            ["digest"],
            "inner",
        )
        self._copies = materialize(exact_matches.filter("id != a").distinct())
        representative_sets = join(
            self._sets.drop("shared"),
            never_broadcast(self._copies),
            ["id", "digest"],
            "left_anti",
        )
        prefix_shingles = representative_sets.distinct().select(
            "id", "size", "n_shared", posexplode("rarest").alias("place", "shingle")
        )
        self._postings = materialize(
            prefix_shingles.selectExpr(
                "shingle", "id", "size", "n_shared - place AS rest"
            )
        )
        self._join = choose_join_strategy(self._postings)

    def components(self) -> DataFrame:
        """Return each row's ``id``, set ``size`` and ``component``."""
        components = connected_components(self._with_copies(self._spanning_links()))
        return with_component(
            self._rows.select("id", "size"),
            "id",
            components,
            "component",
            self._join_rows,
        )

    def links(self) -> DataFrame:
        """Return all links (``a``, ``b``, ``similarity``) between distinct sets, plus one per exact duplicate."""
        return self._with_copies(self._all_links()).distinct()

    def _with_copies(self, links: DataFrame) -> DataFrame:
        return links.union(self._copies.selectExpr("a", "id", "1D"))

    def _all_links(self) -> DataFrame:
        return self._verified(
            self._pairs_between(self._postings.withColumn("component", col("id")))
        )

    def _spanning_links(self) -> DataFrame:
        """Return a subset of the links that gives the same connected components as the full set."""
        if not (leader_links := list(self._links_to_leaders())):
            return self._all_links()
        components = connected_components(union_all(leader_links))
        labelled_postings = materialize(
            with_component(self._postings, "id", components, "component")
        )
        return union_all(
            [*leader_links, self._verified(self._pairs_between(labelled_postings))]
        )

    def _links_to_leaders(self) -> Iterator[DataFrame]:
        """Compare each large bucket with its leader (its most typical set), then repeat with the unlinked sets.

        This only pays off while large buckets hold more pairs than there are postings and leaders keep finding matches.
        """
        pending = self._postings
        n_postings = self._postings.count()
        while True:
            leader = expr("max_by(struct(id, size, rest), struct(rest / size, id))")
            buckets = pending.groupBy("shingle").agg(
                leader.alias("other"), count("*").alias("count")
            )
            large_buckets = materialize(
                buckets.filter(col("count") > _LARGE_BUCKET_THRESHOLD)
            )
            n_leaders, n_pairs = large_buckets.selectExpr(
                "count(DISTINCT other.id)", "sum(count / 2 * count)"
            ).first()
            if not n_leaders or n_pairs <= n_postings:
                return
            candidates = materialize(
                self._join(pending, large_buckets, ["shingle"], "inner").filter(
                    "id != other.id"
                )
            )
            yield (links := self._verified(candidates.filter(self._may_overlap())))
            if links.count() < n_leaders:
                return
            linked_ids = links.select(explode(array("a", "b")).alias("id")).distinct()
            pending = candidates.select(*pending.columns).join(
                never_broadcast(linked_ids), "id", "left_anti"
            )

    def _pairs_between(self, postings: DataFrame) -> DataFrame:
        """Return the candidate pairs whose postings have different ``component`` values.

        At least one set of each pair is outside its bucket's main component. It is first joined to the bucket's
        distinct (size, rest) groups, and then only to the sets in groups that can reach the required overlap.
        """
        buckets = postings.groupBy("shingle").agg(
            expr("max_by(component, struct(rest / size, id))").alias("main"),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        mixed_postings = materialize(
            self._join(postings, buckets.filter("is_mixed"), ["shingle"], "inner")
        )
        partners = mixed_postings.selectExpr(
            "shingle",
            "struct(size, rest) AS other",
            "id AS partner",
            "component AS theirs",
        )
        size_groups = partners.select("shingle", "other").distinct()
        probes = self._join(
            mixed_postings.filter("component != main"),
            size_groups,
            ["shingle"],
            "inner",
        ).filter(self._may_overlap())
        pairs = self._join(partners, probes, ["shingle", "other"], "inner")
        return pairs.filter("theirs = main OR theirs < component").selectExpr(
            "id", "struct(partner AS id) AS other"
        )

    def _verified(self, raw_pairs: DataFrame) -> DataFrame:
        """Return the pairs (``id``, ``other.id``) that pass both hash-order prefix filters and meet the threshold."""
        pairs = materialize(
            raw_pairs.selectExpr(
                "least(id, other.id) AS a", "greatest(id, other.id) AS b"
            ).distinct()
        )
        candidate_sets = bitmap_filter(
            self._sets, pairs.select(explode(array("a", "b")).alias("id"))
        )
        candidate_sets = materialize(
            candidate_sets.select(
                "id", "size", "shared", F.size("rarest").alias("n_prefix")
            ).distinct()
        )
        join = choose_join_strategy(pairs)
        min_overlap = self._least_overlap(col("of_a.size"), col("of_b.size"))

        def with_sets(df: DataFrame, *fields: str) -> DataFrame:
            set_details = never_broadcast(
                candidate_sets.selectExpr("id", f"struct(size, {', '.join(fields)})")
            )
            return join(
                join(df, set_details.toDF("a", "of_a"), ["a"]),
                set_details.toDF("b", "of_b"),
                ["b"],
            )

        def get_prefix(side: str, order: str) -> Column:
            return F.slice(
                col(side)[order],
                1,
                greatest(col(side)["n_shared"] - min_overlap + 1, lit(0)),
            )

        candidates = with_sets(
            pairs,
            "size(shared) AS n_shared",
            "slice(shared, 1, n_prefix) AS ascending",
            "slice(reverse(shared), 1, n_prefix) AS descending",
        )
        for order in ("ascending", "descending"):
            candidates = candidates.filter(
                arrays_overlap(get_prefix("of_a", order), get_prefix("of_b", order))
            )
        set_pairs = with_sets(materialize(candidates.select("a", "b")), "shared")
        overlap = F.size(array_intersect("of_a.shared", "of_b.shared"))
        similarity = overlap / (col("of_a.size") + col("of_b.size") - overlap)
        return materialize(
            set_pairs.filter(overlap >= min_overlap).select(
                "a", "b", similarity.alias("similarity")
            )
        )

    def _may_overlap(self) -> Column:
        return least("rest", "other.rest") >= self._least_overlap(
            col("size"), col("other.size")
        )

    def _least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that sets of these sizes need to meet the threshold."""
        numerator = self._threshold.numerator
        denominator = self._threshold.numerator + self._threshold.denominator
        return call_function(
            "div", (size + other_size) * numerator + denominator - 1, lit(denominator)
        ).cast("int")
