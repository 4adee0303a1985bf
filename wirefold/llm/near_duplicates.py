"""An exact Jaccard self-join of documents on their word shingles, by token-combination prefixes.

1. Texts with equal sets become one node, so copies are never compared.
2. A screen on extended prefixes sets aside the nodes with too many tokens of their own, which are most of them.
3. The rest are indexed by their rarest tokens: rare ones alone, frequent ones in pairs or triples.
4. Nodes that share a signature and are within each other's reach are verified on their whole sets.

No step samples or caps anything, so results are exact but for collisions of 64-bit hashes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.llm.shingles import POSTING_SCHEMA, Similarity
from wirefold.llm.tables import (
    ScratchTables,
    scratch_tables,
    materialize,
    unique_column_name,
)
from wirefold.llm.texts import with_text_analysis
from wirefold.operators.columns import alias_columns, named_struct, sum_or_zero
from wirefold.operators.graphs import connected_components
from wirefold.operators.joins import (
    broadcast_if_small,
    join_summary,
    prepare_lookup_table,
    estimate_row_bytes,
)

_POSTINGS_PER_SHARD = 256
# Another pass of comparisons with hubs is worth its jobs while more pairs than this are open per posting.
_OPEN_PAIRS_PER_POSTING = 32


class _SimilarityIndex(NamedTuple):
    """Every document's ``node``, and the ``sets`` and ``postings`` of the nodes that passed the screen."""

    members: DataFrame
    sets: DataFrame
    postings: DataFrame
    posting_count: int


def _prefilter_candidates(
    docs: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Each document's node and set size, and the id of one document of every node that may have a partner."""
    columns = "node long, n_shingles long, spare long, prefix array<long>"
    with scratch_tables(docs.sparkSession) as briefly:
        prefixes = briefly.keep(
            with_text_analysis(docs, similarity.extended_prefixes, columns).drop("text")
        )
        own_tokens = (
            prefixes.select("node", F.explode("prefix").alias("token"))
            .groupBy("token")
            .agg(*alias_columns(node=F.min("node"), last=F.max("node")))
            .filter("node = last")
            .groupBy("node")
            .count()
        )
        nodes = (
            prefixes.filter("n_shingles > 0")
            .groupBy("node", "spare")
            .agg(F.min("doc_id").alias("suspect"))
        )
        suspects = (
            nodes.join(own_tokens, "node", "left")
            .filter("coalesce(count, 0) <= spare")
            .select("suspect")
        )
        return (
            scratch.keep(prefixes.select("doc_id", "node", "n_shingles")),
            broadcast_if_small(
                *scratch.keep_measured(
                    suspects, F.sum(estimate_row_bytes(suspects.schema))
                )
            ),
        )


def _build_index(
    docs: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> _SimilarityIndex:
    docs = docs.select("doc_id", "text")
    members, suspects = _prefilter_candidates(docs, similarity, scratch)
    texts = docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "semi")
    sets = with_text_analysis(
        texts, similarity.sets, "node long, size long, tokens array<long>"
    )
    sets = scratch.keep(sets.select("node", "size", "tokens").dropDuplicates(["node"]))

    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    postings = (
        join_summary(
            tokens, tokens.groupBy("token").count().filter("count > 1"), ["token"]
        )
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.collect_list(F.struct("token", "count")).alias("shared"))
        .filter(F.size("shared") >= F.col("size") * similarity.percent / 100)
        .mapInArrow(similarity.postings, POSTING_SCHEMA)
    )
    return _SimilarityIndex(
        members, sets, *scratch.keep_measured(postings, F.count("*"))
    )


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one["size"] <= other["reach"]) & (other["size"] <= one["reach"])


def _distinct_candidate_pairs(rows: DataFrame, one: Column, other: Column) -> DataFrame:
    nodes = one["node"], other["node"]
    possible = rows.filter(
        (one["label"] != other["label"]) & _passes_size_filter(one, other)
    )
    return possible.select(
        *alias_columns(high=F.greatest(*nodes), low=F.least(*nodes))
    ).distinct()


def _posting_struct() -> Column:
    return F.struct("node", "label", "size", "reach")


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    """Each posting with its signature's hub: the node that lacks the fewest rarer tokens, and so is most central."""
    hub = F.max(
        named_struct(
            centrality=F.col("reach") / F.col("size"), posting=_posting_struct()
        )
    )["posting"]
    hubs = (
        postings.groupBy("signature")
        .agg(*alias_columns(hub=hub, count=F.count("*")))
        .filter("count > 1")
    )
    return _distinct_candidate_pairs(
        join_summary(postings, hubs, ["signature"]), _posting_struct(), F.col("hub")
    )


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """The postings that may still link two labels, with their signature's ``main`` label and its ``crowd``."""
    bounds = alias_columns(size=F.min("size"), reach=F.max("reach"))
    signatures = (
        postings.groupBy("signature", "label")
        .agg(*bounds, F.count("*").alias("count"))
        .groupBy("signature")
        .agg(
            *bounds,
            *alias_columns(
                main=F.max(F.struct("count", "label")), crowd=F.sum("count")
            ),
        )
        .filter("main.count < crowd")
        .select(
            "signature",
            "crowd",
            *alias_columns(main="main.label", best=F.struct("size", "reach")),
        )
    )
    joined = join_summary(postings, signatures, ["signature"])
    return joined.filter(_passes_size_filter(_posting_struct(), F.col("best"))).drop(
        "best"
    )


def _find_cross_label_pairs(contested: DataFrame) -> DataFrame:
    """All pairs of postings with different labels. A crowded signature is dealt over several tasks."""
    shards = F.floor(F.col("crowd") / _POSTINGS_PER_SHARD) + 1
    each_shard = F.explode(F.sequence(F.lit(0), shards - 1))
    probes = contested.filter("label != main").select(
        "signature", "main", *alias_columns(one=_posting_struct(), shard=each_shard)
    )
    others = contested.select(
        "signature",
        *alias_columns(other=_posting_struct(), shard=F.pmod("node", shards)),
    )
    met = probes.join(others, ["signature", "shard"]).filter(
        "other.label = main OR one.label < other.label"
    )
    return _distinct_candidate_pairs(met, F.col("one"), F.col("other"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar, with the number of tokens that they have in ``common`` and in ``total``."""
    for end in ("high", "low"):
        pairs = pairs.join(sets.toDF(end, f"{end}_size", f"{end}_tokens"), end)
    # The generator keeps the filter from intersecting the sets again.
    common = F.explode(
        F.array(F.size(F.array_intersect("high_tokens", "low_tokens")).cast("long"))
    )
    counted = pairs.withColumn("common", common).withColumn(
        "total", F.expr("high_size + low_size - common")
    )
    return counted.filter(100 * F.col("common") >= percent * F.col("total")).select(
        "high", "low", "common", "total"
    )


def _with_component_labels(rows: DataFrame, stars: DataFrame) -> DataFrame:
    """Label each row with the least node that its own is connected to."""
    joined = rows.join(
        stars.select(*alias_columns(node="high", label="low")), "node", "left"
    )
    return joined.withColumn("label", F.coalesce("label", "node"))


def _find_connected_components(
    index: _SimilarityIndex, percent: int, scratch: ScratchTables
) -> DataFrame:
    """Links from each linked node to the least of its component.

    Comparing postings with hubs joins up a crowd of near copies in linear work. Of all other candidates, only those
    between different components can still change the answer, and every one of these is verified.
    """

    def merged(pairs: DataFrame, stars: DataFrame) -> tuple[DataFrame, int]:
        links, found = scratch.keep_measured(
            _verified(pairs, index.sets, percent).select("high", "low"), F.count("*")
        )
        return connected_components(links.union(stars)) if found else stars, found

    stars = index.postings.select(*alias_columns(high="node", low="node")).limit(0)
    unsettled = index.postings.withColumn("label", F.col("node"))
    while True:
        stars, found = merged(_pair_with_hubs(unsettled), stars)
        contested, open_pairs = scratch.keep_measured(
            _find_unresolved_postings(_with_component_labels(index.postings, stars)),
            sum_or_zero(F.expr("if(label != main, double(crowd), 0)")),
        )
        if not found or open_pairs <= _OPEN_PAIRS_PER_POSTING * index.posting_count:
            return merged(_find_cross_label_pairs(contested), stars)[0]
        unsettled = contested.filter("label != main")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the least id that chains of similar texts reach.

    A text that is null or has no word has no shingles and is a group of its own. Every row is judged by its own
    text and returned, even if its id is repeated or null; a null id names a group only if it has no other.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        index = _build_index(docs, similarity, scratch)
        members = _with_component_labels(
            index.members,
            _find_connected_components(index, similarity.percent, scratch),
        )
        firsts = members.groupBy("label").agg(F.min("doc_id").alias("first"))
        component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
            F.col("doc_id")
        )
        named_members = join_summary(members, firsts, ["label"])
        return materialize(
            named_members.select(
                "doc_id", "n_shingles", component.alias("component_id")
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Every link between two different sets: ``first_id``, ``second_id`` and their ``jaccard`` index.

    A set is represented by the least id of the documents that have it. The result is quadratic in the size of a
    group of near copies, so prefer :func:`near_duplicate_groups` unless the links themselves matter.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        index = _build_index(docs, similarity, scratch)
        contested = scratch.keep(
            _find_unresolved_postings(index.postings.withColumn("label", F.col("node")))
        )
        links = _verified(
            _find_cross_label_pairs(contested), index.sets, similarity.percent
        )
        firsts = index.members.groupBy("node").agg(F.min("doc_id"))
        for end in ("high", "low"):
            links = join_summary(links, firsts.toDF(end, f"{end}_id"), [end])
        ids = ("high_id", "low_id")
        jaccard = F.col("common") / F.col("total")
        return materialize(
            links.select(
                *alias_columns(
                    first_id=F.least(*ids), second_id=F.greatest(*ids), jaccard=jaccard
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the least id of each group, with all its columns.

    Rows that share an id are one document, which stays whole if any of its texts leads a group.
    """
    kept = unique_column_name(docs, "kept")
    firsts = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id <=> component_id")
        .select("doc_id")
        .toDF(kept)
    )
    return docs.join(
        prepare_lookup_table(firsts), F.col("doc_id").eqNullSafe(F.col(kept)), "semi"
    )
