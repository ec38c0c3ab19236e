"""Exact Jaccard self-join on word shingles, using set relations to avoid redundant computation.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

1. Deduplicate identical sets. Group sets that are likely to be very similar into a *family* of
   bounded size, stored as one pivot set plus deltas for the others.
2. Build an inverted index on each set's prefix (its rarest shingles). Probe the posting lists
   block by block to generate candidate pairs of families.
3. For each candidate pair, and within each family, intersect only the pivots. Derive all other
   overlaps from that intersection and the deltas.

Shingle order and family assignment affect only performance. Long posting lists are probed in
tiles and large groups are split into families, which bounds the data per task. Links (edges of the
similarity graph) are counted and reduced to a spanning forest in the task that finds them, so the
full edge list is never materialized.

Counting links requires comparing every pair of families in a group of near duplicates. Finding
the groups does not: a very large group is first linked along a tree of its families, and sets
that end up in the same *cluster* are not compared again.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from reviewlens.execution import release
from reviewlens.llm.corpus import (
    prepare_for_text_kernels,
    filter_most_frequent,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
    sanitize_text,
)
from reviewlens.llm.kernels import set_relations, shingles
from reviewlens.llm.kernels.arrays import to_list_array
from reviewlens.operators.components import connected_components
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import add_row_numbers

WIDTH, THRESHOLD = 5, 0.8

# Maximum frequent shingles to broadcast and sort last. Any others just lengthen the posting lists.
MAX_FREQUENT = 2**22
# Entries per posting list tile.
TILE_ENTRIES = 4_096
# Approximate limits per family. The shingle limit means fewer sets when the sets are large.
FAMILY_SETS, FAMILY_SHINGLES = 512, 2**20
# Above this many families per anchor, linking them along a tree first is worth a second pass.
LEADING_FAMILIES = 32

_MIN_FREQUENT = 8
_FAMILY = "pivot ARRAY<LONG>, ids ARRAY<BINARY>, n_copies ARRAY<LONG>, changes ARRAY<ARRAY<LONG>>"


def find_similarity_groups(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns each row's ``key``, ``n_shingles`` and ``component``, the minimum key in its connected
    component (including its own). With ``count_links``, also returns ``n_links``, the number of
    other rows it is directly linked to.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A document's set contains
    its distinct ``width``-word shingles, compared by 64-bit hash; a shorter text is one shingle.
    Two documents are linked if their similarity, computed without rounding, is at least
    ``threshold``.

    Null or blank text has an empty set and no links. Every row is a document, even if its key is
    null or duplicated, and a null key is never the minimum. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be 1 or more, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = prepare_for_text_kernels(
        docs.select(key, sanitize_text(text)).toDF("key", "text")
    )
    texts = texts.withColumn("origin", unhex(md5("text")))

    def verify_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
        return _links(
            pairs, _build_family_sets(texts, members, pairs, width), exact_threshold
        )

    signatures = _compute_signatures(texts, width, exact_threshold)
    doc_sets = materialize_and_clean_shuffle(signatures.select("key", "size", "set_id"))
    sets = _deduplicate_sets(signatures)
    release(signatures)
    members = _assign_families(sets.withColumn("cluster", lit(None).cast("long")))
    if count_links or members.filter(col("part") >= LEADING_FAMILIES).isEmpty():
        links = verify_pairs(
            members, _generate_candidate_pairs(members, exact_threshold)
        )
    else:
        links = _find_spanning_edges(members, exact_threshold, verify_pairs)
    groups = _assign_components(sets, links)
    release(sets, links)
    result = join_lookup(doc_sets, groups, "set_id").select(
        "key",
        col("size").alias("n_shingles"),
        coalesce("component", "key").alias("component"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest key in each group from `find_similarity_groups`.

    All columns are preserved. Null keys sort last, and ties are broken by a digest of the text.
    Each blank document forms its own group. Among rows with the same key and text, an arbitrary
    one is kept.
    """
    fields = {
        "missing": isnull(key),
        "id": col(key),
        "text": unhex(md5(sanitize_text(text))),
    }
    composite_key = struct(*(field.alias(name) for name, field in fields.items()))
    groups = find_similarity_groups(
        docs, width, threshold, composite_key, text, count_links=False
    )
    duplicate_keys = groups.filter(col("key") != col("component")).select(
        _digest_join_key("key").alias("key")
    )
    distinct_docs = pack_columns(
        docs, key=_digest_join_key(composite_key)
    ).dropDuplicates(["key"])
    return unpack_columns(
        distinct_docs.join(
            materialize_and_clean_shuffle(duplicate_keys.distinct()), "key", "left_anti"
        )
    )


def _digest_join_key(composite_key: Column | str) -> Column:
    """Hash a struct into a join key. Joining on the struct would cast it and reshuffle the text."""
    return unhex(md5(to_json(composite_key)))


def _compute_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's ``set_id``, ``size``, ``anchor`` and ``prefix``.

    An initial pass determines the global shingle order.
    """
    count_shingles = partial(shingles.crowding, width=width, threshold=threshold)
    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle LONG, n LONG"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = materialize_and_clean_shuffle(counts.filter(col("n") >= _MIN_FREQUENT))
    most_frequent = filter_most_frequent(frequent, MAX_FREQUENT).toArrow()
    order = texts.sparkSession.sparkContext.broadcast(
        shingles.ShingleOrder(most_frequent)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        signature_columns = order.value.describe(
            shingles.build_shingle_sets(batch["text"], width), threshold
        )
        return pa.record_batch(
            {"key": batch["key"], "origin": batch["origin"], **signature_columns}
        )

    schema = (
        f"key {texts.dtypes[0][1]}, origin BINARY, "
        "set_id BINARY, size LONG, anchor LONG, prefix ARRAY<LONG>"
    )
    signatures = materialize_and_clean_shuffle(
        texts.mapInArrow(partial(map, compute_batch_signatures), schema)
    )
    order.destroy()
    release(frequent)
    return signatures


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per non-empty set, with ``n_copies``, minimum ``key`` and a text digest."""
    grouped = signatures.filter("size > 0").groupBy(
        "set_id", "size", "anchor", "prefix"
    )
    min_exprs = (F.min(name).alias(name) for name in ("key", "origin"))
    return materialize_and_clean_shuffle(
        grouped.agg(count("*").alias("n_copies"), *min_exprs)
    )


def _assign_families(sets: DataFrame) -> DataFrame:
    """Assign each set a ``family`` by anchor, salting skewed anchors with a ``part`` number."""
    load = count("*") / FAMILY_SETS + F.sum("size") / FAMILY_SHINGLES
    skewed_anchors = (
        sets.groupBy("anchor").agg(ceil(load).alias("n_parts")).filter("n_parts > 1")
    )
    return (
        join_lookup(sets, materialize_and_clean_shuffle(skewed_anchors), "anchor")
        .withColumn("part", pmod(xxhash64("set_id"), coalesce("n_parts", lit(1))))
        .withColumn("family", xxhash64("anchor", "part"))
        .drop("n_parts")
    )


def _find_spanning_edges(
    members: DataFrame,
    threshold: Fraction,
    verify_pairs: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find links that span every component, without comparing all families in very large ones.

    The first pass joins the leading families of all anchors and compares each remaining family
    with its parent in a binary tree. The second pass joins all sets, skipping pairs that are
    already in the same cluster.
    """
    is_leading = col("part") < LEADING_FAMILIES
    partners = array(xxhash64("anchor", shiftright("part", 1)), lit(None))
    tree_pairs = (
        members.filter(~is_leading)
        .select("family", explode(partners))
        .toDF("a", "b")
        .distinct()
    )
    leading_pairs = _generate_candidate_pairs(members.filter(is_leading), threshold)
    first_pass_links = verify_pairs(
        members, materialize_and_clean_shuffle(leading_pairs.unionByName(tree_pairs))
    )

    components = connected_components(
        first_pass_links.select("set_id", "root").toDF("a", "b")
    )
    large_components = (
        components.groupBy("component").count().filter(col("count") > FAMILY_SETS)
    )
    ranked_components = add_row_numbers(
        large_components, ["count", "component"], "cluster"
    )
    clusters = join_lookup(components, ranked_components, "component", "inner").select(
        "node", "cluster"
    )
    clustered = materialize_and_clean_shuffle(
        members.drop("cluster")
        .join(clusters.toDF("set_id", "cluster"), "set_id", "left")
        .withColumn("anchor", coalesce("cluster", "anchor"))
    )
    regrouped = _assign_families(clustered)
    second_pass_links = verify_pairs(
        regrouped, _generate_candidate_pairs(regrouped, threshold)
    )
    links = materialize_and_clean_shuffle(
        first_pass_links.unionByName(second_pass_links)
    )
    release(leading_pairs, first_pass_links, components, clustered, second_pass_links)
    return links


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate family pairs (``a``, ``b``). A null ``b`` means compare within ``a``."""
    entries = _build_prefix_index(members)
    probe = partial(set_relations.probe_lists, threshold=threshold)
    cross_pairs = (
        _generate_tile_pairs(entries).mapInArrow(probe, "a LONG, b LONG").distinct()
    )
    unclustered_counts = (
        members.filter(isnull("cluster")).groupBy(col("family").alias("a")).count()
    )
    self_pairs = unclustered_counts.filter("count > 1").drop("count")
    pairs = materialize_and_clean_shuffle(
        cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    )
    release(entries)
    return pairs


def _build_prefix_index(members: DataFrame) -> DataFrame:
    """Index the minimum ``position`` of each prefix ``shingle`` per ``family`` and set ``size``.

    A set's ``side`` is its cluster, or its family if unclustered. Nearly all posting lists have a
    single side; these yield no candidates and are pruned. Entries from the largest cluster in a
    list are flagged as ``settled``.
    """
    side = coalesce("cluster", "family").alias("side")
    exploded_prefix = posexplode("prefix").alias("position", "shingle")
    entries = members.select("family", "cluster", side, "size", exploded_prefix)
    shingle_stats = entries.groupBy("shingle").agg(
        F.max("cluster").alias("largest"),
        (F.min("side") < F.max("side")).alias("mixed"),
    )
    shared_shingles = materialize_and_clean_shuffle(
        shingle_stats.filter("mixed").drop("mixed")
    )
    is_settled = coalesce(col("cluster") == col("largest"), lit(False)).alias("settled")
    grouped = entries.join(shared_shingles, "shingle").groupBy(
        "shingle", "family", "side", is_settled, "size"
    )
    prefix_index = materialize_and_clean_shuffle(
        grouped.agg(F.min("position").alias("position"))
    )
    release(shared_shingles)
    return prefix_index


def _generate_tile_pairs(entries: DataFrame) -> DataFrame:
    """Collect the ``entries`` of each pair of tiles in a posting list, unless both are settled."""
    is_settled, n_open, n_settled = map(col, ("settled", "n_open", "n_settled"))
    tile_counts = entries.groupBy("shingle").agg(
        ceil(count_if(~is_settled) / TILE_ENTRIES).alias("n_open"),
        ceil(count_if(is_settled) / TILE_ENTRIES).alias("n_settled"),
    )
    tile_id = when(is_settled, n_open + pmod("family", n_settled)).otherwise(
        pmod("family", n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        join_lookup(
            entries,
            materialize_and_clean_shuffle(tile_counts.filter(n_open + n_settled > 1)),
            "shingle",
        )
        .fillna({"n_open": 1, "n_settled": 0})
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .groupBy(xxhash64("shingle", sort_array(array(tile_id, "partner"))))
        .agg(
            collect_list(struct("size", "position", "family", "side")).alias("entries")
        )
        .select("entries")
    )


def _build_family_sets(
    texts: DataFrame, members: DataFrame, pairs: DataFrame, width: int
) -> DataFrame:
    """Build delta-encoded ``sets`` for the families in ``pairs``, reshingling only their texts."""
    candidate_families = materialize_and_clean_shuffle(
        pairs.select(explode(array("a", "b")).alias("family")).distinct()
    )
    candidate_members = members.join(candidate_families, "family").select(
        "origin", "family", "set_id", "n_copies"
    )

    @arrow_udf("array<long>")
    def shingle_sets(batch: pa.Array) -> pa.Array:
        return to_list_array(shingles.build_shingle_sets(batch, width))

    member = struct("set_id", "n_copies", shingle_sets("text").alias("shingles"))
    families = materialize_and_clean_shuffle(
        texts.join(candidate_members, "origin")
        .groupBy("family", "set_id", "n_copies")
        .agg(first("text").alias("text"))
        .select("family", member.alias("member"))
        .groupBy("family")
        .agg(collect_list("member").alias("members"))
        .mapInArrow(
            set_relations.as_differences, f"family LONG, sets STRUCT<{_FAMILY}>"
        )
    )
    release(candidate_families)
    return families


def _links(pairs: DataFrame, families: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify each candidate pair, returning ``n_links`` and a component ``root`` per ``set_id``."""
    left = families.toDF("a", "left")
    right = families.toDF("b", "right")
    self_pairs = pairs.filter(isnull("b")).join(left, "a")
    cross_pairs = pairs.join(left, "a").join(right, "b")
    candidates = cross_pairs.unionByName(self_pairs, allowMissingColumns=True).select(
        "left", "right"
    )
    find_links = partial(set_relations.link_families, threshold=threshold)
    links = materialize_and_clean_shuffle(
        candidates.mapInArrow(find_links, "set_id BINARY, root BINARY, n_links LONG")
    )
    release(pairs, families)
    return links


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component`` and ``n_links`` of each set that has a link or a duplicate."""
    components = connected_components(links.select("set_id", "root").toDF("a", "b"))
    combined = (
        sets.select("set_id", "key", (col("n_copies") - 1).alias("n_links"))
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(components.toDF("set_id", "tree"), allowMissingColumns=True)
    )
    totals = combined.groupBy("set_id").agg(
        F.min("key").alias("key"),
        F.sum("n_links").alias("n_links"),
        coalesce(F.min("tree"), "set_id").alias("tree"),
    )
    linked_sets = materialize_and_clean_shuffle(totals.filter("n_links > 0"))
    min_keys = materialize_and_clean_shuffle(
        linked_sets.groupBy("tree").agg(F.min("key").alias("component"))
    )
    groups = materialize_and_clean_shuffle(
        join_lookup(linked_sets, min_keys, "tree").select(
            "set_id", "component", "n_links"
        )
    )
    release(components, linked_sets, min_keys)
    return groups
