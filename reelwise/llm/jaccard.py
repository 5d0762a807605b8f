"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Count shingles across the corpus and rank each document's shingles by rarity.
2. Deduplicate identical shingle sets into one *node*, so exact duplicates add no further cost.
3. For each shingle in a shortest prefix, choose one node containing it as the *leader*. Nodes
   containing any of a leader's shingles form a candidate *block*, and any two linked nodes share a
   block. Each set is therefore shuffled once per leader, rather than per shingle or per candidate.
4. Split blocks into *strips* of bounded size. A task compares one pair of strips (a *tile*) at a
   time and returns one row per node, never the individual pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.llm.prefixes import TILE_LINKS_SCHEMA, SimilarityConfig
from reelwise.operators.graph import find_connected_components
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import top_n
from reelwise.sizing import get_shuffle_partitions
from reelwise.workspace import materialize, materialize_with_metrics

SETS_PER_STRIP = 128
SHINGLES_PER_STRIP = 500_000


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each ``doc_id, text`` row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    becomes a single shingle of all its words. Null texts and texts without words have no links.
    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all of those ids are null. Duplicate rows are linked like any other matching texts,
    but sharing an id alone does not link rows. Shingles are compared by 64-bit hash.

    Counting links requires verifying each one, which is quadratic in the size of a near-duplicate
    group, though evenly distributed across the cluster. ``near_duplicate_groups`` omits the count
    and avoids this cost.
    """
    return _group_similar_documents(docs, config, count_links=True).drop(
        *tasks.ROW_KEY, "is_first"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute ``similarity_join`` without ``n_links``, skipping pairs known to be connected."""
    grouped = _group_similar_documents(docs, config, count_links=False)
    return grouped.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Each text without words forms its own group. Rows with the same id and text are deduplicated,
    and ties between equal ids are broken by a hash of the row.
    """
    duplicates = _group_similar_documents(docs, config, count_links=False).filter(
        "NOT is_first"
    )
    tiebreak_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    unique_docs = top_n(
        tasks.with_row_key(docs).drop("text"), tasks.ROW_KEY, [tiebreak_hash], 1
    )
    keys_to_drop = duplicates.select(*tasks.ROW_KEY).distinct()
    return unique_docs.join(keys_to_drop, list(tasks.ROW_KEY), "left_anti").select(
        "row.*"
    )


def _group_similar_documents(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    with tasks.releasing_shuffles(docs.sparkSession):
        shingle_sets = materialize(
            config.ranked_sets(tasks.with_row_key(docs)), "shingle-sets"
        )
        nodes = materialize(_deduplicate_sets(shingle_sets), "distinct-sets")
        members = materialize(
            _build_candidate_blocks(nodes, config.percent), "neighbourhoods"
        )
        if count_links:
            tiles = _build_all_pairs_tiles(members.withColumn("is_core", F.lit(False)))
            links = _find_links(tiles, nodes, config)
            roots = _find_roots(links)
        else:
            links = _find_links(_build_tree_tiles(members), nodes, config)
            roots = _link_non_core_members(_find_roots(links), members, nodes, config)
        components = materialize(
            _summarize_components(nodes, roots, links), "set-groups"
        )
    return lookup_join(shingle_sets.drop("shared"), components, "digest").selectExpr(
        *tasks.ROW_KEY,
        "doc_id",
        "size AS n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
        "head IS NULL OR (head.id = id AND head.text_key = text_key) AS is_first",
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Create one node per distinct set that could match, with its first document as ``head``.

    The top byte of the node id is the percentage of shingles unique to the document. The smallest
    id in a near-duplicate group is thus a typical member, whose prefix overlaps most of the others.
    """
    set_columns = [
        F.any_value(name).alias(name)
        for name in ("size", "n_matches", "n_probed", "shared")
    ]
    first_doc = F.expr(
        "min(struct(id, doc_id IS NULL AS is_missing, text_key, doc_id)) AS head"
    )
    unique_percent = "100 * (size - array_size(shared)) DIV size"
    return (
        shingle_sets.filter("n_probed > 0")
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("n_copies"), *set_columns)
        .selectExpr(
            "*",
            f"shiftleft({unique_percent}, 56) | monotonically_increasing_id() AS node",
        )
    )


def _build_candidate_blocks(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return a row per node and leader, with the node's shingles under this and smaller leaders.

    A pair that shares several blocks is evaluated under the smallest leader. A shingle is pruned
    from a node if the remaining suffix is too short to match even the smallest set containing it.
    ``load`` is the number of slots the node occupies in a strip: one, or more for a long text.
    """
    probes = nodes.selectExpr(
        "node",
        "size",
        "bigint(array_size(shared)) AS n_shared",
        "slice(shared, 1, int(n_probed)) AS prefix",
    ).selectExpr("node", "size", "n_shared", "posexplode(prefix) AS (place, shingle)")
    shingle_stats = probes.groupBy("shingle").agg(
        F.min("node").alias("leader"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n"),
    )
    leaders = materialize(shingle_stats.filter("n > 1").drop("n"), "leaders")
    return (
        lookup_join(probes, leaders, "shingle", how="inner")
        .filter(
            f"{100 + threshold_pct} * (n_shared - place) >= {threshold_pct} * (size + least_size)"
        )
        .groupBy("node", "size")
        .agg(F.expr("collect_list(struct(leader, shingle)) AS led"))
        .selectExpr("*", "explode(array_distinct(led.leader)) AS leader")
        .selectExpr(
            "leader",
            "node",
            f"ceil({SETS_PER_STRIP} * least(size / {SHINGLES_PER_STRIP}, 1)) AS load",
            "filter(led, each -> each.leader = leader).shingle AS led_here",
            "filter(led, each -> each.leader < leader).shingle AS led_before",
        )
    )


def _strip_count_sql(condition: str) -> str:
    """Return SQL for the number of strips needed by the members that satisfy ``condition``."""
    return f"ceil(sum(IF({condition}, load, 0)) / {SETS_PER_STRIP})"


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Assign members to a binary tree of strips, each paired with itself, parent and children."""
    strip_counts = members.groupBy("leader").agg(
        F.expr(f"{_strip_count_sql('true')} AS n_strips")
    )
    paired_strips = (
        "array_distinct(array(strip, strip DIV 2, 2 * strip, 2 * strip + 1))"
    )
    return (
        lookup_join(members, materialize(strip_counts, "strip-counts"), "leader")
        .withColumn("strip", F.expr("pmod(xxhash64(leader, node), n_strips)"))
        .withColumn(
            "facing", F.expr(f"filter({paired_strips}, other -> other < n_strips)")
        )
    )


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign members to strips that cover all pairs, except those where both are ``is_core``."""
    strip_counts = members.groupBy("leader").agg(
        F.expr(f"{_strip_count_sql('NOT is_core')} AS n_stray"),
        F.expr(f"{_strip_count_sql('is_core')} AS n_core"),
    )
    strip_counts = materialize(strip_counts.filter("n_stray > 0"), "strip-counts")
    member_hash = "xxhash64(leader, node)"
    return lookup_join(members, strip_counts, "leader", how="inner").selectExpr(
        "*",
        f"IF(is_core, n_stray + pmod({member_hash}, n_core), pmod({member_hash}, n_stray)) AS strip",
        "sequence(0L, n_stray + IF(is_core, 0, n_core) - 1) AS facing",
    )


def _find_links(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each ``strip`` of members with the strips listed in its ``facing`` column."""
    tile_key = ["task", "leader", "low", "high"]
    n_tasks = get_shuffle_partitions(nodes.sparkSession)
    # Assign a block's tiles to tasks round-robin to avoid skew from hash collisions.
    partition_id = f"int(pmod(hash(leader) + high * (high + 1) DIV 2 + low, {n_tasks}))"
    tile_members = (
        members.select("leader", "node", "led_here", "led_before", "strip", "facing")
        .join(nodes.drop("digest", "head"), "node")
        .withColumn("facing", F.explode("facing"))
        .withColumns(
            {"low": F.least("strip", "facing"), "high": F.greatest("strip", "facing")}
        )
        .withColumn("task", F.expr(partition_id))
        .repartitionById(n_tasks, "task")
    )
    return materialize(
        tasks.map_groups(tile_members, tile_key, config.compare, TILE_LINKS_SCHEMA),
        "links",
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each node that is connected to a smaller node."""
    edges = (
        links.filter("node > root").selectExpr("node AS high", "root AS low").distinct()
    )
    return find_connected_components(edges).toDF("node", "root")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _link_non_core_members(
    roots: DataFrame, members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Complete the partial ``roots`` computed from the tree tiles.

    At this point, most members of a large block belong to one component, its core. Links within the
    core cannot change the result, so only non-core members are compared with the whole block.
    """
    members_with_roots = _with_roots(members, roots)
    component_loads = members_with_roots.groupBy("leader", "root").agg(
        F.sum("load").alias("load")
    )
    cores = component_loads.groupBy("leader").agg(
        F.expr("max_by(root, load) AS core"),
        F.expr(f"count(*) > 1 AND sum(load) > {SETS_PER_STRIP} AS is_open"),
    )
    cores, metrics = materialize_with_metrics(
        cores.filter("is_open"), "cores", n="count(*)"
    )
    if not metrics["n"]:
        return roots
    members_with_cores = lookup_join(
        members_with_roots, cores, "leader", how="inner", distributed_like=members
    )
    unresolved = materialize(
        members_with_cores.withColumn("is_core", F.expr("root = core")), "unsettled"
    )
    links = _find_links(_build_all_pairs_tiles(unresolved), nodes, config)
    return _find_roots(roots.union(links.select("node", "root")))


def _summarize_components(
    nodes: DataFrame, roots: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each node's ``digest``, its component's ``head`` and its per-document ``n_links``."""
    nodes_with_roots = _with_roots(
        nodes.select("node", "digest", "head", "n_copies"), roots
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    node_stats = materialize(
        nodes_with_roots.join(link_counts, "node", "left"), "rooted-sets"
    )
    first_docs = node_stats.groupBy("root").agg(F.min("head").alias("head"))
    return lookup_join(
        node_stats.drop("head"), materialize(first_docs, "heads"), "root"
    ).selectExpr("digest", "head", "n_copies - 1 + zeroifnull(n_others) AS n_links")
