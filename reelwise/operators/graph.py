"""Graph operations on the user neighbour table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookups
from reelwise.operators.workload import BYTES_PER_SIMILARITY
from reelwise.workspace import StepCheckpointer, materialize


def build_adjacency_lists(users: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return one row per user with their neighbours' ids and similarities in rank order."""
    adjacency_lists = neighbours.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(rank, neighbour_id, sim))) AS ranked")
    )
    return users.join(adjacency_lists, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(ranked.neighbour_id, array()) AS neighbour_ids",
        "coalesce(ranked.sim, array()) AS sims",
        f"zeroifnull(array_size(ranked)) * {BYTES_PER_SIMILARITY}L AS stored_bytes",
    )


def _to_undirected_edges(neighbours: DataFrame) -> DataFrame:
    """Return one edge ``low < high`` per linked pair, with a flag for each direction."""
    return neighbours.groupBy(
        F.expr("least(user_id, neighbour_id) AS low"),
        F.expr("greatest(user_id, neighbour_id) AS high"),
    ).agg(
        F.expr("bool_or(user_id < neighbour_id) AS low_follows"),
        F.expr("bool_or(user_id > neighbour_id) AS high_follows"),
        F.expr("max(abs(sim)) AS strength"),
    )


def compute_influence(users: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute each user's out-degree, in-degree, mutual edge count and weighted in-degree."""
    endpoints = _to_undirected_edges(neighbours).selectExpr(
        "stack(2, low, low_follows, high_follows, high, high_follows, low_follows)"
        " AS (user_id, follows, is_followed)",
        "strength",
    )
    return (
        endpoints.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(follows) AS n_neighbours"),
            F.expr("count_if(is_followed) AS n_followers"),
            F.expr("count_if(follows AND is_followed) AS n_mutual"),
            F.expr("sum(IF(is_followed, strength, 0)) AS influence"),
        )
    )


def find_communities(users: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``user_id, community_id, n_members`` for the mutual-neighbour graph's components."""
    mutual_edges = (
        _to_undirected_edges(neighbours)
        .filter("low_follows AND high_follows")
        .select("high", "low")
    )
    roots = find_connected_components(mutual_edges).toDF("user_id", "root")
    members = users.join(roots, "user_id", "left").selectExpr(
        "user_id", "coalesce(root, user_id) AS community_id"
    )
    sizes = roots.groupBy(F.col("root").alias("community_id")).count()
    return join_lookups(members, community_id=sizes).selectExpr(
        "user_id", "community_id", "zeroifnull(count) + 1 AS n_members"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``high > low`` until every node points to the smallest id in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond", which shorten a path by a constant factor in each iteration.
    """
    checkpointer = StepCheckpointer(edges.sparkSession)
    with checkpointer.next():
        edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        with checkpointer.next():
            # Large star: connect each node's larger neighbours to its smallest neighbour.
            edges = join_lookups(
                edges, low=_get_min_neighbours(edges).toDF("low", "smallest")
            )
            edges = materialize(
                edges.selectExpr("high", "coalesce(smallest, low) AS low"), "edges"
            )
            # Small star: connect each node's smaller neighbours to the smallest of them.
            rewired = join_lookups(edges, high=_get_min_neighbours(edges)).selectExpr(
                "IF(low = smallest, high, low) AS high", "smallest AS low"
            )
            edges = materialize(rewired.distinct(), "edges")
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0
