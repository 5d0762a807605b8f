"""Find the neighbour ratings (votes) for each requested user and movie."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS
from reelwise.operators.joins import (
    hash_join,
    prune_to_requested_keys,
    semi_join,
    anti_join,
    bitmap_prefilter,
)
from reelwise.operators.nearest import TopKQuery, best_matches
from reelwise.operators.products import MAX_ENTRIES_IN_ONE_TASK, VectorJoin
from reelwise.operators.seating import (
    BENCH,
    BENCHES_PER_TASK,
    LocalityPartitioner,
    colocate_by_bucket,
    get_keys_with_bucket,
)
from reelwise.operators.tiles import TiledJoin, tiled_join
from reelwise.sizing import estimate_sort_tasks
from reelwise.workspace import materialize


def to_neighbour_votes(scored_ratings: DataFrame) -> DataFrame:
    """Project scored ratings to the vote schema: ``neighbour_id, movie_id, deviation``."""
    return scored_ratings.selectExpr("user_id AS neighbour_id", "movie_id", "deviation")


def get_votes_via_raters(
    requests: DataFrame,
    votes: DataFrame,
    links: DataFrame,
    seating: LocalityPartitioner,
) -> DataFrame:
    """Find votes by intersecting each requested movie's raters with the user's neighbours.

    ``requests`` has distinct ``user_id, movie_id`` rows, and ``links`` is a materialized table with
    one row per ``user_id, neighbour_id``. The result has the columns of all three inputs.

    Only suitable for movies with few raters. Raters and links are collected into arrays, which
    are shuffled once per bucket rather than once per request.
    """
    n_tasks = max(estimate_sort_tasks(votes), estimate_sort_tasks(links))

    def collect_by_key(
        df: DataFrame, key: str, prefix: str
    ) -> tuple[DataFrame, list[str]]:
        value_cols = [name for name in df.columns if name != key]
        grouped = (
            bitmap_prefilter(df, requests, key).repartition(n_tasks, key).groupBy(key)
        )
        arrays = grouped.agg(F.collect_list(F.struct(*value_cols)).alias("list"))
        return arrays.selectExpr(
            key, *[f"list.{name} AS {prefix}_{name}" for name in value_cols]
        ), [key]

    bucketed_requests = _partition_requests(requests, seating, n_tasks)
    rater_arrays = collect_by_key(votes, "movie_id", "rater")
    link_arrays = collect_by_key(links, "user_id", "link")
    link_cols = [
        name for name in links.columns if name not in ("user_id", "neighbour_id")
    ]
    matched_neighbour = F.explode(
        F.array_intersect("link_neighbour_id", "rater_neighbour_id")
    )
    return (
        colocate_by_bucket(bucketed_requests, n_tasks, rater_arrays, link_arrays)
        .withColumn("neighbour_id", matched_neighbour)
        .withColumn(
            "place", F.expr("array_position(link_neighbour_id, neighbour_id) - 1")
        )
        .selectExpr(
            *requests.columns,
            "neighbour_id",
            "rater_deviation[array_position(rater_neighbour_id, neighbour_id) - 1] AS deviation",
            *[f"link_{name}[place] AS {name}" for name in link_cols],
        )
    )


def _partition_requests(
    requests: DataFrame, seating: LocalityPartitioner, n_tasks: int
) -> DataFrame:
    """Bucket ``requests`` by user, or by movie hash for users with enough rows to cause skew."""
    movie_bucket = F.pmod(F.xxhash64("movie_id"), F.lit(n_tasks * BENCHES_PER_TASK))
    skewed_users = (
        requests.groupBy("user_id").count().filter(f"count > {MAX_ENTRIES_IN_ONE_TASK}")
    )
    skewed_users = materialize(skewed_users.select("user_id"), "ids")
    bucketed_requests = seating.seated(
        anti_join(requests, skewed_users), "user_id", n_tasks
    )
    return bucketed_requests.unionByName(
        semi_join(requests, skewed_users).withColumn(BENCH, movie_bucket)
    )


def get_votes_via_links(
    requests: DataFrame, votes: DataFrame, links: DataFrame
) -> DataFrame:
    """Find votes by joining through each user's neighbour links. Suits movies with many raters."""
    requested_links = bitmap_prefilter(links, requests, "user_id")
    requested_votes = semi_join(votes, requests.select("movie_id"))
    return hash_join(
        tiled_join(requests, requested_links, "user_id"),
        requested_votes,
        ["neighbour_id", "movie_id"],
    )


def get_votes_during_search(
    requests: DataFrame, votes: DataFrame, search: VectorJoin, query: TopKQuery
) -> DataFrame:
    """Find votes as part of a top-k neighbour ``search``, which must not use hubs.

    Raters are joined to a user's links in the task that ranks them, so links are never
    materialized or shuffled. ``requests`` has distinct ``id, movie_id`` rows with the ``size`` of
    the user's vector.
    """

    def compute_votes(terms: DataFrame, raters: DataFrame) -> DataFrame:
        links = best_matches(search, query, terms).drop("dot")
        renames = {"id": "user_id", "other_id": "neighbour_id"}
        return _join_links(
            raters.withColumnsRenamed(renames), links.withColumnsRenamed(renames)
        )

    skewed_users = (
        requests.groupBy("id").count().filter(f"count > {MAX_ENTRIES_IN_ONE_TASK}")
    )
    votes = prune_to_requested_keys(requests, votes, "movie_id")
    rater_join = TiledJoin(requests, votes, "movie_id", search.popularity)
    return search.per_probe_apart(
        compute_votes, rater_join, spread=skewed_users.select("id")
    )


def _join_links(raters: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join on user and neighbour, using a window to avoid shuffling co-partitioned rows."""
    join_keys = get_keys_with_bucket(links, "user_id", "neighbour_id")
    link_cols = {
        name: F.max(name).over(Window.partitionBy(join_keys))
        for name in links.columns
        if name not in join_keys
    }
    combined = raters.unionByName(links, allowMissingColumns=True).withColumns(
        link_cols
    )
    return combined.filter("movie_id IS NOT NULL AND rank IS NOT NULL")


def weighted_mean_deviation(weighted_sum: Column, total_weight: Column) -> Column:
    """Return the weighted mean deviation, or null if all weights are 0."""
    return F.when(
        total_weight > 10.0**-SIMILARITY_DECIMALS / 2, weighted_sum / total_weight
    )
