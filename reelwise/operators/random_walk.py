"""Personalised random walks over the bipartite graph of users and the movies they like."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.scale import MIN_LIKED_RATING, round_half_away_from_zero
from reelwise.operators.joins import join_lookups, semi_join
from reelwise.operators.products import MAX_ENTRIES_IN_ONE_TASK
from reelwise.operators.ranking import rank_all, top_n
from reelwise.operators.seating import BENCH, LocalityPartitioner, colocate_by_bucket
from reelwise.operators.shortlists import DEFAULT_TOP_N
from reelwise.sizing import fits_broadcast, estimate_task_count
from reelwise.workspace import StepCheckpointer, materialize, materialize_with_metrics

WALKS_PER_ROW = 32
LIKES_PER_TASK = 300_000
SCORE_DECIMALS = 12


def recommend_by_walks(
    ratings: DataFrame,
    users: DataFrame,
    n_steps: int = 10,
    restart: float = 0.15,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each user's top unrated movies by random walk as ``user_id, rank, movie_id, score``.

    In each step, users split their probability mass over the movies they like, and movies
    propagate it to the users who like them; the fraction ``restart`` then returns to the source
    user. A movie's score is the mass it receives in the last step. Walks are batched by ``team``,
    with one column per walk, so a step joins each like once per batch rather than once per walk.
    When the likes are too large to broadcast, a low-degree user's mass stays in their bucket's
    partition, so only the movies' mass is shuffled.
    """
    likes, n_likes = _build_like_edges(ratings)
    sources = rank_all(users, [], ["user_id"]).selectExpr(
        "user_id",
        f"(rank - 1) DIV {WALKS_PER_ROW} AS team",
        f"(rank - 1) % {WALKS_PER_ROW} AS seat",
    )
    sources, metrics = materialize_with_metrics(
        sources,
        "walk-owners",
        last_seat="zeroifnull(max(seat))",
        last_team="zeroifnull(max(team))",
    )
    mass_cols = [f"mass_{slot}" for slot in range(metrics["last_seat"] + 1)]

    def build_source_masses(mass: float) -> DataFrame:
        mass_exprs = [
            f"IF(seat = {slot}, {mass}D, 0) AS {name}"
            for slot, name in enumerate(mass_cols)
        ]
        return sources.selectExpr("user_id", "team", *mass_exprs)

    def send_messages(
        masses: DataFrame, edges: DataFrame, dst_col: str, weight: str
    ) -> DataFrame:
        joined = join_lookups(edges, **{masses.columns[0]: masses}).filter(
            "team IS NOT NULL"
        )
        return joined.selectExpr(
            dst_col, "team", *[f"{name} * {weight} AS {name}" for name in mass_cols]
        )

    def sum_messages(masses: DataFrame) -> DataFrame:
        totals = masses.groupBy(*masses.columns[:2]).sum(*mass_cols)
        return materialize(totals.toDF(*masses.columns), "walk-masses")

    bucketed, unbucketed = None, likes
    if not fits_broadcast(likes):
        n_tasks = max(
            estimate_task_count(likes),
            n_likes * (metrics["last_team"] + 1) // LIKES_PER_TASK,
        )
        is_low_degree = F.col("user_share") * MAX_ENTRIES_IN_ONE_TASK >= 1
        bucketed = _partition_likes(likes.filter(is_low_degree), n_tasks)
        unbucketed = likes.filter(~is_low_degree)
        bucketed = bucketed.withColumn(
            "team", F.expr(f"explode(sequence(0L, {metrics['last_team']}))")
        )

    restart_masses = build_source_masses(restart)
    checkpointer = StepCheckpointer(likes.sparkSession)
    damped_weight = f"movie_share * {1 - restart}D"
    source_likes = materialize(semi_join(likes, sources.select("user_id")), "likes")
    with checkpointer.next():
        movie_masses = sum_messages(
            send_messages(
                build_source_masses(1.0), source_likes, "movie_id", "user_share"
            )
        )
    for _ in range(n_steps - 1):
        with checkpointer.next():
            user_masses = sum_messages(
                send_messages(movie_masses, unbucketed, "user_id", damped_weight)
            )
            messages = send_messages(user_masses, unbucketed, "movie_id", "user_share")
            if bucketed is not None:
                messages = messages.union(
                    _propagate_mass(movie_masses, bucketed, damped_weight, n_tasks)
                )
            restart_messages = send_messages(
                restart_masses, source_likes, "movie_id", "user_share"
            )
            movie_masses = sum_messages(messages.union(restart_messages))

    candidates = (
        movie_masses.select(
            "movie_id", "team", F.posexplode(F.array(*mass_cols)).alias("seat", "mass")
        )
        .join(sources, ["team", "seat"])
        .select(
            "user_id",
            "movie_id",
            round_half_away_from_zero("mass", SCORE_DECIMALS).alias("score"),
        )
        .filter("score > 0")
        .join(
            semi_join(ratings, users.select("user_id")),
            ["user_id", "movie_id"],
            "left_anti",
        )
    )
    recommendations = top_n(candidates, ["user_id"], [F.desc("score"), "movie_id"], n)
    return recommendations.select("user_id", "rank", "movie_id", "score")


def _partition_likes(likes: DataFrame, n_tasks: int) -> DataFrame:
    entries = likes.selectExpr(
        "user_id AS id", "movie_id AS feature", "1 / user_share AS size"
    )
    return materialize(
        LocalityPartitioner(entries).seated(likes, "user_id", n_tasks), "likes"
    )


def _propagate_mass(
    masses: DataFrame, bucketed_likes: DataFrame, weight: str, n_tasks: int
) -> DataFrame:
    """Propagate movie mass to users by ``weight``, and return the mass each like sends back."""
    movie_keys = masses.columns[:2]
    mass_cols = masses.columns[2:]
    user_window = Window.partitionBy(BENCH, "user_id", "team")
    user_masses = {
        name: F.sum(F.expr(f"{name} * {weight}")).over(user_window)
        for name in mass_cols
    }
    outgoing_masses = [
        (mass * F.col("user_share")).alias(name) for name, mass in user_masses.items()
    ]
    return colocate_by_bucket(bucketed_likes, n_tasks, (masses, movie_keys)).select(
        *movie_keys, *outgoing_masses
    )


def _build_like_edges(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return the like edges, weighted by inverse user and movie degree, and the edge count."""
    liked = ratings.filter(f"rating >= {MIN_LIKED_RATING}").select(
        "user_id", "movie_id"
    )
    likes = materialize(liked.distinct(), "likes")
    weights = {
        f"{side}_id": likes.groupBy(f"{side}_id").agg(
            F.expr(f"1 / count(*) AS {side}_share")
        )
        for side in ("user", "movie")
    }
    likes, metrics = materialize_with_metrics(
        join_lookups(likes, **weights), "likes", n="count(*)"
    )
    return likes, metrics["n"]
