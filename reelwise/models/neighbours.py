"""User-based k-nearest-neighbour model that predicts ratings from similar users' deviations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scale import predict_rating
from reelwise.operators.deviations import TASTES_SCHEMA, Tastes
from reelwise.operators.hubs import Hubs
from reelwise.operators.joins import (
    join_lookups,
    lookup_join,
    prune_to_requested_keys,
    semi_join,
    anti_join,
    bitmap_prefilter,
)
from reelwise.operators.nearest import TopKQuery, nearest
from reelwise.operators.products import VectorJoin
from reelwise.operators.ranking import top_n
from reelwise.operators.seating import LocalityPartitioner
from reelwise.operators.votes import (
    to_neighbour_votes,
    weighted_mean_deviation,
    get_votes_during_search,
    get_votes_via_links,
    get_votes_via_raters,
)
from reelwise.sizing import fits_broadcast
from reelwise.sources.versioned import (
    VersionedTable,
    new_edition_label,
    require_same_edition,
)
from reelwise.workspace import lazy_table, materialize

NEIGHBOURS_SCHEMA = (
    "user_id bigint, rank bigint, neighbour_id bigint, sim double, n_common bigint"
)

# Neighbourhood sizes for prediction, serving, comparing recommendations and error sweeps.
PREDICTION_K = 100
SERVING_K = 30
LIST_KS = (30, 300)
SWEEP_KS = (10, 30, 50, 100, 200, 300, 400, 800, 943)

_SIZE_LABEL = "nearest"


def find_nearest_users(
    probes: DataFrame,
    index: DataFrame,
    query: TopKQuery,
    partitioner: LocalityPartitioner | None = None,
) -> DataFrame:
    """Run ``nearest`` on user vectors and rename the columns to match ``NEIGHBOURS_SCHEMA``."""
    return nearest(probes, index, query, partitioner).selectExpr(
        "id AS user_id", "rank", "other_id AS neighbour_id", "sim", "n_common"
    )


class NeighbourModel:
    """Up to ``k`` neighbours per user, ranked by adjusted cosine similarity among co-raters.

    Zero and negative similarities are included when too few are positive. The neighbours for any
    smaller k are a prefix of the ranking.

    The neighbour table can be many times larger than the ratings, so it is only materialized on
    first access to ``neighbours``. Until then, each prediction computes neighbours on the fly.
    """

    def __init__(self, tastes: Tastes, neighbours: DataFrame | None, k: int):
        self.tastes = tastes
        self._neighbours = neighbours
        self.k = k
        self._searched = lazy_table(lambda: materialize(self.lists(), "neighbours"))

    @property
    def neighbours(self) -> DataFrame:
        """The materialized neighbour table, with schema ``NEIGHBOURS_SCHEMA``."""
        if self._neighbours is None:
            self._neighbours = self._searched()
        return self._neighbours

    def stored(self) -> "NeighbourModel":
        """Return a model with materialized neighbours, so repeated predictions reuse one search."""
        return NeighbourModel(self.tastes, self.neighbours, self.k)

    def lists(self) -> DataFrame:
        """Return the rows of ``neighbours`` for one-time use, without materializing them."""
        if self._neighbours is not None:
            return self._neighbours
        vectors = self.tastes.user_vectors()
        return find_nearest_users(
            vectors, vectors, TopKQuery(self.k), self.tastes.seating
        )

    @staticmethod
    def tables(
        spark: SparkSession, folder: str
    ) -> tuple[VersionedTable, VersionedTable]:
        """Return the tastes and neighbours tables in ``folder``.

        An upsert replaces all of a user's rows.
        """
        return (
            VersionedTable(spark, f"{folder}/tastes", TASTES_SCHEMA, ["user_id"]),
            VersionedTable(
                spark, f"{folder}/neighbours", NEIGHBOURS_SCHEMA, ["user_id"]
            ),
        )

    @classmethod
    def fit(
        cls,
        tastes: Tastes,
        k: int,
        users: DataFrame | None = None,
        folder: str | None = None,
    ) -> "NeighbourModel":
        """Find neighbours for all users, or only for the ``user_id``s in ``users``.

        If ``folder`` is given, save the model there, overwriting any existing one.
        """
        model = cls(tastes, None, k)
        if users is not None:
            neighbours = find_nearest_users(
                tastes.user_vectors(users), tastes.user_vectors(), TopKQuery(k)
            )
            model = cls(
                tastes,
                materialize(neighbours, "neighbours") if folder is None else neighbours,
                k,
            )
        if folder is None:
            return model
        model.save(folder)
        saved_model = cls.load(tastes.ratings.sparkSession, folder)
        return cls(
            Tastes(saved_model.tastes.ratings, tastes.seating),
            saved_model.neighbours,
            k,
        )

    def save(self, folder: str) -> None:
        """Overwrite the model in ``folder``. The old one stays intact until the write completes."""
        tastes_table, neighbours_table = self.tables(
            self.tastes.ratings.sparkSession, folder
        )
        neighbours = self.lists()
        version_label = new_edition_label(f"{_SIZE_LABEL}{self.k}")
        tastes_table.replace(self.tastes.ratings, version_label)
        neighbours_table.replace(neighbours, version_label)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeighbourModel":
        """Load the latest fully written model from ``folder``.

        The neighbours table is written last, so its labels identify the complete versions.
        """
        tastes_table, neighbours_table = cls.tables(spark, folder)
        labels = neighbours_table.labels()
        build_labels = [label for label in labels if label.startswith(_SIZE_LABEL)]
        if not build_labels:
            raise FileNotFoundError(f"{folder} holds no neighbour model")
        k = int(build_labels[-1].removeprefix(_SIZE_LABEL).partition(".")[0])
        return cls(
            Tastes(tastes_table.read(after=labels[-1])),
            neighbours_table.read(after=labels[-1]),
            k,
        )

    @classmethod
    def take_in(
        cls,
        folder: str,
        users: DataFrame,
        ratings: DataFrame,
        label: str,
        partitioner: LocalityPartitioner | None = None,
    ) -> None:
        """Upsert into a saved model, replacing all ratings of ``users`` with ``ratings``.

        Idempotent per ``label``. Pass an existing ``partitioner`` to avoid computing a new one.
        """
        tastes_table, neighbours_table = cls.tables(ratings.sparkSession, folder)
        require_same_edition(tastes_table, neighbours_table, label)
        tastes_table.add(Tastes.fit(ratings).ratings, label, clearing=users)
        model = cls.load(ratings.sparkSession, folder)
        current_tastes = Tastes(materialize(tastes_table.read(), "scores"), partitioner)
        model = cls(current_tastes, model.neighbours, model.k)
        updated_neighbours, stale_users = model._revised_lists(users)
        neighbours_table.add(updated_neighbours, label, clearing=stale_users)

    def narrowed(self, k: int) -> "NeighbourModel":
        """Return a model limited to the top ``k`` neighbours per user."""
        if k > self.k:
            raise ValueError(f"The model holds {self.k} neighbours per user, not {k}")
        neighbours = (
            None
            if self._neighbours is None
            else self._neighbours.filter(f"rank <= {k}")
        )
        return NeighbourModel(self.tastes, neighbours, k)

    def _revised_lists(self, changed_users: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return full neighbour lists for possibly affected users, and the fully recomputed ids.

        Assumes the existing neighbours predate the rating updates of ``changed_users``. Only
        similarities to those users have changed, so they and anyone who has them as a neighbour
        are fully recomputed. All other users are only compared against the changed users.
        """
        changed_ids = materialize(changed_users.select("user_id").distinct(), "ids")
        reverse_neighbours = semi_join(
            self.neighbours, changed_ids.toDF("neighbour_id")
        )
        stale_users = materialize(
            reverse_neighbours.select("user_id").union(changed_ids).distinct(),
            "stale-users",
        )
        all_vectors = self.tastes.user_vectors()
        recomputed = find_nearest_users(
            self.tastes.user_vectors(stale_users), all_vectors, TopKQuery(self.k)
        )

        changed_vectors = self.tastes.user_vectors(changed_ids)
        co_rater_vectors = anti_join(
            bitmap_prefilter(all_vectors, changed_vectors, "feature"),
            stale_users.toDF("id"),
        )
        co_rater_vectors = materialize(co_rater_vectors, "co-raters")
        matches = find_nearest_users(
            co_rater_vectors, changed_vectors, TopKQuery(self.k), self.tastes.seating
        )
        thresholds = self.neighbours.filter(f"rank = {self.k}").selectExpr(
            "user_id", "sim AS bar"
        )
        candidates = materialize(
            matches.join(thresholds, "user_id", "left").filter(
                "bar IS NULL OR sim >= bar"
            ),
            "challengers",
        ).drop("bar")
        prefiltered = bitmap_prefilter(self.neighbours, candidates, "user_id")
        existing_neighbours = prefiltered.join(candidates, "user_id", "left_semi")
        combined = existing_neighbours.unionByName(candidates).drop("rank")
        merged = top_n(combined, ["user_id"], [F.desc("sim"), "neighbour_id"], self.k)
        return recomputed.unionByName(merged), stale_users

    def votes(self, requests: DataFrame) -> DataFrame:
        """Return one row per distinct requested user-movie pair and neighbour who rated the movie.

        Rows include the neighbour columns and ``deviation``. To bound fan-out, each request is
        joined via the movie's raters, or via the user's neighbours if the movie is popular. A
        search without hubs already pairs all raters of a movie, so it collects votes in that pass.
        """
        votes = to_neighbour_votes(self.tastes.ratings)
        pairs = requests.select("user_id", "movie_id").distinct()
        if self._neighbours is None:
            vectors = self.tastes.user_vectors()
            if not (hubs := Hubs.find(vectors, vectors, self.tastes.popularity)):
                vector_join = VectorJoin(
                    vectors, vectors, hubs, self.tastes.seating, with_sizes=False
                )
                return get_votes_during_search(
                    self._sized(pairs), votes, vector_join, TopKQuery(self.k)
                )
        pairs, partitioner = materialize(pairs, "requests"), self.tastes.seating
        if self.tastes.much_rated_movies is None:
            return get_votes_via_raters(pairs, votes, self.neighbours, partitioner)
        popular_movies = materialize(
            self.tastes.much_rated_movies.select("movie_id"), "ids"
        )
        long_tail_inputs = [anti_join(df, popular_movies) for df in (pairs, votes)]
        popular_inputs = [semi_join(df, popular_movies) for df in (pairs, votes)]
        return get_votes_via_raters(
            *long_tail_inputs, self.neighbours, partitioner
        ).unionByName(get_votes_via_links(*popular_inputs, self.neighbours))

    def _sized(self, pairs: DataFrame) -> DataFrame:
        """Return ``id, movie_id, size`` for known users' pairs; ``size`` is the user's movie count.

        If the user vectors are too large to broadcast, the same lookup also assigns buckets.
        """
        users = self.tastes.users.selectExpr("user_id AS id", "n_movies AS size")
        if not fits_broadcast(self.tastes.user_vectors()):
            users = materialize(self.tastes.seating.booked(users, "id"), "bookings")
        pairs = materialize(pairs.withColumnRenamed("user_id", "id"), "requests")
        return materialize(lookup_join(pairs, users, "id", how="inner"), "requests")

    def predict(self, requests: DataFrame, with_mean: bool = False) -> DataFrame:
        """Add ``prediction`` (null for unknown users) and supporting columns to ``requests``.

        ``n_neighbours`` counts the neighbours who rated the movie. ``shift`` is their weighted
        mean deviation, null if their total weight is zero. ``with_mean`` adds ``user_mean``.
        """
        columns = dict.fromkeys(requests.columns + (["user_mean"] if with_mean else []))
        vote_stats = self.votes(requests).groupBy("user_id", "movie_id")
        vote_stats = vote_stats.agg(
            _weighted_deviation(self.k).alias("shift"),
            F.count("*").alias("n_neighbours"),
        )
        return self._joined(requests, vote_stats).select(
            *columns,
            predict_rating("user_mean", "shift").alias("prediction"),
            F.zeroifnull("n_neighbours").alias("n_neighbours"),
            "shift",
        )

    def sweep(
        self, requests: DataFrame, ks: Sequence[int]
    ) -> tuple[DataFrame, dict[int, Column]]:
        """Predict for several neighbourhood sizes from one set of votes.

        Returns ``requests`` with ``user_mean`` and ``shift_<k>``, and a prediction column per size.
        """
        vote_stats = (
            self.narrowed(max(ks)).votes(requests).groupBy("user_id", "movie_id")
        )
        vote_stats = vote_stats.agg(
            *[_weighted_deviation(k).alias(f"shift_{k}") for k in ks]
        )
        predictions = {k: predict_rating("user_mean", f"shift_{k}") for k in ks}
        return self._joined(requests, vote_stats), predictions

    def _joined(self, requests: DataFrame, vote_stats: DataFrame) -> DataFrame:
        means = prune_to_requested_keys(
            requests, self.tastes.users.select("user_id", "user_mean"), "user_id"
        )
        enriched = join_lookups(requests.drop("user_mean"), user_id=means)
        return lookup_join(
            enriched, vote_stats, "user_id", "movie_id", distributed_like=requests
        )


def _weighted_deviation(k: int) -> Column:
    rank_filter = f"FILTER (WHERE rank <= {k})"
    return weighted_mean_deviation(
        F.expr(f"sum(sim * deviation) {rank_filter}"),
        F.expr(f"sum(abs(sim)) {rank_filter}"),
    )
