"""Skew handling for hubs: features so common that joining on them would dominate a job.

A blockbuster is a hub among user vectors, and a shared guest account is one among movie vectors.
Hubs are excluded from the join that finds overlapping vectors. Each vector's hub weights are
instead pivoted into a few columns, its *profile*, which give the hubs' part of a dot product.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookups
from reelwise.operators.seating import LocalityPartitioner
from reelwise.workspace import materialize

MAX_HUBS = 16
MIN_HUB_VECTORS = 2_000
MIN_HUB_COST_SHARE = 0.1


@dataclass(frozen=True)
class Hubs:
    """Up to ``MAX_HUBS`` features. Hub ``j`` is bit ``j`` of ``hub_mask`` and column ``hub_j``."""

    features: tuple[int, ...] = ()

    @classmethod
    def find(
        cls, probes: DataFrame, index: DataFrame, popularity: DataFrame | None = None
    ) -> "Hubs":
        """Select the popular features with the highest join cost as hubs.

        A hub must cost at least ``MIN_HUB_COST_SHARE`` of all unpopular features combined. Popular
        features are excluded from that baseline, so adding more never reduces the number of hubs.
        ``popularity`` optionally supplies the index's precomputed ``feature, count``.
        """
        popularity = (
            index.groupBy("feature").count() if popularity is None else popularity
        )
        index_counts = popularity.toDF("feature", "n_indexed")
        if index_counts.filter(f"n_indexed >= {MIN_HUB_VECTORS}").isEmpty():
            return cls()
        probe_counts = (
            popularity if probes is index else probes.groupBy("feature").count()
        )
        probe_counts = probe_counts.toDF("feature", "n_probes")
        costs = index_counts.join(probe_counts, "feature").selectExpr(
            "*", "1D * n_probes * n_indexed AS cost"
        )
        is_popular = F.expr(f"least(n_probes, n_indexed) >= {MIN_HUB_VECTORS}")
        baseline_cost = (
            costs.filter(~is_popular).selectExpr("zeroifnull(sum(cost))").scalar()
        )
        candidates = costs.filter(
            is_popular & (F.col("cost") >= MIN_HUB_COST_SHARE * baseline_cost)
        )
        hub_rows = candidates.orderBy(F.desc("cost"), "feature").take(MAX_HUBS)
        return cls(tuple(row.feature for row in hub_rows))

    def __len__(self) -> int:
        return len(self.features)

    def contain(self, feature: str) -> Column:
        """Return a predicate that is true where the given column holds a hub."""
        return F.col(feature).isin(list(self.features))

    @property
    def weights(self) -> list[str]:
        """Names of the profile's weight columns."""
        return [f"hub_{i}" for i in range(len(self))]

    @property
    def columns(self) -> list[str]:
        """Names of all profile columns; empty if there are no hubs."""
        return ["hub_mask", *self.weights] if self else []

    @property
    def norm(self) -> str:
        """SQL for the L2 norm of a profile's weights."""
        return f"sqrt({' + '.join(f'{name} * {name}' for name in self.weights)})"

    @property
    def dot(self) -> str:
        """SQL for the hubs' part of a dot product, given a profile and an ``other_`` profile."""
        return " + ".join(f"{name} * other_{name}" for name in self.weights) or "0D"

    @property
    def n_common(self) -> str:
        """SQL for the number of hubs that a profile and an ``other_`` profile share."""
        return "bit_count(hub_mask & other_hub_mask)" if self else "0"

    def split(
        self, entries: DataFrame, seating: LocalityPartitioner | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the profiles by ``id, size``, and the non-hub entries joined with their profile.

        If ``seating`` is given, entries get their locality key in the same shuffle as the profile.
        """
        bit_cases = " ".join(
            f"WHEN {hub} THEN {1 << i}" for i, hub in enumerate(self.features)
        )
        weights = [
            F.expr(f"sum(IF(feature = {hub}, weight, 0)) AS {name}")
            for hub, name in zip(self.features, self.weights)
        ]
        mask = F.expr(f"bit_or(CASE feature {bit_cases} END) AS hub_mask")
        is_hub = self.contain("feature")
        profiles = entries.filter(is_hub).groupBy("id", "size").agg(mask, *weights)
        profiles = materialize(profiles, "hub-profiles")
        profile_lookup = (
            profiles if seating is None else seating.with_bookings(profiles)
        )
        return profiles, materialize(
            self.carry(entries.filter(~is_hub), profile_lookup), "entries"
        )

    def carry(self, df: DataFrame, profiles: DataFrame) -> DataFrame:
        """Left-join ``profiles`` on ``id``, filling in zeros for vectors without hubs."""
        return join_lookups(df, id=profiles.drop("size")).fillna(0, self.columns)
