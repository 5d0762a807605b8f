"""Mix text sources to target weights with exact word budgets.

Each document gets a pseudorandom hash key. Each source's documents are range-partitioned by that
key and sorted in parallel, and each range is offset by the word count of the preceding ranges. The
mix includes as many full epochs of a source as fit its budget, then fills the remainder with a
partial epoch in key order.

Only keys and word counts are sorted. They determine one *cutoff* per source: the position in the
sort order where the budget is exhausted. The task that reads a document derives its number of
copies from that cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.llm.words import Words
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import rank_all
from reelwise.sizing import get_shuffle_partitions
from reelwise.workspace import materialize, materialize_with_metrics

RANGES_PER_TASK = 4

_PLACE = ("draw", *tasks.ROW_KEY)
_SPACES = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixConfig:
    """Target share of whitespace-delimited words for each ``source``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code point order. The total target is ``scale`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others by weight. A source's budget is its target rounded to whole words.

    Null is treated as a separate source and sorts last. A text without words has size 0 and is
    never sampled. Duplicate rows and rows without an id are treated like any other row. The result
    depends only on the rows and the ``seed``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(f"{self} needs weights, and no negative numbers")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each ``doc_id, text, source`` row.

        The output columns are ``doc_id, size, source_size, target, taken, source``, where ``taken``
        is the number of words the row contributes to the mix, including repeats.
        """
        sizes = self._sizes(docs)
        taken_expr = "n_whole * size + n_words AS taken"
        return self._with_copies(sizes, sizes).selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy.

        At most one copy per source is truncated to fit the budget. Its ``text`` ends after the last
        sampled word, and ``n_chars`` is updated if that column exists. Texts are shuffled only if
        there are too many sources to broadcast one row per source.
        """
        non_empty_docs = (
            self._drawn(docs).filter(F.col("text").rlike(f"[^{_SPACES}]")).drop("text")
        )
        copies = self._with_copies(non_empty_docs, self._sizes(docs)).selectExpr(
            "row",
            "explode(concat(array_repeat(0L, int(n_whole)), array_remove(array(n_words), 0L)))"
            " AS n_words",
        )
        truncated = F.col("row").withField(
            "text", _truncate_to_words("row.text", "n_words")
        )
        if "n_chars" in docs.columns:
            n_chars = F.length(truncated["text"]).cast(docs.schema["n_chars"].dataType)
            truncated = truncated.withField("n_chars", n_chars)
        row = F.when(F.col("n_words") == 0, F.col("row")).otherwise(truncated)
        return copies.select(row.alias("row")).select("row.*")

    def _drawn(self, docs: DataFrame) -> DataFrame:
        """Add the row key, the source columns and the seeded random sort key ``draw``."""
        source = F.col("row.source").cast("string")
        random_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *tasks.ROW_KEY), 1
        )
        columns = {
            "source": source,
            "source_key": _source_key(source),
            "draw": random_key,
        }
        return tasks.with_row_key(docs).withColumns(columns)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        """Return the keyed rows with their content replaced by its word count, ``size``."""
        count_words = tasks.make_text_udf(
            docs.sparkSession, lambda: _count_words, pa.int64()
        )
        word_counts = self._drawn(docs).withColumn("size", count_words("text"))
        return materialize(word_counts.drop("text", "row"), "word-counts")

    def _with_copies(self, keyed_docs: DataFrame, sizes: DataFrame) -> DataFrame:
        """Add ``n_whole`` (number of full copies) and ``n_words`` (words in a truncated copy)."""
        cutoffs, metrics = materialize_with_metrics(
            self._cuts(sizes), "cuts", n="count_if(n_rows > 1)"
        )
        joined = lookup_join(keyed_docs, cutoffs, "source_key", distributed_like=sizes)
        sort_key = F.struct(*_PLACE)
        is_at_cutoff = sort_key.eqNullSafe(F.col("cut"))
        ranked = joined.withColumn("rank", F.lit(1))
        if metrics["n"]:
            ranked_duplicates = _rank_cutoff_duplicates(joined.filter(is_at_cutoff))
            ranked = ranked.filter(~is_at_cutoff).unionByName(ranked_duplicates)
        allocated_words = F.expr(
            "least(greatest(n_left - (rank - 1) * cut_size, 0), cut_size)"
        )
        is_full_copy = (sort_key < F.col("cut")) | (
            is_at_cutoff & (allocated_words == F.col("cut_size"))
        )
        n_whole = F.col("n_epochs") + F.when(is_full_copy, 1).otherwise(0)
        n_words = F.when(is_at_cutoff, allocated_words % F.col("cut_size")).otherwise(0)
        return ranked.withColumns({"n_whole": n_whole, "n_words": n_words})

    def _cuts(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's target, full epochs (``n_epochs``) and partial-epoch cutoff.

        ``n_left`` is the word budget remaining for the ``n_rows`` rows at the cutoff, each of
        ``cut_size`` words. The cutoff, ``cut``, is null if full epochs exhaust the budget. Random
        keys are uniformly distributed, so range boundaries don't need to be sampled.
        """
        n_ranges = RANGES_PER_TASK * get_shuffle_partitions(sizes.sparkSession)
        rows = sizes.withColumn(
            "range", F.shiftright(F.shiftright("draw", 32) * n_ranges, 31)
        )
        range_keys = ["source_key", "range"]
        total_size = F.sum("size").alias("size")
        ranges = materialize(rows.groupBy(*range_keys).agg(total_size), "ranges")
        sources = ranges.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        targets = self._targets(sources)
        epoch_size = "greatest(source_size, 1)"
        offsets = ranges.select(
            *range_keys, _sum_preceding_words(["source_key"], "range").alias("offset")
        )
        budgets = lookup_join(offsets, targets, "source_key").selectExpr(
            *range_keys, f"budget % {epoch_size} - offset AS n_left"
        )
        cutoffs = (
            rows.groupBy(*range_keys, *_PLACE)
            .agg(total_size, F.count("*").alias("n_rows"))
            .join(materialize(budgets, "budgets"), range_keys)
            .withColumn(
                "n_left", F.col("n_left") - _sum_preceding_words(range_keys, *_PLACE)
            )
            .filter("n_left BETWEEN 1 AND size")
            .withColumn("cut", F.struct(*_PLACE))
            .selectExpr(
                "source_key", "cut", "n_left", "n_rows", "size DIV n_rows AS cut_size"
            )
        )
        targets_with_epochs = targets.withColumn(
            "n_epochs", F.expr(f"budget DIV {epoch_size}")
        )
        return targets_with_epochs.join(cutoffs, "source_key", "left")

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each source's ``target`` and ``budget``.

        Every source gets the same number of words per unit of weight, up to its cap. That rate is
        increased iteratively until no additional source reaches its cap.
        """
        weighted = materialize(self._weighted(sources), "sources")
        cap = self.max_epochs * F.col("source_size")
        rate = 0.0
        prev_n_capped = None
        while True:
            is_capped = rate * F.col("weight") > cap
            totals = weighted.agg(
                F.count_if(is_capped),
                self.scale * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
            )
            n_capped, remaining_words, remaining_weight = totals.first()
            if n_capped == prev_n_capped or not remaining_weight:
                break
            rate = max(rate, remaining_words / float(remaining_weight))
            prev_n_capped = n_capped
        target = F.least(rate * F.col("weight"), cap.cast("double"))
        budget = F.round(target).cast("bigint")
        return weighted.select(
            "source_key", "source_size", target.alias("target"), budget.alias("budget")
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            keys = F.array(
                *[_source_key(F.lit(name).cast("string")) for name in self.weights]
            )
            weight_map = F.map_from_arrays(
                keys, F.lit(np.array([*self.weights.values()], float))
            )
            weight = F.zeroifnull(F.try_element_at(weight_map, "source_key"))
            return sources.withColumn("weight", weight)
        weight_index = ((F.col("rank") - 1) % len(self.weights)).cast("int")
        weight = F.lit(np.array(self.weights, float))[weight_index]
        return rank_all(sources, [], ["source_key"]).withColumn("weight", weight)


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def _rank_cutoff_duplicates(rows: DataFrame) -> DataFrame:
    """Rank duplicate rows at each source's cutoff to allocate the remaining budget in order."""
    tie_breaker = F.struct(
        F.xxhash64(F.to_json(F.struct("*"))), F.monotonically_increasing_id()
    )
    numbered = materialize(rows.withColumn("tie", tie_breaker), "rows-at-cuts")
    return rank_all(numbered, ["source_key"], ["tie"]).drop("tie")


def _sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(window))


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(Words.between_spaces(column).counts)


def _truncate_to_words(text: str, n_words: str) -> Column:
    word_end_pattern = f"(?<=[^{_SPACES}])(?=[{_SPACES}])"
    return F.array_join(
        F.slice(F.split(text, word_end_pattern), 1, F.col(n_words).cast("int")), ""
    )
