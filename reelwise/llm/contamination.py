"""Detect benchmark contamination in training text, including edited or loosely reworded items.

Rare n-grams from the items serve as *seeds*: join keys between document passages and items. Each
candidate pair is scored by local alignment. Seed rarity is based on corpus-wide word frequencies.
The n-gram's own frequency is unsuitable because the contamination being detected inflates it.

An item is aligned only against a window of a few item lengths around its seeds, so the cost scales
with the number of seed hits and of items containing those seeds, regardless of document length.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm import arrays, tasks
from reelwise.llm.alignment import MATCH, align
from reelwise.llm.words import Words
from reelwise.operators.joins import lookup_join, anti_join
from reelwise.sizing import estimate_task_count
from reelwise.workspace import materialize, materialize_with_metrics

SIEVE_BITS = 26
MIN_SEEDS_PER_ITEM = 3
MAX_SPANS_PER_PASSAGE = 16
# Smoothing term added to the total word count, so a small corpus doesn't make every word common.
UNSEEN_WORDS = 100_000

_WORDS_TYPE = pa.list_(pa.int64())
_ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "words": _WORDS_TYPE, "seeds": _WORDS_TYPE}
)
_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "n": pa.int64()})
_SEED_COLUMNS = ("n_words", "item", "offset", "seed")
_PASSAGE_KEY = [*tasks.ROW_KEY, "first_word"]
_PASSAGES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_PASSAGE_KEY, pa.int64()),
        "passage": _WORDS_TYPE,
        "seeds": _WORDS_TYPE,
        "places": _WORDS_TYPE,
    }
)
_PASSTHROUGH_COLUMNS = [*_PASSAGE_KEY, "item_id", "n_words"]
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys([*_PASSTHROUGH_COLUMNS, "score", "start", "end"], pa.int64())
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for matching a passage to a benchmark item, ignoring case and punctuation.

    A seed is an n-gram of ``seed_words`` words. It is rare if it would occur by chance at most once
    in ``2 ** min_seed_bits`` positions. Alignment scores +2 per matching word and -1 per
    substitution, insertion or deletion, and must reach ``min_similarity`` of the item's maximum
    score. Short items must score the equivalent of ``min_match_words`` matches or match in full.
    The equivalent of ``sure_match_words`` matches is always sufficient, and every run of that many
    words contains a seed, however common the words are. Seeds are selected independently for each
    item, so text shared by many items matches all of them.

    Items with no text or fewer words than a seed are ignored, and duplicate items are reported
    under their smallest id. Null and empty texts are clean, as is every document if the benchmark
    is empty. Duplicate rows and rows with a null id are evaluated like any other row.
    """

    seed_words: int = 3
    min_seed_bits: int = 24
    min_similarity: float = 0.5
    min_match_words: int = 7
    sure_match_words: int = 13

    def judge(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Check each ``doc_id, text`` row for contamination by the ``item_id, text`` rows.

        Returns ``doc_id, contaminated, n_items``, plus the best match's ``item_id, similarity`` and
        word span in the document, ``[start_word, end_word)``. Ties are broken by smallest item id,
        then earliest position. Clean documents have similarity 0 and a null item id and span.
        """
        best_match = "min(struct(-similarity AS rank, item_id, start_word, end_word, similarity))"
        doc_matches = (
            self._copies(*self._candidates(docs, benchmark))
            .groupBy(*tasks.ROW_KEY)
            .agg(
                F.expr(f"{best_match} AS closest"),
                F.expr("count(DISTINCT struct(item_id)) AS n_items"),
            )
        )
        return (
            tasks.with_row_key(docs)
            .join(doc_matches, list(tasks.ROW_KEY), "left")
            .selectExpr(
                "doc_id",
                "closest IS NOT NULL AS contaminated",
                "zeroifnull(n_items) AS n_items",
                "closest.item_id",
                "zeroifnull(closest.similarity) AS similarity",
                "closest.start_word",
                "closest.end_word",
            )
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` considers clean, preserving all columns.

        One match is enough to drop a row, so each shared seed is first checked against a single
        representative item. Only the remaining rows are checked against the other items.
        """
        passages, seeds, items = self._candidates(docs, benchmark)

        def find_contaminated_keys(
            candidate_passages: DataFrame, candidate_seeds: DataFrame
        ) -> DataFrame:
            row_keys = (
                self._copies(candidate_passages, candidate_seeds, items)
                .select(*tasks.ROW_KEY)
                .distinct()
            )
            return materialize(row_keys, "contaminated")

        first_pass_keys = find_contaminated_keys(
            passages, _select_seed_representatives(seeds)
        )
        keys_to_drop = first_pass_keys.union(
            find_contaminated_keys(anti_join(passages, first_pass_keys), seeds)
        )
        return (
            tasks.with_row_key(docs)
            .join(keys_to_drop, list(tasks.ROW_KEY), "left_anti")
            .select("row.*")
        )

    def _candidates(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Materialize and return the candidate passages, the seeds and the benchmark items."""
        texts = tasks.with_row_key(docs).select(*tasks.ROW_KEY, tasks.sanitize_utf8())
        items, metrics = materialize_with_metrics(
            self._items(benchmark), "items", n="max(n_words)"
        )
        seeds = materialize(
            self._rare_seeds(items, _count_item_words(texts, items)), "seeds"
        )
        extract_passages = partial(
            self._passages, _Sieve.of(seeds, "seed"), 2 * (metrics["n"] or 0)
        )
        passages = tasks.map_slices(
            texts, extract_passages, _PASSAGES_SCHEMA
        ).dropDuplicates(_PASSAGE_KEY)
        return materialize(passages, "passages"), seeds, items

    def _copies(
        self, passages: DataFrame, seeds: DataFrame, items: DataFrame
    ) -> DataFrame:
        pairs = _find_candidate_pairs(passages, seeds, items)
        required_matches = (
            f"least(greatest({self.min_similarity} * n_words,"
            f" least(n_words, {self.min_match_words})), {self.sure_match_words})"
        )
        aligned = tasks.map_batches(
            pairs, partial(map, _align_batch), _ALIGNMENT_SCHEMA
        )
        return aligned.filter(f"score >= {MATCH} * {required_matches}").selectExpr(
            *tasks.ROW_KEY,
            "item_id",
            f"score / ({MATCH} * n_words) AS similarity",
            "first_word + start AS start_word",
            "first_word + end AS end_word",
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return the distinct word sequences, keyed by ``item``, with all their n-grams."""
        texts = benchmark.select(F.col("item_id").cast("bigint"), tasks.sanitize_utf8())
        return (
            tasks.map_slices(texts, self._hashed_items, _ITEMS_SCHEMA)
            .filter("array_size(seeds) > 0")
            .groupBy("words", "seeds")
            .agg(F.min("item_id").alias("item_id"))
            .selectExpr(
                "*", "xxhash64(words) AS item", "bigint(array_size(words)) AS n_words"
            )
        )

    def _hashed_items(self, batch: pa.RecordBatch) -> dict:
        words = Words.normalized(batch["text"])
        _, seeds = words.grams(self.seed_words)
        n_seeds = np.maximum(words.counts - self.seed_words + 1, 0)
        return {
            "item_id": batch["item_id"],
            "words": arrays.to_list_array(words.hashes.view(np.int64), words.counts),
            "seeds": arrays.to_list_array(seeds.view(np.int64), n_seeds),
        }

    def _rare_seeds(self, items: DataFrame, word_counts: DataFrame) -> DataFrame:
        """Return ``seed, item, offset, n_words`` for the n-grams selected as seeds.

        Selects all rare n-grams and the rarest in each window of ``sure_match_words`` words. Each
        item also keeps its ``MIN_SEEDS_PER_ITEM`` rarest n-grams, however common they are.
        """
        n_total = (
            word_counts.filter("word IS NULL").agg(F.sum("n")).first()[0] or 0
        ) + UNSEEN_WORDS
        item_words = items.selectExpr(
            "item", "n_words", "posexplode(arrays_zip(words, seeds)) AS (offset, entry)"
        ).selectExpr(
            "item", "n_words", "offset", "entry.words AS word", "entry.seeds AS seed"
        )
        item_window = Window.partitionBy("item")
        seed_window = item_window.orderBy("offset").rowsBetween(0, self.seed_words - 1)
        rarity_window = item_window.orderBy(F.desc("bits"), "offset")
        ranked_ngrams = materialize(
            lookup_join(item_words, word_counts, "word")
            .withColumn(
                "bits",
                F.sum(F.log2(n_total / (F.zeroifnull("n") + 1))).over(seed_window),
            )
            .filter("seed IS NOT NULL")
            .withColumn("rank", F.row_number().over(rarity_window)),
            "item-grams",
        )
        rare_ngrams = ranked_ngrams.filter(
            f"bits >= {self.min_seed_bits} OR rank <= {MIN_SEEDS_PER_ITEM}"
        )
        return (
            rare_ngrams.select(*_SEED_COLUMNS)
            .union(self._run_seeds(ranked_ngrams))
            .distinct()
        )

    def _run_seeds(self, ranked_ngrams: DataFrame) -> DataFrame:
        """Select the rarest n-gram in each sliding window of ``sure_match_words`` words."""
        n_following = max(self.sure_match_words - self.seed_words, 0)
        run_window = (
            Window.partitionBy("item").orderBy("offset").rowsBetween(0, n_following)
        )
        return (
            ranked_ngrams.withColumn(
                "rarest", F.min(F.struct("rank", *_SEED_COLUMNS)).over(run_window)
            )
            .filter(f"offset + {self.sure_match_words} <= n_words")
            .select("rarest.*")
            .select(*_SEED_COLUMNS)
        )

    def _passages(
        self, seed_filter: "_Sieve", radius: int, batch: pa.RecordBatch
    ) -> dict:
        """Extract the passages within ``radius`` words of a possible seed, with seed positions.

        Long passages are split into overlapping chunks of bounded size, and each seed is assigned
        to one chunk.
        """
        words = Words.normalized(batch["text"])
        positions, seeds = words.grams(self.seed_words)
        is_hit = seed_filter.may_hold(seeds)
        positions = positions[is_hit]
        seeds = seeds[is_hit]
        rows = words.rows[positions]
        chunk_ids = (positions - words.bounds[rows]) // max(
            MAX_SPANS_PER_PASSAGE * radius, 1
        )
        has_gap = np.diff(positions, prepend=0) > 2 * radius
        first_hits = np.flatnonzero(
            arrays.is_run_start(rows) | arrays.is_run_start(chunk_ids) | has_gap
        )
        rows, n_hits = rows[first_hits], np.diff(first_hits, append=len(positions))
        starts = np.maximum(positions[first_hits] - radius, words.bounds[rows])
        ends = np.minimum(
            positions[first_hits + n_hits - 1] + radius, words.bounds[rows + 1]
        )
        word_hashes = words.hashes[arrays.concat_ranges(starts, ends - starts)].view(
            np.int64
        )
        return {
            **{name: batch[name].take(rows) for name in tasks.ROW_KEY},
            "first_word": starts - words.bounds[rows],
            "passage": arrays.to_list_array(word_hashes, ends - starts),
            "seeds": arrays.to_list_array(seeds.view(np.int64), n_hits),
            "places": arrays.to_list_array(
                positions - np.repeat(starts, n_hits), n_hits
            ),
        }


@dataclass(frozen=True)
class _Sieve:
    """A bitmap filter over ``2 ** SIEVE_BITS`` hash prefixes, stored as its nonzero 64-bit cells.

    The bitmap size is independent of the benchmark size. It only prefilters rows for downstream
    joins, so false positives cost time but do not affect the result.
    """

    places: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "_Sieve":
        bits = df.select(F.shiftrightunsigned(column, 64 - SIEVE_BITS).alias("bit"))
        cell = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS cell")
        table = bits.groupBy(F.expr("bit DIV 64 AS place")).agg(cell).toArrow()
        return cls(table["place"].to_numpy(), table["cell"].to_numpy().view(np.uint64))

    @cached_property
    def _bitmap(self) -> np.ndarray:
        bitmap = np.zeros(2**SIEVE_BITS // 64, np.uint64)
        bitmap[self.places] = self.cells
        return bitmap

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes >> (64 - SIEVE_BITS)
        return self._bitmap[(bits >> 6).view(np.int64)] >> (bits & 63) & 1 == 1


def _count_item_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count each item word in the corpus. The row with a null ``word`` holds the corpus total."""
    word_filter = _Sieve.of(items.selectExpr("explode(words) AS word"), "word")

    def count_words(batch: pa.RecordBatch) -> dict:
        hashes = Words.normalized(batch["text"]).hashes
        words, counts = np.unique(
            hashes[word_filter.may_hold(hashes)], return_counts=True
        )
        return {
            "word": [*words.view(np.int64).tolist(), None],
            "n": np.append(counts, len(hashes)),
        }

    partial_counts = tasks.map_slices(texts.select("text"), count_words, _COUNTS_SCHEMA)
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )


def _select_seed_representatives(seeds: DataFrame) -> DataFrame:
    """Select the shortest item for each seed that is shared by multiple items."""
    seed_groups = seeds.groupBy("seed").agg(
        F.min(F.struct(*_SEED_COLUMNS)).alias("shortest"),
        F.expr("min(item) < max(item) AS is_shared"),
    )
    return materialize(
        seed_groups.filter("is_shared").select("shortest.*"), "representatives"
    )


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each item's words with the passage slices around its seed hits.

    Hits are grouped by the item's implied start position into buckets two item lengths wide. Each
    bucket produces one slice of at most five item lengths.
    """
    hits = passages.selectExpr(
        *_PASSAGE_KEY, "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    slice_bounds = (
        lookup_join(hits, seeds, "seed", how="inner")
        .groupBy(
            *_PASSAGE_KEY,
            "item",
            F.expr("floor((first_word + place - offset) / (2 * n_words))"),
        )
        .agg(
            F.expr("int(greatest(min(place - offset - n_words), 0)) AS low"),
            F.expr("int(max(place - offset + 2 * n_words)) AS high"),
        )
    )
    passage_slices = slice_bounds.join(passages, _PASSAGE_KEY).selectExpr(
        *tasks.ROW_KEY,
        "item",
        "first_word + low AS first_word",
        "slice(passage, low + 1, high - low) AS passage",
    )
    passage_slices = materialize(passage_slices, "seeded-passages")
    pairs = lookup_join(passage_slices, items.drop("seeds"), "item", how="inner")
    return pairs.repartition(estimate_task_count(passage_slices), *_PASSAGE_KEY, "item")


def _align_batch(pairs: pa.RecordBatch) -> pa.RecordBatch:
    alignments = align(pairs["words"], pairs["passage"])
    return pa.record_batch(
        [*pairs.select(_PASSTHROUGH_COLUMNS).columns, *alignments],
        schema=_ALIGNMENT_SCHEMA,
    )
