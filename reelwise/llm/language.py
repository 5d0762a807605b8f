"""Compression-based language identification: a text compresses best with its language's dictionary."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.llm.words import Words
from reelwise.workspace import materialize_with_metrics

UNDETERMINED = "und"
COMPRESSION_LEVEL = 5
EXCERPT_CHARACTERS = 400
# Compress in chunks: in a long frame, most matches come from the text itself, not the dictionary.
CHUNK_BYTES = 2_048

_PREDICTION_TYPE = pa.struct(
    {"closest_lang": pa.string(), "margin": pa.float64(), "score": pa.float64()}
)
_LETTER_PATTERN = r"\pL"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one zstandard raw-content dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        max_examples: int = 1_000,
        dictionary_bytes: int = 256 * 2**10,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit a model on ``text, lang`` rows, skipping those with a null language or no letters.

        Each dictionary holds excerpts of the language's ``max_examples`` distinct texts with the
        smallest hashes, truncated to ``dictionary_bytes``. Raises ``ValueError`` if there are more
        than ``max_languages`` languages. Together these limits bound the size of the collected
        sample and of the model sent to every task.
        """
        texts = labelled_docs.select(
            F.col("lang").cast("string"), tasks.sanitize_utf8()
        )
        valid_df = texts.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        hashed_df = valid_df.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
        )
        lang_counts, metrics = materialize_with_metrics(
            hashed_df.groupBy("lang").agg(
                F.approx_count_distinct("draw").alias("n_texts")
            ),
            "language-sizes",
            n_languages="count(*)",
        )
        if metrics["n_languages"] > max_languages:
            raise ValueError(
                f"{metrics['n_languages']} languages are more than {max_languages}"
            )
        excerpt_start = f"greatest((length(text) - {EXCERPT_CHARACTERS}) DIV 2, 1)"
        excerpt = F.expr(
            f"min(substring(text, int({excerpt_start}), {EXCERPT_CHARACTERS})) AS text"
        )
        # Sample before grouping so only about twice the required number of examples is shuffled.
        examples = (
            hashed_df.join(F.broadcast(lang_counts), "lang")
            .filter(f"draw * n_texts < {2 * max_examples}")
            .groupBy("lang", "draw")
            .agg(excerpt)
        )
        sample = examples.toArrow().sort_by("draw")
        excerpts: dict[str, list[bytes]] = {}
        for batch in sample.to_batches():
            for lang, text in zip(
                batch["lang"].to_pylist(), _normalize_texts(batch["text"])
            ):
                excerpts.setdefault(lang, []).append(text)
        contents = {
            lang: b" ".join(excerpts[lang][:max_examples]) for lang in sorted(excerpts)
        }
        return cls(
            {lang: content[:dictionary_bytes] for lang, content in contents.items()}
        )

    def predict(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Return ``doc_id, lang, closest_lang, margin, score`` for each ``doc_id, text`` row.

        The full text is lowercased, stripped of punctuation and compressed with each dictionary.
        ``closest_lang`` has the smallest output, with ties broken in code point order, and
        ``margin`` is its relative saving over the second best. ``lang`` equals ``closest_lang``, or
        ``und`` if the margin is below ``min_margin``. ``score`` is the closest language's base-2
        softmax probability: each extra compressed byte halves a language's weight.

        The result is ``und`` with margin and score 0 if the text is null or has no letters, or if
        the model has no languages. Duplicate rows and null ids get no special handling.
        """
        classify_udf = tasks.make_text_udf(
            docs.sparkSession, self._classifier, _PREDICTION_TYPE
        )
        predictions = docs.select(
            "doc_id", classify_udf(tasks.sanitize_utf8()).alias("verdict")
        )
        is_confident = F.col("verdict.margin") >= min_margin
        lang = F.when(is_confident, F.col("verdict.closest_lang")).otherwise(
            UNDETERMINED
        )
        return predictions.select("doc_id", lang.alias("lang"), "verdict.*")

    def _classifier(self) -> Callable[[pa.Array], pa.Array]:
        compressors = {}
        for lang, content in self.dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            compressors[lang] = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary)
        return partial(
            _classify, compressors or {UNDETERMINED: zstandard.ZstdCompressor(1)}
        )


def _classify(
    compressors: dict[str, zstandard.ZstdCompressor], column: pa.Array
) -> pa.Array:
    texts = _normalize_texts(column)
    sizes = np.array(
        [
            [_compressed_size(compressor, text) for text in texts]
            for compressor in compressors.values()
        ]
    )
    closest_langs = np.array(list(compressors), object)[sizes.argmin(axis=0)]
    sizes.sort(axis=0)
    margins = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else np.ones(len(texts))
    scores = 1 / np.exp2(sizes[0] - sizes).sum(axis=0)
    has_letter = pc.match_substring_regex(column, _LETTER_PATTERN).fill_null(False)
    closest_langs[~has_letter.to_numpy(zero_copy_only=False)] = UNDETERMINED
    is_known = closest_langs != UNDETERMINED
    columns = [
        pa.array(closest_langs, pa.string()),
        margins * is_known,
        scores * is_known,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, max(len(text), 1), CHUNK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + CHUNK_BYTES])) for start in starts
    )


def _normalize_texts(column: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse the separators after each word into a single space."""
    words = Words.normalized(column)
    texts, in_word = words.texts, words.inside
    follows_word = np.insert(in_word, 0, False)
    follows_word[texts.bounds] = False
    keep_mask = in_word | follows_word[:-1]
    content = np.where(in_word, texts.data, np.uint8(ord(" ")))[keep_mask].tobytes()
    bounds = texts.bounds - np.searchsorted(np.flatnonzero(~keep_mask), texts.bounds)
    return [
        content[start:end]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]
