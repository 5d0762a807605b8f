"""Predefined corpus queries, each taking a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Queries that write files put them in ``folder``, which defaults to a
scratch folder that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.contamination import DecontaminationConfig
from reelwise.llm.jaccard import similarity_join
from reelwise.llm.language import LanguageModel
from reelwise.llm.mixing import MixConfig
from reelwise.llm.repetition import RepetitionRules
from reelwise.llm.sharding import write_shards
from reelwise.llm.substrings import remove_repeated_substrings
from reelwise.llm.token_files import read_token_files, write_token_files
from reelwise.llm.warc import read_archives, write_archives
from reelwise.sources.tables import table_path
from reelwise.workspace import create_scratch_folder

STANDARD_MIX = MixConfig(weights=(5, 2, 1), scale=1.0, max_epochs=3)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 75%, 5-word shingles) and count their links."""
    return similarity_join(read_corpus(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each record's metadata."""
    folder = folder or create_scratch_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).selectExpr(
        "page_id",
        "coalesce(length(payload), stated_bytes) AS payload_bytes",
        "coalesce(sha1(payload), stated_sha1) AS payload_digest",
        "record_type",
        "refers_to",
        "file",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to size-limited shards and return their shard assignments."""
    folder = folder or f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(read_corpus(spark, data_dir), folder).drop("row")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document stats."""
    deduplicated_df = remove_repeated_substrings(
        read_corpus(spark, data_dir), window=50
    )
    n_removed = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    return deduplicated_df.selectExpr(
        "doc_id",
        f"length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "bigint(array_size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on 80% of the documents and run it on all of them.

    ``lang_pred`` is the closest language, even if it is ``rejected`` because of a low margin.
    """
    docs = read_corpus(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest_lang").alias("lang_pred"),
        "score",
        "margin",
        F.expr("lang <> closest_lang AS rejected"),
    )


def evaluate_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return (
        RepetitionRules()
        .judge(read_corpus(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "covered_fraction",
            "longest_repeat",
        )
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return per-document metadata."""
    return token_index(
        read_corpus(spark, data_dir), folder or create_scratch_folder(spark, "tokens")
    )


def token_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's location and checksum."""
    write_token_files(docs, folder)
    return read_token_files(docs.sparkSession, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "file"
    )


def detect_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for exact or fuzzy matches of benchmark items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return DecontaminationConfig().judge(read_corpus(spark, data_dir), benchmark)


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a 5:2:1 source mix."""
    return STANDARD_MIX.plan(read_corpus(spark, data_dir))
