"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

    python corpus_pipeline.py --data tables --output corpus

Each stage consumes the full output of the previous one. Every stage except the last preserves
its input columns, and an empty input produces an empty output at every stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm.contamination import DecontaminationConfig
from reelwise.llm.jaccard import drop_near_duplicates
from reelwise.llm.queries import STANDARD_MIX, read_corpus, token_index
from reelwise.llm.repetition import RepetitionRules
from reelwise.llm.tasks import releasing_shuffles
from reelwise.session import build_session
from reelwise.sources.sinks import write_output
from reelwise.workspace import create_scratch_folder, short_lived_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repetitive documents and those under ten words, including null and empty ones."""
    return RepetitionRules().keep(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item. Documents without text are kept."""
    return DecontaminationConfig().keep_clean(
        docs, read_corpus(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source (including null) to its budget. Drop zero-word texts."""
    return STANDARD_MIX.apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's position."""
    return token_index(docs, folder or create_scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_index", write_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to ``<folder>/<stage name>``, which the next stage reads. Token files
    are written to ``<folder>/tokens``. ``folder`` defaults to a scratch directory.
    """
    folder = folder or create_scratch_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, folder=f"{folder}/tokens")
        with short_lived_tables(spark), releasing_shuffles(spark):
            docs = write_output(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages and token files"
    )
    args = parser.parse_args()
    index_df = run(build_session(), args.data, args.output)
    index_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
