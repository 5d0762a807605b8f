"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.workspace import materialize_with_metrics, create_scratch_folder

NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**16


class Rule(NamedTuple):
    """``allow`` or ``block`` a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlClassifier:
    """Predicts a URL's block probability, falling back to ``prior`` if ``regression`` is None."""

    regression: LogisticRegressionModel | None
    prior: float = 0.0

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_examples: int = 20_000, reg_param: float = 1e-4
    ) -> "UrlClassifier":
        """Train on ``url, blocked`` rows with balanced class weights.

        Unlabelled rows are dropped and the rest are deduplicated on host, path and label. At most
        ``max_examples`` rows are sampled by hash. If only one class is present, it is predicted
        for every URL. With no labelled rows, every URL is allowed.
        """
        rows = labelled.select(
            *_parse_host_and_path(), F.col("blocked").cast("double").alias("label")
        )
        distinct = rows.filter("label IS NOT NULL").distinct()
        sampled = distinct.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(
            max_examples
        )
        examples, metrics = materialize_with_metrics(
            sampled, "url-examples", prior="avg(label)"
        )
        prior = metrics["prior"] or 0.0
        if prior in (0, 1):
            return cls(None, prior)
        weight = F.when(F.col("label") == 1, 1 / prior).otherwise(1 / (1 - prior))
        regression = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        # A fitted model references its session, so it must be reloaded to be serializable to tasks.
        path = f"{create_scratch_folder(labelled.sparkSession, 'url-model')}/regression"
        regression.fit(_with_features(examples).withColumn("weight", weight)).save(path)
        return cls(LogisticRegressionModel.load(path), prior)

    def score(self, url_parts: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1 to ``host, path`` rows."""
        if self.regression is None:
            return url_parts.withColumn("block_score", F.lit(self.prior))
        scored = self.regression.transform(_with_features(url_parts))
        return scored.select(
            *url_parts.columns, vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_score`` for each ``page_id, url`` row.

    The host follows the first ``://``, with ASCII letters lowercased. The path excludes the query
    and fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule
    applies, with ties broken by list order. If none matches, scores above ``threshold`` are
    blocked. Duplicate rows and null ids are classified like any other row. No shuffle is needed.
    """
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}")
    scored = classifier.score(pages.select("page_id", *_parse_host_and_path()))
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(url_parts: DataFrame) -> DataFrame:
    """Add an L2-normalized vector of hashed host and path n-grams, each tagged by URL part."""

    def extract_ngrams(part: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        # The lookahead is zero-width, so one scan finds all overlapping n-grams.
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(part[0]), ngram))

    ngrams = [
        extract_ngrams(part, length)
        for part in ("host", "path")
        for length in NGRAM_LENGTHS
    ]
    hashing = HashingTF(
        inputCol="grams", outputCol="hashed", numFeatures=N_FEATURES, binary=True
    )
    pipeline = PipelineModel(
        [hashing, Normalizer(inputCol="hashed", outputCol="features")]
    )
    return pipeline.transform(url_parts.withColumn("grams", F.concat(*ngrams)))
