"""Input validation for raw files: parse them, quarantine malformed lines and check line counts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.personal_files import parse_personal_lines, read_personal_lines
from reelwise.sources.rating_files import (
    RATING_FIELDS,
    parse_rating_lines,
    read_rating_lines,
)
from reelwise.sources.sinks import write_output
from reelwise.workspace import materialize_with_metrics, output_path, run_concurrently

logger = logging.getLogger(__name__)

INPUT_NAMES = ("ratings", "train", "test", "personal")

_IS_MALFORMED = "status NOT IN ('ok', 'rated', 'unrated')"


class InputError(ValueError):
    """Raised when an input fails a validation check requested by the caller."""


@dataclass(frozen=True)
class Intake:
    """Validation rules for a job's inputs, which are identified by the names in ``INPUT_NAMES``.

    Malformed lines are written to ``<quarantine_dir>/<name>`` and skipped, or fail the job in
    ``strict`` mode. An input listed in ``expected_lines`` must have exactly that many lines.
    """

    strict: bool = False
    expected_lines: Mapping[str, int] = field(default_factory=dict)
    quarantine_dir: str | None = None

    def ratings(
        self, spark: SparkSession, path: str, folder: str | None = None
    ) -> DataFrame:
        """Read valid ``user_id, movie_id, rating`` rows. Input name is ``folder`` or 'ratings'."""
        parsed = parse_rating_lines(read_rating_lines(spark, path, folder))
        return (
            self.admit(parsed, folder or "ratings")
            .filter("status = 'ok'")
            .select(*RATING_FIELDS)
        )

    def fold(
        self, spark: SparkSession, train_path: str, test_path: str
    ) -> tuple[DataFrame, DataFrame]:
        """Read and validate the 'train' and 'test' ratings."""
        inputs = [(train_path, "train"), (test_path, "test")]
        train, test = run_concurrently(
            spark, lambda source: self.ratings(spark, *source), inputs
        )
        return train, test

    def personal(
        self, spark: SparkSession, path: str, max_user_id: Column | None = None
    ) -> DataFrame:
        """Read and validate the 'personal' input, returning all parsed lines."""
        lines = read_personal_lines(spark, path, max_user_id)
        return self.admit(parse_personal_lines(lines), "personal")

    def admit(self, parsed: DataFrame, name: str) -> DataFrame:
        """Validate parsed lines in a single scan and return them without the raw text column."""
        lines, counts = materialize_with_metrics(
            parsed.withColumn("line", F.expr(f"IF({_IS_MALFORMED}, line, NULL)")),
            f"{name}-lines",
            all="count(*)",
            malformed=f"count_if({_IS_MALFORMED})",
        )
        quarantine_path = output_path(parsed.sparkSession, self.quarantine_dir, name)
        quarantine_cols = parsed.columns[: parsed.columns.index("status") + 1]
        write_output(
            lines.filter(_IS_MALFORMED).select(*quarantine_cols), quarantine_path
        )

        expected_count = self.expected_lines.get(name, counts["all"])
        if counts["all"] != expected_count:
            raise InputError(
                f"Input '{name}' has {counts['all']} lines, not {expected_count}"
            )
        if counts["malformed"]:
            message = f"Input '{name}' has {counts['malformed']} malformed lines: see {quarantine_path}"
            if self.strict:
                raise InputError(message)
            logger.warning(message)
        return lines.drop("line")
