"""Versioned Parquet tables with idempotent appends, upserts and deletes."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.operators.joins import lookup_join, semi_join
from reelwise.sizing import fits_broadcast
from reelwise.sources import storage

VERSIONS_PER_MERGE = 8
VERSIONS_PER_SHELF = 64
MAX_PUSHED_KEYS = 10_000


class _Version(NamedTuple):
    """Metadata for one write, covering versions ``first`` through ``number``."""

    number: int
    first: int
    kind: str
    label: str

    @property
    def tier(self) -> int:
        return int(math.log(self.number - self.first + 1, VERSIONS_PER_MERGE))


def new_edition_label(name: str = "rebuild") -> str:
    """Generate a unique label to share across tables that are rebuilt together."""
    return f"{name}.{uuid.uuid4().hex}"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet folder per write, grouped in numbered parent folders (*shelves*).

    A write is committed once its ``_SUCCESS`` marker exists, so readers never see partial writes.
    Its ``label`` is an idempotency key for the input, such as a micro-batch or a file delivery.
    Adding a committed label again is a no-op, which makes retries safe. With ``in_order``, only the
    latest label can repeat, so the check avoids listing the full history.

    With a ``key``, added rows replace all existing rows for that key; otherwise they are appended.
    Tiered compaction keeps both the number of folders per read and the number of rewrites per row
    logarithmic in the number of versions. Old versions are never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    in_order: bool = False

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [version.label for version in self._writes()][::-1]

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        return next((version.label for version in self._writes()), None)

    def read(self, before: str | None = None, after: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one just ``before`` or ``after`` the given label."""
        end = math.inf
        if version := self._labelled(before or after):
            end = version.number if before else version.number + 1
        return _drop_tombstones(self._newest(self._live_versions(end), self._scan))

    def written_as(self, label: str) -> DataFrame:
        """Return the rows written under ``label``."""
        return _drop_tombstones(self._scan([self._labelled(label)]))

    def keys_changed_by(self, label: str) -> DataFrame:
        """Return the distinct keys upserted or deleted under ``label``."""
        return self._scan([self._labelled(label)]).select(*self.key).distinct()

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, whose columns are a prefix of the table key.

        Rows are sorted by a hash of the first key column. For a small lookup on a large table, the
        hashes are pushed down to the scan so that it skips non-matching row groups and pages.
        """
        live_versions, predicate = self._live_versions(), "true"
        if not fits_broadcast(self._scan(live_versions)):
            hashes = keys.select(self._place()).distinct().take(MAX_PUSHED_KEYS + 1)
            if 0 < len(hashes) <= MAX_PUSHED_KEYS:
                predicate = (
                    f"_place IN ({', '.join(str(value) for (value,) in hashes)})"
                )

        def scan_matching_rows(versions: list[_Version]) -> DataFrame:
            return semi_join(self._scan(versions).filter(predicate), keys)

        return _drop_tombstones(self._newest(live_versions, scan_matching_rows))

    def replace(self, df: DataFrame, label: str = "rebuild") -> None:
        """Overwrite the table's contents with ``df``."""
        self._write(self._typed(df), "full", label, 0)

    def add(self, df: DataFrame, label: str, clearing: DataFrame | None = None) -> None:
        """Upsert or append ``df``, unless ``label`` is already committed.

        Existing rows for the keys in ``clearing`` are deleted, even if ``df`` has no replacements.
        """
        if self.last_label() == label if self.in_order else self._labelled(label):
            return
        changes = self._typed(df)
        if clearing is not None:
            tombstones = (
                clearing.select(*self.key)
                .distinct()
                .withColumn("_cleared", F.lit(True))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "change", label, None)
        while len(compaction_candidates := self._newest_pile()) >= VERSIONS_PER_MERGE:
            merged = self._newest(compaction_candidates, self._scan)
            merged = (
                merged.repartitionByRange("_place", *self.key) if self.key else merged
            )
            self._write(merged, "merged", label, compaction_candidates[0].first)

    def _shelves(self) -> list[int]:
        """Return the shelf folder numbers, newest first."""
        names = storage.list_names(self.spark, self.path)
        return [int(name) for name in reversed(names) if name[0].isdecimal()]

    def _on_shelf(self, shelf: int) -> Iterator[_Version]:
        for name in reversed(
            storage.list_names(self.spark, f"{self.path}/{shelf:08d}")
        ):
            if name[0].isdecimal():
                number, first, kind, label = name.split("-", 3)
                yield _Version(int(number), int(first), kind, label)

    def _begun(self) -> Iterator[_Version]:
        """Iterate over all versions, committed or not, newest first. Folders are listed lazily."""
        return itertools.chain.from_iterable(map(self._on_shelf, self._shelves()))

    def _writes(self, label: str | None = None) -> Iterator[_Version]:
        writes = (version for version in self._begun() if version.kind != "merged")
        return filter(
            self._is_complete, (v for v in writes if label in (None, v.label))
        )

    def _labelled(self, label: str | None) -> _Version | None:
        return label and next(self._writes(label), None)

    def _is_complete(self, version: _Version) -> bool:
        return storage.is_file(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _live_versions(self, end: float = math.inf) -> list[_Version]:
        """Return the fewest committed versions covering all writes before ``end``, oldest first."""
        live = []
        for shelf in self._shelves():
            for version in (
                self._on_shelf(shelf) if shelf * VERSIONS_PER_SHELF < end else ()
            ):
                if version.number < end and self._is_complete(version):
                    live.append(version)
                    end = version.first
        return live[::-1]

    def _newest_pile(self) -> list[_Version]:
        """Return compaction candidates: the trailing changes at or below the latest one's tier."""
        live = self._live_versions()
        candidates = itertools.takewhile(
            lambda version: version.kind != "full" and version.tier <= live[-1].tier,
            live[::-1],
        )
        return list(candidates)[::-1]

    def _newest(
        self, versions: list[_Version], scan: Callable[[list[_Version]], DataFrame]
    ) -> DataFrame:
        """Scan ``versions`` and drop the rows superseded by a later version of the same key."""
        df = scan(versions)
        if not self.key or len(versions) < 2:
            return df
        latest = (
            scan(versions[1:])
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        current = lookup_join(df, latest, *self.key).filter(
            "_newest IS NULL OR _version = _newest"
        )
        return current.select(*df.columns)

    def _folder(self, version: _Version) -> str:
        number, first, kind, label = version
        shelf = number // VERSIONS_PER_SHELF
        return f"{self.path}/{shelf:08d}/{number:010d}-{first}-{kind}-{label}"

    def _scan(self, versions: list[_Version]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _place int, _cleared boolean"
        return self.spark.read.schema(schema).parquet(
            *map(self._folder, filter(None, versions))
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _place(self) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.key[0]]
        return F.hash(F.col(key_field.name).cast(key_field.dataType))

    def _write(self, df: DataFrame, kind: str, label: str, first: int | None) -> None:
        number = next((version.number + 1 for version in self._begun()), 0)
        df = df.withColumn("_version", F.lit(number).cast("bigint"))
        if self.key:
            df = df.withColumn("_place", self._place()).sortWithinPartitions("_place")
        version = _Version(number, number if first is None else first, kind, label)
        df.write.parquet(self._folder(version))


def require_same_edition(
    first: VersionedTable, last: VersionedTable, label: str
) -> None:
    """Raise if an interrupted run other than ``label`` committed to ``first`` but not ``last``."""
    if first.last_label() not in (last.last_label(), label):
        raise RuntimeError(
            f"Repeat the run that wrote {first.last_label()} to {first.path}"
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("_cleared IS NULL").drop("_version", "_place", "_cleared")
