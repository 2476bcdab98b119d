"""Pipeline stages that are persisted, overwritten and resumed per year partition."""

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.sources.files import join
from worklens.sources.scratch import temporary_tables
from worklens.sources.versions import StagedVersion, VersionedTable

SKIPPED = "skipped"
WRITTEN = "written"
EMPTY = "empty"


@dataclass(frozen=True)
class StoredYear:
    """A year partition's version, row count, and settings and input fingerprint (``basis``)."""

    version: str
    rows: int
    basis: str


def _filter_non_empty_years(years: Mapping[int, StoredYear]) -> dict[int, StoredYear]:
    return {year: entry for year, entry in years.items() if entry.rows}


class YearlyStage:
    """A versioned table whose pointer tracks the latest version of each year partition.

    One Spark write can cover many years, and any year can later be overwritten without touching
    the others' files. ``below_year`` lists the subpartition columns. For finer-grained updates,
    set ``unit`` to another integer column to use in place of the year.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        below_year: Sequence[str] = (),
        unit: str = "year",
    ):
        self.table = VersionedTable(spark, path)
        self.unit = unit
        self.partition_by = (unit, *below_year)

    def stored(self) -> dict[int, StoredYear]:
        """Return the metadata of each non-empty year."""
        return _filter_non_empty_years(self._finished())

    def _finished(self) -> dict[int, StoredYear]:
        latest = self.table.latest()
        years = latest.notes.get("years", {}) if latest else {}
        return {int(year): StoredYear(**entry) for year, entry in years.items()}

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of the given years, or of all years by default."""
        latest = self.table.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing is stored at {self.table.path}")
        stored_years = self.stored()
        selected_years = (
            stored_years.keys() if years is None else stored_years.keys() & set(years)
        )
        folders = self._folders({year: stored_years[year] for year in selected_years})
        return self.table.read_folders(folders, latest.schema)

    def replace(
        self,
        df: DataFrame,
        years: Sequence[int] | None = None,
        basis: Mapping[int, str] | None = None,
    ) -> dict[int, int]:
        """Overwrite the given year partitions, or the whole stage, and return row counts per year.

        An overwritten year with no rows in ``df`` is recorded as empty.
        """
        if years is None:
            retained_years = {}
        else:
            retained_years = {
                year: entry
                for year, entry in self._finished().items()
                if year not in years
            }
            df = df.filter(F.col(self.unit).isin(list(years)))
        staged = self.table.write_draft(df, self.partition_by)
        row_counts = self._read_back(staged)
        if None in row_counts:
            raise ValueError(
                f"{row_counts[None]} rows for {self.table.path} have no {self.unit}"
            )
        updated_years = {
            year: StoredYear(
                staged.name, row_counts.get(year, 0), basis[year] if basis else ""
            )
            for year in (row_counts if years is None else years)
        }
        merged_years = dict(sorted((retained_years | updated_years).items()))
        notes = {
            "years": {
                year: dataclasses.asdict(entry) for year, entry in merged_years.items()
            }
        }
        self.table.complete(
            staged,
            sum(row_counts.values()),
            notes,
            self._folders(_filter_non_empty_years(merged_years)),
        )
        return dict(sorted(row_counts.items()))

    def refresh(
        self,
        build: Callable[[Sequence[int]], DataFrame],
        years: Sequence[int],
        *,
        force: bool = False,
        settings: object = None,
        after: "YearlyStage | None" = None,
        years_per_write: int | None = None,
        after_write: Callable[[], None] = lambda: None,
    ) -> dict[int, str]:
        """Incrementally refresh the years and return the status of each: skipped, written or empty.

        ``build`` returns the rows for the years passed to it. Unless ``force`` is set, a year is
        skipped if it was built with the same ``settings`` from the current version of the upstream
        stage, ``after``. The remaining years are built in one pass, or committed in batches of
        ``years_per_write`` so that an interruption loses less work. Empty years also count as
        complete. Temporary tables materialised by ``build`` are kept until ``after_write``
        returns.
        """
        committed_years = self._finished()
        upstream_versions = (
            {year: entry.version for year, entry in after.stored().items()}
            if after
            else {}
        )
        fingerprints = {
            year: repr((settings, upstream_versions.get(year))) for year in years
        }
        pending = [
            year
            for year in years
            if force
            or year not in committed_years
            or committed_years[year].basis != fingerprints[year]
        ]
        statuses = {
            year: SKIPPED if year in _filter_non_empty_years(committed_years) else EMPTY
            for year in years
        }
        batch_size = years_per_write or len(years)
        while pending:
            batch, pending = pending[:batch_size], pending[batch_size:]
            with temporary_tables(self.table.spark):
                row_counts = self.replace(build(batch), batch, fingerprints)
                after_write()
            statuses.update(
                {year: WRITTEN if year in row_counts else EMPTY for year in batch}
            )
        return statuses

    def _read_back(self, staged: StagedVersion) -> dict[int, int]:
        """Count the rows per year in a staged version's files.

        Daily partitions have one row per chunk, too many to scan, so they use Parquet footers.
        Other stages use a regular scan, whose file listing is then reused by the next read.
        """
        if "date" in self.partition_by:
            return self.table.count_draft(staged, self.partition_by)
        staged_df = self.table.read_folders(
            self.table.partitions_of(staged), staged.schema
        )
        return dict(staged_df.groupBy(self.unit).count().collect())

    def _folders(self, stored_years: Mapping[int, StoredYear]) -> list[str]:
        return [
            join(stored_years[year].version, f"{self.unit}={year}")
            for year in sorted(stored_years)
        ]


def publish_by_year(
    df: DataFrame, path: str, below_year: Sequence[str] = ()
) -> DataFrame:
    """Publish a DataFrame partitioned by year, replacing all years, and read it back."""
    stage = YearlyStage(df.sparkSession, path, below_year)
    stage.replace(df)
    return stage.read()
