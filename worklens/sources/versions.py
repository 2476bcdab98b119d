"""Tables published as timestamped versions, with a pointer to the latest committed version.

::

    <table>/version=20250301T101500Z-1a2b3c4d/          Parquet data files
    <table>/version=20250301T101500Z-1a2b3c4d/_COMPLETE.json
    <table>/_latest/0000000007.json                     the highest number is the current pointer

Files are never overwritten or deleted. An interrupted run leaves an unreferenced folder, and
readers continue to see the previous version. Concurrent writers to a table are not supported.
"""

import dataclasses
import datetime
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.session import session_defaults
from worklens.sources.files import Files, join

_POINTER_DIR = "_latest"
_POINTER_NAME_PATTERN = re.compile(r"[0-9]{10}\.json")
_COMPLETION_MARKER = "_COMPLETE.json"

# In append mode, every Nth pointer lists all folders, so readers open at most N pointers.
_MAX_POINTERS_READ = 16

# On local or mounted disks, Hadoop writes a checksum file for every file. Parquet has its own
# checksums, and file creation dominates the cost of writing thousands of partitions.
_DISABLE_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Unless this is capped, Spark launches one listing task per partition folder.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Only the DataSource V2 Parquet reader can push counts down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class StagedVersion:
    """A version that is written but not yet committed or visible to readers."""

    name: str
    schema: StructType
    rows: int


@dataclass(frozen=True)
class Version:
    """Metadata of a committed version, as stored in its pointer file.

    ``folders`` contain its data and may include partitions retained from earlier versions. If
    ``appended`` is set, it also includes the previous version's rows. ``notes`` holds custom
    metadata supplied by the writer.
    """

    path: str
    written_at: str
    rows_written: int
    folders: Sequence[str]
    appended: bool
    columns: Mapping[str, Any]
    notes: Mapping[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema, including partition columns, in the original column order."""
        return StructType.fromJson(self.columns)


def utc_now() -> datetime.datetime:
    """Return the current UTC time as a timezone-aware datetime."""
    return datetime.datetime.now(datetime.timezone.utc)


def generate_timestamped_name() -> str:
    """Generate a timestamped name, with a random suffix to keep it unique within a second."""
    return f"{utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A Parquet table stored as a folder of immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = Files(spark, self.path)
        self._numbers: list[int] = []
        self._last_read: dict[tuple, DataFrame] = {}

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        append: bool = False,
    ) -> Version:
        """Stage a new version, verify its row count, mark it complete, then update the pointer."""
        staged = self.write_draft(df, partition_by)
        return self.complete(
            staged, self.read_draft(staged).count(), notes, append=append
        )

    def write_draft(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedVersion:
        """Stage a DataFrame in a new version folder without repartitioning it.

        When writing many partitions, repartition first; see ``worklens.sources.layout``.
        """
        name = f"version={generate_timestamped_name()}"
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            *partition_by
        )
        writer.options(**_DISABLE_CHECKSUM_CONF).parquet(join(self.path, name))
        return StagedVersion(name, df.schema, observation.get["rows"])

    def read_draft(self, staged: StagedVersion) -> DataFrame:
        """Read a staged version back from storage."""
        return self.read_folders([staged.name], staged.schema)

    def partitions_of(self, staged: StagedVersion) -> list[str]:
        """List a staged version's top-level partition folders, for use with ``read_folders``."""
        names = self._files.names_in(join(self.path, staged.name))
        return [join(staged.name, name) for name in names if "=" in name]

    def count_draft(
        self, staged: StagedVersion, partition_by: Sequence[str]
    ) -> dict[Any, int]:
        """Count a staged version's rows per value of its first partition column.

        Every file is opened, but counts come from the Parquet footers without scanning the rows.
        """
        row_counts: Counter = Counter()
        if folders := self.partitions_of(staged):
            with session_defaults(self.spark, _AGGREGATE_PUSHDOWN_CONF):
                # Aggregate pushdown only applies when grouping by all partition columns.
                by_partition = self._scan(folders, staged.schema).groupBy(
                    "version", *partition_by
                )
                for row in by_partition.count().collect():
                    row_counts[row[partition_by[0]]] += row["count"]
        return dict(row_counts)

    def complete(
        self,
        staged: StagedVersion,
        rows_read_back: int,
        notes: Mapping[str, Any] | None = None,
        folders: Sequence[str] | None = None,
        append: bool = False,
    ) -> Version:
        """Commit a staged version after checking that the written and read-back counts match."""
        path = join(self.path, staged.name)
        if rows_read_back != staged.rows:
            raise OSError(
                f"Wrote {staged.rows} rows to {path} but read back {rows_read_back}"
            )
        number = max(self._pointer_numbers(), default=0) + 1
        folders = [staged.name] if folders is None else list(folders)
        if append and number % _MAX_POINTERS_READ == 0:
            folders = folders + self._contents()[0]
            append = False
        version = Version(
            path=path,
            written_at=utc_now().isoformat(),
            rows_written=staged.rows,
            folders=folders,
            appended=append,
            columns=staged.schema.jsonValue(),
            notes=notes or {},
        )
        self._files.create_json(
            join(path, _COMPLETION_MARKER), {"written_at": version.written_at}
        )
        self._files.create_json(self._pointer(number), dataclasses.asdict(version))
        return version

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        numbers = self._pointer_numbers()
        return self._version(numbers[-1]) if numbers else None

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self._version(number) for number in self._pointer_numbers()]

    def read(self, back: int = 0) -> DataFrame:
        """Read the latest committed version, or the one ``back`` versions before it."""
        return self.read_folders(*self._contents(back))

    def read_added(self) -> DataFrame:
        """Read only the rows written by the latest version."""
        latest = self.latest()
        return self.read_folders([latest.path.rpartition("/")[2]], latest.schema)

    def summary(self) -> dict[str, Any]:
        """Return the path and row count, for reporting on a table too large to list in full."""
        return {"path": self.path, "rows": self.read().count()}

    def _contents(self, back: int = 0) -> tuple[list[str], StructType]:
        versions: list[Version] = []
        for number in self._pointer_numbers()[::-1][back:]:
            versions.append(self._version(number))
            if not versions[-1].appended:
                break
        if not versions:
            raise FileNotFoundError(
                f"{self.path} has fewer than {back + 1} complete versions"
            )
        return [folder for version in versions for folder in version.folders], versions[
            0
        ].schema

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given version folders, or partition folders within them, in a single scan.

        Folders are immutable, so the most recent scan is reused to avoid listing its files again.
        """
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        cache_key = (frozenset(folders), schema)
        if cache_key not in self._last_read:
            self._last_read = {cache_key: self._scan(folders, schema)}
        return self._last_read[cache_key].select(*schema.names)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        num_cores = self.spark.sparkContext.defaultParallelism
        with session_defaults(self.spark, {_LISTING_PARALLELISM_KEY: str(num_cores)}):
            return reader.parquet(*(join(self.path, folder) for folder in folders))

    def _pointer_numbers(self) -> list[int]:
        """List the pointer numbers once, then only probe for new ones, e.g. in a long stream."""
        if not self._numbers:
            names = self._files.names_in(join(self.path, _POINTER_DIR))
            self._numbers = [
                int(name[:10])
                for name in names
                if _POINTER_NAME_PATTERN.fullmatch(name)
            ]
        while self._numbers and self._files.exists(
            self._pointer(self._numbers[-1] + 1)
        ):
            self._numbers.append(self._numbers[-1] + 1)
        return self._numbers

    def _pointer(self, number: int) -> str:
        return join(self.path, _POINTER_DIR, f"{number:010d}.json")

    def _version(self, number: int) -> Version:
        return Version(**self._files.read_json(self._pointer(number)))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as a new version that supersedes the previous one, and read it back."""
    table = VersionedTable(df.sparkSession, path)
    staged = table.write_draft(df)
    stored_df = table.read_draft(staged)
    table.complete(staged, stored_df.count())
    return stored_df
