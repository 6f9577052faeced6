"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones are in place, and cannot read from the table
it is overwriting. Here, every write goes to a new folder under ``_data`` and is committed by a small manifest
under ``_versions`` that lists the table's folders. A job that fails before committing leaves the table unchanged,
readers keep the snapshot they started with, and existing data is never moved or deleted. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from quayside.errors import JobError, OutputExistsError
from quayside.sources import files
from quayside.sources.footers import count_by_partition
from quayside.sources.sinks import COMPRESSION, list_partition_folders

PartitionFolders = dict[str, list[str]]
Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """One state of a table. Number 0 stands for a table that does not exist yet.

    ``folders`` lists the folders of each partition value. ``base`` is plain Parquet that was adopted in place
    and ``replaced`` the partitions that were written anew since. ``batch_id`` is the last stream batch taken in.
    ``mixed`` is a folder of the table's own that is read like a base; ``folders`` has an entry for each value in it.
    """

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    base: str | None = None
    replaced: list[str] = field(default_factory=list)
    batch_id: int = -1
    mixed: str | None = None

    def changed_since(self, previous: Version | None) -> list[str] | None:
        """Return the partitions added or modified since ``previous``, or None if the change is not incremental."""
        has_same_base = previous and (previous.base, previous.mixed) == (
            self.base,
            self.mixed,
        )
        if not has_same_base or previous.folders.keys() - self.folders.keys():
            return None
        return sorted(
            value
            for value, folders in self.folders.items()
            if folders != previous.folders.get(value)
        )


class VersionedTable:
    """A table with a fixed schema and at most one partition column, which must contain non-null strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the latest."""
        names = (
            [f"{number:010d}.json"]
            if number
            else files.list_visible_names(self.spark, f"{self.path}/_versions")
        )
        if not names:
            return Version()
        return Version(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/_versions/{names[-1]}")
            )
        )

    def watch_versions(self) -> DataFrame:
        """Return a stream that emits one row per committed version."""
        return self.spark.readStream.text(f"{self.path}/_versions/*.json")

    def exists(self) -> bool:
        return files.has_content(self.spark, f"{self.path}/_versions")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version (empty if there is none). Passing ``partitions`` avoids listing the others."""
        return reduce(DataFrame.unionByName, self.scans(partitions))

    def scans(self, partitions: Collection[str] | None = None) -> list[DataFrame]:
        """Return the Parquet scans that ``read`` unions: the partition folders, then any base or mixed folder."""
        version = self.version()
        selected = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & set(partitions)
        )
        df = self.scan({value: version.folders[value] for value in sorted(selected)})
        base_path = (
            f"{self.path}/_data/{version.mixed}" if version.mixed else version.base
        )
        if base_path is None:
            return [df]
        partition_filter = ~col(self.partition_by).isin(version.replaced)
        if partitions is not None:
            partition_filter &= col(self.partition_by).isin(list(partitions))
        return [
            df,
            self.spark.read.schema(self.schema)
            .parquet(base_path)
            .filter(partition_filter)
            .select(df.columns),
        ]

    def written_rows(self, partitions: Collection[str] | None = None) -> Counter[str]:
        """Return the row count per partition from the Parquet footers, excluding any base or mixed folder."""
        all_folders = self.version().folders
        counts = Counter()
        folders = {
            value: all_folders[value]
            for value in all_folders
            if partitions is None or value in partitions
        }

        # Spark's partition discovery also treats the ``write=...`` folder as a partition column.
        def scan_folders(session: SparkSession) -> DataFrame:
            return VersionedTable(
                session, self.path, f"{self.schema.toDDL()}, write string"
            ).scan(folders)

        if folders:
            for _, value, count in count_by_partition(
                self.spark, scan_folders, "write", self.partition_by
            ).collect():
                counts[value] += count
        return counts

    def adopt(self, parquet_path: str) -> None:
        """Initialize a partitioned table from existing plain Parquet, which is never moved or modified."""
        if self.exists():
            raise OutputExistsError(f"There is a table at {self.path} already.")
        self._publish(Version(), base=files.qualify_path(self.spark, parquet_path))

    def overwrite(self, df: DataFrame, *, partitioned: bool = True) -> None:
        """Overwrite the entire table with ``df``.

        Each task writes one file per partition value it holds, so repartition by the partition column first.
        If ``partitioned`` is false, rows are written as is to a single mixed folder. Individual partitions can still
        be replaced, but reading one scans the whole folder.
        """
        if partitioned:
            self.overwrite_with(self.write(df))
            return
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(self.partition_by).alias("values")
        )
        (mixed_folder,) = VersionedTable(self.spark, self.path, self.schema).write(
            observed_df
        )[""]
        self.overwrite_with(
            {value: [] for value in sorted(observation.get["values"])}, mixed_folder
        )

    def overwrite_with(
        self, staged: PartitionFolders, mixed_folder: str | None = None
    ) -> None:
        """Overwrite the entire table with folders staged by earlier ``write`` calls."""
        self._publish(
            self.version(),
            folders=staged,
            base=None,
            replaced=[],
            batch_id=-1,
            mixed=mixed_folder,
        )

    def replace_partitions(self, df: DataFrame) -> list[str]:
        """Overwrite only the partitions present in ``df`` and return their values."""
        current = self.version()
        staged = self.write(df)
        if staged:
            self._publish(
                current,
                folders=current.folders | staged,
                replaced=sorted({*current.replaced, *staged}),
            )
        return sorted(staged)

    def merge_batch(self, merged_df: DataFrame, batch_id: int) -> None:
        """Overwrite partitions with the merged result of a micro-batch, unless that batch is already committed."""
        current = self.version()
        if not self._has_batch(current, batch_id) and (staged := self.write(merged_df)):
            self._publish(current, folders=current.folders | staged, batch_id=batch_id)

    def append(
        self,
        df: DataFrame,
        *,
        check: Validator | None = None,
        batch_id: int | None = None,
    ) -> list[str]:
        """Append ``df`` and return the affected partitions.

        ``check`` validates the staged rows and raises to abort the commit. Streaming jobs pass ``batch_id`` to
        keep the append idempotent when a micro-batch is replayed after a restart.
        """
        current = self.version()
        if batch_id is not None and self._has_batch(current, batch_id):
            return []
        staged = self.write(df, check)
        if staged:
            updated_folders = {
                value: current.folders.get(value, []) + added
                for value, added in staged.items()
            }
            last_batch_id = current.batch_id if batch_id is None else batch_id
            self._publish(
                current,
                folders=current.folders | updated_folders,
                batch_id=last_batch_id,
            )
        return sorted(staged)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and uncommitted writes, safe to delete once no job is using the table."""
        version = self.version()
        root = f"{self.path}/_data"
        referenced = {
            version.mixed,
            *(folder for folders in version.folders.values() for folder in folders),
        }
        write_dirs = files.list_visible_names(self.spark, root)
        writes = (
            self._folders_in(f"{root}/{write_dir}") or {"": [write_dir]}
            for write_dir in write_dirs
        )
        return [
            f"{root}/{folder}"
            for write in writes
            for (folder,) in write.values()
            if folder not in referenced
        ]

    def write(self, df: DataFrame, check: Validator | None = None) -> PartitionFolders:
        """Stage ``df`` in new folders, which are invisible to readers until a committed version references them."""
        if files.has_content(self.spark, self.path):
            raise OutputExistsError(
                f"{self.path} holds other files. Choose a new folder, and adopt these if need be."
            )
        folder = files.OwnedFolder.create(self.spark, f"{self.path}/_data", "write=")
        try:
            df.select(self.schema.fieldNames()).write.parquet(
                folder.path,
                mode="append",
                partitionBy=self.partition_by,
                compression=COMPRESSION,
            )
            staged = self._folders_in(folder.path)
            if check:
                check(self.scan(staged))
        except Exception:
            folder.remove()
            raise
        if not staged:
            folder.remove()
        return staged

    def scan(self, folders: PartitionFolders) -> DataFrame:
        root = f"{self.path}/_data"
        paths = [f"{root}/{folder}" for group in folders.values() for folder in group]
        reader = self.spark.read.schema(self.schema)
        return (
            (reader.option("basePath", root) if paths else reader)
            .parquet(*paths)
            .select(self.schema.fieldNames())
        )

    def holds(self, folder: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_data/{folder}")

    def _folders_in(self, path: str) -> PartitionFolders:
        write_dir = path.rsplit("/", 1)[1]
        if self.partition_by is None:
            return {"": [write_dir]}
        names = list_partition_folders(self.spark, path, self.partition_by)
        return {value: [f"{write_dir}/{name}"] for value, name in names.items()}

    def _has_batch(self, version: Version, batch_id: int) -> bool:
        if batch_id < version.batch_id:
            raise JobError(
                f"{self.path} is ahead of the stream's checkpoint, which must have been lost or replaced."
            )
        return batch_id == version.batch_id

    def _publish(self, current: Version, **changes: object) -> None:
        new_version = replace(current, number=current.number + 1, **changes)
        with files.staging(self.spark, self.path) as staging_dir:
            staged_manifest = f"{staging_dir.path}/manifest.json"
            files.write_text(
                self.spark, staged_manifest, json.dumps(asdict(new_version))
            )
            files.move(
                self.spark,
                staged_manifest,
                f"{self.path}/_versions/{new_version.number:010d}.json",
            )
