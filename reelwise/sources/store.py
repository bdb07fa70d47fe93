"""Named, versioned result tables with atomic commits.

Spark writes every change to a new folder. After the write succeeds, a numbered version file is
committed that lists the folders making up the table. A failed job therefore leaves the previous
version intact, and a job can read the table it is overwriting. Each table supports one writer at
a time.

Keyed tables are hash-partitioned by key, so a batch reads, upserts into and compacts only the
buckets that contain its keys.
"""

import json
import time
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelwise.defaults import DAY
from reelwise.sources.files import Location
from reelwise.sources.scratch import create_scratch_folder
from reelwise.sources.tables import create_small_table

# A bucket is compacted once it has accumulated this many upserts.
_MAX_UPSERTS = 8

# Tiered compaction: this many appended folders of one tier are merged into one folder of the next.
# Each merge adds a marker to the folder name.
_APPENDS_PER_MERGE = 16
_MERGED_MARKER = "m"

# Disable dictionary encoding: its bit-packed codes hide repeated sequences from the compressor.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.enable.dictionary": "false",
}

_BUCKET_COLUMN = "key_bucket"
_WRITE_VERSION_COLUMN = "written_in_version"

ProgressMarkers = Mapping[str, int]


class MissingTableError(LookupError):
    """Raised when the store has no committed version of a table."""


@dataclass
class Version:
    """A committed table snapshot. Rows in ``upserts`` override older rows with the same ``keys``.

    For keyed tables, each entry in ``folders`` and ``upserts`` is one bucket of a single write.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    buckets: int = 0
    marks: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if self.keys and not self.buckets:
            raise ValueError(
                "This table has keys but no buckets; rebuild it in a new store"
            )

    def within(self, buckets: Container[int]) -> "Version":
        """Return this version of a keyed table, pruned to the given buckets."""
        folders, upserts = (
            [folder for folder in folder_list if _parse_bucket_id(folder) in buckets]
            for folder_list in (self.folders, self.upserts)
        )
        return replace(self, folders=folders, upserts=upserts)

    def bucket(self) -> Column:
        """Return the bucket id expression. Keys are cast so that narrower types hash the same."""
        schema = StructType.fromJson(self.schema)
        keys = (col(key).cast(schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*keys), self.buckets)


class TableStore:
    """A store of versioned tables under ``root``, in any file format Spark can read and write.

    Every write accepts ``marks``: progress markers, such as a batch id, that are committed
    atomically with the data. They tell a restarted job what it has already applied.

    Superseded files written by this instance are deleted after ``retention`` seconds, which gives
    active readers time to finish. Files from previous runs are never deleted.

    A keyed table gets ``buckets`` buckets when it is created or replaced, by default one per core.
    Choose enough buckets to keep each within a few hundred megabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        retention: float = DAY,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._retention = retention
        self._written: dict[str, set[str]] = defaultdict(set)
        self._superseded: dict[str, deque[tuple[float, str]]] = defaultdict(deque)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the shared scratch folder."""
        return cls(spark, create_scratch_folder(spark))

    def version(self, name: str, number: int | None = None) -> Version:
        """Return a committed version (the latest by default), or version 0 if there is none."""
        versions_dir = Location(self.spark, self._path(name, "versions"))
        files = [_version_file_name(number)] if number else versions_dir.names()
        return (
            Version(**json.loads((versions_dir / files[-1]).read_text()))
            if files
            else Version()
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.version(name).number > 0

    def read(
        self,
        name: str,
        version: Version | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a table version (the latest by default). Later writes do not affect the result.

        ``narrow`` may filter rows by key. It is applied before upserts are merged, so looking up
        a few keys avoids shuffling the whole table.
        """
        version = version or self.version(name)
        if not version.number:
            raise MissingTableError(f"The store at {self.root} has no table '{name}'")
        df = narrow(self._scan(name, version, [*version.folders, *version.upserts]))
        if version.upserts:
            upserts_df = narrow(self._scan(name, version, version.upserts))
            key_conditions = [
                df[key].eqNullSafe(upserts_df[key]) for key in version.keys
            ]
            is_older = df[_WRITE_VERSION_COLUMN] < upserts_df[_WRITE_VERSION_COLUMN]
            df = df.join(upserts_df, [*key_conditions, is_older], "left_anti")
        return df.drop(_WRITE_VERSION_COLUMN) if version.keys else df

    def replace(
        self,
        name: str,
        df: DataFrame,
        marks: ProgressMarkers | None = None,
        keys: Sequence[str] = (),
        high_compression: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        Pass ``keys`` if the table needs upserts or key lookups. ``high_compression`` reduces the
        size of a large, repetitive table where the store's format and options allow.
        """
        old = self.version(name)
        buckets = self._buckets if keys else 0
        new = Version(
            old.number + 1, df.schema.jsonValue(), keys=list(keys), buckets=buckets
        )
        new.folders = self._write(name, df, new, 0, high_compression)
        self._commit(name, old, new, marks)
        return self.read(name, new)

    def append(
        self, name: str, df: DataFrame, marks: ProgressMarkers | None = None
    ) -> None:
        """Append ``df`` to an unkeyed table, creating the table if it does not exist.

        Folders are compacted in tiers, so both the folder count and write amplification grow
        logarithmically with the number of appends.
        """
        old = self._version_to_extend(name, df, keys=[])
        new = Version(old.number + 1, df.schema.jsonValue())
        new.folders = [*old.folders, *self._write(name, df, new)]
        while (
            len(latest_folders := new.folders[-_APPENDS_PER_MERGE:])
            == _APPENDS_PER_MERGE
        ):
            tier = latest_folders[-1].count(_MERGED_MARKER)
            if latest_folders[0].count(_MERGED_MARKER) > tier:
                break
            merged_folders = self._write(
                name, self._scan(name, new, latest_folders), new, tier + 1
            )
            new.folders[-_APPENDS_PER_MERGE:] = merged_folders
        self._commit(name, old, new, marks)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that match on ``keys`` (null-safe).

        Only the changed rows are written. Each bucket is compacted independently once it has
        accumulated enough upserts.
        """
        old = self._version_to_extend(name, df, keys)
        if not old.number:
            self.replace(name, df, marks, keys)
            return
        new = replace(old, number=old.number + 1)
        new.upserts = [*old.upserts, *self._write(name, df, new)]
        self._commit(name, old, new, marks)
        upsert_counts = Counter(map(_parse_bucket_id, new.upserts))
        if to_compact := {
            bucket for bucket, n in upsert_counts.items() if n >= _MAX_UPSERTS
        }:
            self._compact(name, new, to_compact)

    def remove_superseded(self) -> None:
        """Delete superseded files written by this instance, ignoring ``retention``.

        Only safe when nothing is writing to the store or still reading an older version.
        """
        for name in self._superseded:
            self._remove_expired(name, retention=0)

    def _compact(self, name: str, old: Version, buckets: set[int]) -> None:
        new = replace(
            old.within(set(range(old.buckets)) - buckets), number=old.number + 1
        )
        new.folders += self._write(name, self.read(name, old.within(buckets)), new)
        self._commit(name, old, new, None)

    def _path(self, name: str, entry: str) -> str:
        if not name.strip("."):
            raise ValueError(f"'{name}' is not a table name")
        return f"{self.root}/{quote(name, safe='')}/{entry}"

    def _scan(self, name: str, version: Version, folders: Sequence[str]) -> DataFrame:
        paths = [self._path(name, folder) for folder in folders]
        schema = StructType.fromJson(version.schema)
        if version.keys:
            schema.add(_WRITE_VERSION_COLUMN, "long")
        if not paths:
            return create_small_table(self.spark, schema.toDDL(), [])
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _version_to_extend(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> Version:
        old = self.version(name)
        if old.number:
            stored_schema = StructType.fromJson(old.schema).simpleString()
            if stored_schema != df.schema.simpleString():
                raise ValueError(
                    f"Table '{name}' is {stored_schema}, not {df.schema.simpleString()}"
                )
            if old.keys != list(keys):
                raise ValueError(f"Table '{name}' is keyed by {old.keys}")
        return old

    def _write(
        self,
        name: str,
        df: DataFrame,
        version: Version,
        tier: int = 0,
        high_compression: bool = False,
    ) -> list[str]:
        """Write ``df`` for an uncommitted version and return the output folders."""
        options = (
            _COMPACT_PARQUET_OPTIONS
            if high_compression and self.file_format == "parquet"
            else {}
        ) | self.options
        folder = f"rows-{uuid4().hex}{_MERGED_MARKER * tier}"
        path, folders = self._path(name, folder), [folder]
        if version.keys:
            metadata_columns = {
                _WRITE_VERSION_COLUMN: lit(version.number).cast("bigint"),
                _BUCKET_COLUMN: version.bucket(),
            }
            df = df.withColumns(metadata_columns).hint("rebalance", _BUCKET_COLUMN)
            writer = df.sortWithinPartitions(
                _BUCKET_COLUMN, *version.keys
            ).write.partitionBy(_BUCKET_COLUMN)
            writer.save(path, self.file_format, **options)
            folders = [
                f"{folder}/{bucket}" for bucket in Location(self.spark, path).names()
            ]
        else:
            df.write.save(path, self.file_format, **options)
        self._written[name].update(folders)
        return folders

    def _commit(
        self, name: str, old: Version, new: Version, marks: ProgressMarkers | None
    ) -> None:
        new.marks = {**old.marks, **(marks or {})}
        versions_dir = Location(self.spark, self._path(name, "versions"))
        versions_dir.add_file(_version_file_name(new.number), json.dumps(asdict(new)))
        self._written[name].add(entry := f"versions/{_version_file_name(new.number)}")
        self._retire(name, self._written[name] - {entry, *new.folders, *new.upserts})

    def _retire(self, name: str, entries: set[str]) -> None:
        now = time.monotonic()
        pending_deletes = self._superseded[name]
        self._written[name] -= entries
        pending_deletes.extend((now, self._path(name, entry)) for entry in entries)
        self._remove_expired(name, self._retention)

    def _remove_expired(self, name: str, retention: float) -> None:
        now = time.monotonic()
        pending_deletes = self._superseded[name]
        while pending_deletes and now - pending_deletes[0][0] >= retention:
            _, path = pending_deletes.popleft()
            Location(self.spark, path).remove()
            parent_dir = Location(self.spark, path.rpartition("/")[0])
            if (
                path.startswith(f"{parent_dir.path}/{_BUCKET_COLUMN}=")
                and not parent_dir.names()
            ):
                parent_dir.remove()


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
