"""Versioned outputs with atomic commits.

Each run writes a new numbered folder and commits it by writing a small metadata file last. The
highest committed version is current, so a failed run leaves the previous result readable and a
merge can read the version it replaces. Each location supports one writer at a time.

Fully overwritten tables use a simpler layout: their data is always in `version=current`.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodline.session import run_concurrently, empty_frame
from moodline.storage.files import Location, ManagedFolder

CURRENT = "version=current"

_METADATA_FILE = "_notes.json"
_SCHEMA_FILE = "_schema.json"


def _version_prefix(number: int) -> str:
    return f"version-{number:09d}"


@dataclass(frozen=True)
class Version:
    """A folder of Parquet tables and their metadata (`notes`)."""

    folder: Location
    notes: dict

    @property
    def number(self) -> int:
        """The version number, starting at 1 for each location."""
        return self.notes["number"]

    def write(self, frame: DataFrame, name: str = "rows") -> None:
        """Write a table to a draft version."""
        frame.write.parquet(f"{self.folder.path}/{name}")
        self.declare(frame.schema, [f"{self.folder.name}/{name}"], name)

    def declare(self, schema: StructType, parts: list[str], name: str = "rows") -> None:
        """Register a table's schema and data folders, which may belong to any version."""
        self.notes["tables"][name] = {"schema": schema.jsonValue(), "parts": parts}

    def parts(self, name: str = "rows") -> list[str]:
        """Return a table's data folders, relative to the location."""
        return self.notes["tables"][name]["parts"]

    def all_parts(self) -> set[str]:
        """Return the data folders of all tables."""
        return {part for name in self.notes["tables"] for part in self.parts(name)}

    def read(self, name: str = "rows", parts: list[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the folders in `parts`."""
        spark = self.folder.spark
        location = self.folder.path.rpartition("/")[0]
        schema = StructType.fromJson(self.notes["tables"][name]["schema"])
        paths = [
            f"{location}/{part}"
            for part in (self.parts(name) if parts is None else parts)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )


class Versions:
    """Manages the versions stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = Location(spark, location)
        self._own: list[Version] = []
        self._still_used: dict[ManagedFolder, set[str]] = {}

    @cached_property
    def current(self) -> Version | None:
        """The latest version, cached after the first listing and updated by `publish`."""
        published = self._published("version")
        return self._load(published[-1]) if published else None

    def get(self, number: int | None = None) -> Version:
        """Load a version, by default the latest. Raise `FileNotFoundError` if it does not exist."""
        published = self._published(
            "version" if number is None else _version_prefix(number)
        )
        if not published:
            error_prefix = "no version" if number is None else f"no version {number}"
            raise FileNotFoundError(
                f"{error_prefix} is published at {self.location.path}"
            )
        return self._load(published[-1])

    @contextmanager
    def publish(self, **metadata: object) -> Iterator[Version]:
        """Yield a draft version to write to, and commit it if the block succeeds."""
        number = self.current.number + 1 if self.current else 1
        folder = ManagedFolder(self.location, _version_prefix(number))
        draft = Version(folder, {"number": number, "tables": {}, **metadata})
        try:
            yield draft
            if self._published(_version_prefix(number)):
                raise FileExistsError(
                    f"another job has published to {self.location.path}"
                )
        except Exception:
            folder.remove()
            raise
        (folder / _METADATA_FILE).write_json(draft.notes)
        self.current = draft
        self._own.append(draft)

    def remove_superseded(self, n_retained: int) -> None:
        """Delete data this instance wrote that its latest `n_retained` versions no longer use."""
        for version in self._own[:-n_retained]:
            written_parts = (
                part
                for part in version.all_parts()
                if part.startswith(version.folder.name)
            )
            self._still_used[version.folder] = set(written_parts)
        del self._own[:-n_retained]
        referenced_parts = self._own[0].all_parts()
        for folder, parts in list(self._still_used.items()):
            for part in parts - referenced_parts:
                folder.remove(part.partition("/")[2])
            parts &= referenced_parts
            if not parts:
                folder.remove()
                del self._still_used[folder]

    def _published(self, prefix: str) -> list[str]:
        if not self.location.exists() or self.location.names("*:*"):
            # Hadoop globbing fails if any entry's name contains a colon. Outputs never have one.
            return []
        metadata_files = self.location.find(f"{prefix}-*/{_METADATA_FILE}")
        return [path.partition("/")[0] for path in metadata_files]

    def _load(self, name: str) -> Version:
        folder = self.location / name
        return Version(folder, (folder / _METADATA_FILE).read_json())


def publish_table(frame: DataFrame, location: str) -> None:
    """Overwrite the table at `location`, so that any Parquet reader sees only the new rows.

    The previous run's data is moved to a hidden folder, `_run-*/replaced`, which is safe to delete.
    """
    root = Location(frame.sparkSession, location)
    current_folder = _resolve_current_folder(root)
    run_folder = ManagedFolder(root, "_run")
    try:
        frame.write.parquet(f"{run_folder.path}/rows")
        (run_folder / f"rows/{_SCHEMA_FILE}").write_json(frame.schema.jsonValue())
    except Exception:
        run_folder.remove()
        raise
    if is_overwrite := current_folder.exists():
        current_folder.rename(run_folder / "replaced")
    (run_folder / "rows").rename(current_folder)
    if not is_overwrite:
        run_folder.remove()


def _resolve_current_folder(root: Location) -> Location:
    """Return the current data folder, completing any commit interrupted between its two renames."""
    current_folder = root / CURRENT
    if not current_folder.exists():
        for replaced_path in root.find("_run-*/replaced"):
            if (staging_folder := (root / replaced_path).parent / "rows").exists():
                staging_folder.rename(current_folder)
    return current_folder


def has_table(spark: SparkSession, location: str) -> bool:
    """Return whether `publish_table` has written a table to `location`."""
    return _resolve_current_folder(Location(spark, location)).exists()


def publish_tables(
    spark: SparkSession, dfs_by_location: Mapping[str, DataFrame]
) -> None:
    """Overwrite the tables at multiple locations concurrently."""
    run_concurrently(
        spark,
        *(
            partial(publish_table, df, location)
            for location, df in dfs_by_location.items()
        ),
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a table written by `publish_table` or an `UpsertTable`."""
    current_folder = _resolve_current_folder(Location(spark, location))
    if not current_folder.exists():
        return Versions(spark, location).get().read()
    schema = StructType.fromJson((current_folder / _SCHEMA_FILE).read_json())
    return spark.read.schema(schema).parquet(current_folder.path)
