"""File utilities for any file system configured on the cluster."""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.storage.task_access import FileSystemFactory, resolve_task_filesystem

_BYTES_PER_TASK = 32 << 20
_MAX_NAME_BYTES = 255


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def n_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def n_tasks(self) -> int:
        """Return a size-based task count for heavy processing, with at least one task per core."""
        tasks_by_size = math.ceil(self.n_bytes() / _BYTES_PER_TASK)
        return max(self.spark.sparkContext.defaultParallelism, tasks_by_size)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def names(self, pattern: str) -> list[str]:
        """List the top-level file names that match a glob pattern, including names with colons."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._file_system.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Create a small JSON file."""
        self.write_bytes(json.dumps(content, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Move to `target`, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}: is another job writing there?"
            )

    def for_tasks(self) -> tuple[FileSystemFactory, str]:
        """Return a file system factory and path for Python tasks. The directory must exist."""
        uri = self._file_system.resolvePath(self._path).toUri()
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        is_local = uri.getScheme() == "file"
        settings = {} if is_local else dict(hadoop_conf.getPropsWithPrefix(""))
        return resolve_task_filesystem(
            uri.getScheme(), uri.getAuthority(), uri.getPath(), settings
        )


class ManagedFolder(Location):
    """A newly created, randomly named directory. Only this location type supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only `subpath` if given."""
        path = (self / subpath)._path if subpath else self._path
        self._file_system.cancelDeleteOnExit(path)
        self._file_system.delete(path, True)


def is_valid_file_name(name: Column) -> Column:
    """Check that a file name has no slash or NUL character and is within the length limit."""
    return ~name.rlike(r"[/\x00]") & (F.octet_length(name) <= _MAX_NAME_BYTES)


def encode_file_name(name: Column | str) -> Column:
    """Percent-encode only what is needed to prevent path traversal and let Spark read the file."""
    for character in "%/:\0":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.regexp_replace(F.regexp_replace(name, r"\A\.", "%2E"), r"\A_", "%5F")


def decode_file_name(name: Column | str) -> Column:
    """Decode a percent-encoded file name."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def write_named_files(
    chunks_df: DataFrame, output_dir: str, encode: Callable[[bytes], bytes] = bytes
) -> None:
    """Write files with custom names from the executors, which Spark's writers do not support.

    `chunks_df` has a relative `path` and `content`, which is passed through `encode`. A file's
    chunks must be consecutive rows in one partition. Each file is written to a hidden temporary
    path and then renamed, so readers never see partial files and task retries are idempotent.
    """
    target = Location(chunks_df.sparkSession, output_dir)
    target.make_folder()
    fs_factory, root = target.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = fs_factory()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            parent = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}.pending"
            file_system.create_dir(parent)
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                stream.writelines(encode(content) for _, content in file_rows)
            file_system.move(temp_path, f"{root}/{path}")
        yield from ()

    binary_df = chunks_df.select("path", F.col("content").cast("binary"))
    binary_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
