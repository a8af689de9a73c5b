"""File system access for Python tasks, using Spark's Hadoop configuration."""

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow.fs

FileSystemFactory = Callable[[], pyarrow.fs.FileSystem]

# Maps PyArrow S3 client options to their Hadoop config keys under "fs.s3a.".
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def resolve_task_filesystem(
    scheme: str, authority: str | None, path: str, hadoop_conf: Mapping[str, str]
) -> tuple[FileSystemFactory, str]:
    """Return a serializable file system factory and the path in the format its client expects.

    Schemes other than local files and S3 use libhdfs, which loads the cluster's own Hadoop client
    for the scheme and receives the full configuration.
    """
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem, path
    if scheme in ("s3", "s3a"):
        options = {
            option: hadoop_conf[prefix + key]
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{authority}.")
            for option, key in _S3_OPTIONS.items()
            if hadoop_conf.get(prefix + key)
        }
        return partial(pyarrow.fs.S3FileSystem, **options), f"{authority}{path}"
    extra_conf = {**hadoop_conf, "fs.defaultFS": f"{scheme}://{authority or ''}/"}
    return (
        partial(pyarrow.fs.HadoopFileSystem, "default", 0, extra_conf=extra_conf),
        path,
    )
