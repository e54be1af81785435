"""File operations built on the Hadoop FileSystem API, so they work on local disks, HDFS and object stores."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches the optional scheme and authority of a path.
_URI_PREFIX_PATTERN = re.compile(r"([^:/]+:)?(//[^/]*)?")
# Folders allocated by this process, which are the only ones it may delete.
_managed_folders: set[str] = set()


class FileEntry(NamedTuple):
    """A file or folder in a listing. Size and modification time are 0 for folders."""

    path: str
    is_folder: bool
    n_bytes: int = 0
    modified_ms: int = 0

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]


def join(folder: str, *segments: str) -> str:
    """Join path segments with ``/``, which is the separator of every Hadoop file system."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape a path so that Spark readers do not interpret ``[1]`` or ``{a,b}`` in a name as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def unique_name(label: str) -> str:
    """Generate a folder or table name that is unique across runs and sorts chronologically."""
    return f"{label}_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether an existing path is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file in full, or the ``last`` bytes of a file of any size.

    Local checksum verification is skipped so that truncated files can still be read.
    """
    file_system, hadoop_path = _resolve_path(spark, path, checksums=False)
    offset = (
        0
        if last is None
        else max(0, file_system.getFileStatus(hadoop_path).getLen() - last)
    )
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in Spark's file listings."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly in a folder; none if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's direct children, including hidden and empty files. For a file, list only that file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    entries = []
    for status in file_system.listStatus(hadoop_path):
        attributes = (
            (True,)
            if status.isDirectory()
            else (False, status.getLen(), status.getModificationTime())
        )
        entries.append(FileEntry(status.getPath().toString(), *attributes))
    return sorted(entries)


def get_content_summary(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes, without fetching the file names."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_metadata`. Return an empty dict if it is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else {}
    except ValueError:
        return {}


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Persist a small metadata record as JSON for later runs."""
    write_bytes(spark, path, json.dumps(metadata, indent=1, sort_keys=True).encode())


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, overwriting any existing file. Atomic if the file system's rename is."""
    file_system, dst_path = _resolve_path(spark, destination)
    hadoop = spark._jvm.org.apache.hadoop.fs
    src_path = file_system.makeQualified(hadoop.Path(source))
    dst_path = file_system.makeQualified(dst_path)
    if file_system.exists(dst_path):
        # Only the FileContext API can overwrite an existing file on rename.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(src_path, dst_path, options)
    elif not (
        file_system.mkdirs(dst_path.getParent())
        and file_system.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not rename {source} to {destination}")


def allocate_managed_folder(parent: str, label: str) -> str:
    """Return a new, unique path under ``parent``, registered so that :func:`remove_managed_folder` can delete it."""
    folder = join(parent, unique_name(label))
    _managed_folders.add(folder)
    return folder


def remove_managed_folder(
    spark: SparkSession, folder: str, *child_segments: str
) -> None:
    """Delete a folder that this process obtained from :func:`allocate_managed_folder`, or one of its children.

    This is the only place where the library deletes files.
    """
    if folder not in _managed_folders:
        raise ValueError(f"{folder} was not made by this process")
    file_system, hadoop_path = _resolve_path(spark, join(folder, *child_segments))
    file_system.delete(hadoop_path, True)
    if not child_segments:
        _managed_folders.remove(folder)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, label: str, keep_with: str | None = None
) -> Iterator[str]:
    """Yield a managed folder path and delete the folder on exit, unless it contains the file ``keep_with``."""
    folder = allocate_managed_folder(parent, label)
    try:
        yield folder
    finally:
        if not (keep_with and exists(spark, join(folder, keep_with))):
            remove_managed_folder(spark, folder)


def _resolve_path(spark: SparkSession, path: str, checksums: bool = True):
    file_system, path_class = _get_file_system(
        spark, _URI_PREFIX_PATTERN.match(str(path))[0], checksums
    )
    return file_system, path_class(str(path))


@lru_cache(maxsize=32)
def _get_file_system(spark: SparkSession, store: str, checksums: bool):
    """Return the Hadoop ``FileSystem`` for the URI prefix ``store``, and the Hadoop ``Path`` class.

    The result is cached because looking them up takes more JVM calls than using them.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system = hadoop.Path(f"{store}/").getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    if not checksums and file_system.getUri().getScheme() == "file":
        checksum_file_system = file_system
        file_system = hadoop.RawLocalFileSystem()
        file_system.initialize(
            checksum_file_system.getUri(), checksum_file_system.getConf()
        )
    return file_system, hadoop.Path
