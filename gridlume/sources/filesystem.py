"""File and folder operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_COPY_BUFFER_BYTES = 2**20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that tasks can access it without Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's sorted entry names, except those Spark treats as hidden. Returns ``[]`` for a missing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Find the first non-empty, non-hidden file at or directly under ``path``, without a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if (
            status.isFile()
            and status.getLen() > 0
            and not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
        ):
            return status.getPath().toString()
    return None


def iter_file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield file sizes in bytes for URIs from ``DataFrame.inputFiles``. Each folder is listed lazily and only once."""
    names_by_folder = defaultdict(set)
    for uri in uris:
        folder, _, name = unquote(uri).rpartition("/")
        names_by_folder[folder].add(name)
    for folder, file_names in names_by_folder.items():
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/")
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if status.getPath().getName() in file_names:
                yield status.getLen()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def concat_files(spark: SparkSession, files: Sequence[str]) -> str:
    """Concatenate temporary files from one folder in order and return the output path.

    The input files may be modified or deleted. HDFS only relinks their blocks; on a file system without ``concat``,
    their bytes are streamed into a new file.
    """
    fs, first_path = _get_fs_and_path(spark, files[0])
    remaining_paths = (_get_fs_and_path(spark, path)[1] for path in files[1:])
    non_empty_paths = [
        hadoop_path
        for hadoop_path in remaining_paths
        if fs.getFileStatus(hadoop_path).getLen() > 0
    ]
    if not non_empty_paths:
        return files[0]
    sources = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(non_empty_paths)
    )
    sources[:] = non_empty_paths
    try:
        fs.concat(first_path, sources)
        return files[0]
    except UnsupportedOperationException:
        merged_path = f"{files[0]}-joined"
        io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(
            fs.create(_get_fs_and_path(spark, merged_path)[1], False)
        ) as target:
            for hadoop_path in (first_path, *non_empty_paths):
                with closing(fs.open(hadoop_path)) as source:
                    io_utils.copyBytes(source, target, _COPY_BUFFER_BYTES)
        return merged_path


class CreatedFolderTracker:
    """Track the folders created by a run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Track ``path`` only if it does not exist yet. Call this before writing to it."""
        if not exists(self._spark, path):
            self._paths.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete ``path`` if it is a tracked folder or a direct child of one; otherwise do nothing."""
        if not self._paths.isdisjoint({path, path.rpartition("/")[0]}):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.discard(path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path on the same file system as ``parent``, and delete it on exit."""
    tracker = CreatedFolderTracker(spark)
    path = tracker.claim(f"{parent}/_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        tracker.discard(path)
