"""Directory and small-file utilities for any Hadoop-compatible file system configured in Spark."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """Return the names of the entries directly under ``path``, or an empty set if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file. Omit ``text`` to create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class CreatedPaths:
    """Track the paths created by the current run and restrict deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def __contains__(self, path: str) -> bool:
        return path in self._paths

    def add(self, path: str) -> None:
        """Record that this run created ``path`` and all of its contents."""
        self._paths.add(path)

    def remove(self, path: str) -> bool:
        """Recursively delete ``path`` if this run created it. Return whether the path was tracked."""
        if path not in self._paths:
            return False
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
        self._paths.discard(path)
        return True

    def replace(self, path: str, replacement_path: str) -> None:
        """Replace ``path`` with ``replacement_path``. Both must have been created by this run."""
        (fs, dst), (_, src) = _get_fs_and_path(self._spark, path), _get_fs_and_path(
            self._spark, replacement_path
        )
        if not (replacement_path in self and self.remove(path) and fs.rename(src, dst)):
            raise OSError(f"Could not put {replacement_path} in the place of {path}.")
        self._paths ^= {path, replacement_path}

    def remove_at_exit(self) -> None:
        """Mark the currently tracked paths for deletion when the application exits."""
        for path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.deleteOnExit(hadoop_path)
