"""Hadoop file system helpers for operations that Spark's readers and writers don't cover."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a path's immediate subdirectories."""
    fs, hadoop_path = _resolve(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the path's file count, size and modification time, for change detection."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file with the same guarantees as ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class ManagedFolder:
    """A uniquely named directory created by this process. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._spark = spark
        self._system, self._target = _resolve(spark, self.path)
        self._system.mkdirs(self._target)

    def hand_over(self, subfolder: str, destination: str) -> None:
        """Move a subdirectory to a new path on the same file system."""
        source, target = (
            _resolve(self._spark, path)[1]
            for path in (f"{self.path}/{subfolder}", destination)
        )
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot move {subfolder} to {destination}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._target)
