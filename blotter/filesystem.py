"""File operations missing from the DataFrame API, for any storage that Spark can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def size_in_bytes(self, directory: str) -> int:
        """Return the total size of all files under a directory."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(directory))

    def write_text(self, file_path: str, text: str = "") -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(file_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._files.delete(self._path(directory), True)
