"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Access to Hadoop-compatible paths with the session's credentials."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        fs, hadoop_path = self._open(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, draft_path: str) -> None:
        """Create a file atomically by writing and renaming ``draft_path``. Never overwrites."""
        fs, temp_path = self._open(draft_path)
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.delete(hadoop_path, True)
