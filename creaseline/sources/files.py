"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Every ``path`` is relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(self._hadoop_path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists. File system errors propagate."""
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """List a directory's entry names. A missing directory gives an empty list; other errors propagate."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )

    def data_sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of a Parquet file, or of each one in a directory, keyed by relative path."""
        directory = path.rpartition("/")[0] if path.endswith(".parquet") else path
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._path(path))
        }
        return {
            f"{directory}/{file_name}": sizes[file_name]
            for file_name in sorted(sizes)
            if file_name.endswith(".parquet")
        }

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, temp_path: str) -> None:
        """Atomically create a small text file by writing to ``temp_path`` and renaming it."""
        self.write_bytes(temp_path, text.encode())
        if self._system.exists(self._path(path)) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"{self.root}/{path} was written by someone else")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Use only on paths created by this process."""
        self._system.delete(self._path(path), True)

    def _path(self, path: str):
        return self._hadoop_path(f"{self.root}/{path}")
