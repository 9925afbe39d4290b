"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory, with file operations on paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def create(self) -> str:
        """Create the directory if it does not exist, and return its path."""
        self._fs.mkdirs(self._to_path(self.path))
        return self.path

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file and any missing parent directories."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file and any missing parent directories."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. If the destination is an existing directory, the source is moved into it."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        self._fs.rename(self._at(name), target)

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory if it exists."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")
