"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path. Unlike `uri`, it is not percent-encoded."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def n_bytes(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if the path does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def n_files(self) -> int:
        return (
            self._files.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._as_path(target)):
            raise OSError(f"cannot move {self.uri()} to {target}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits. Fails if the path exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def write_note(self, text: str) -> None:
        """Write a small text file, overwriting any existing one."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
