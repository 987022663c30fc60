"""Minimal wrappers around the Hadoop FileSystem API, for any file system that Spark supports."""

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme and host if omitted."""
        return self.java_uri().toASCIIString()

    def java_uri(self) -> object:
        return self._files.makeQualified(self._path).toUri()

    def address(self) -> str:
        """Return the unescaped, fully qualified path that Spark readers, writers and SQL expect."""
        return self._files.makeQualified(self._path).toString()

    def sql(self) -> str:
        escaped = self.address().replace("\\", r"\\").replace("'", r"\'")
        return f"'{escaped}'"

    def children(self, pattern: str = "*") -> list[str]:
        """List relative paths matching a glob pattern; empty if this folder does not exist."""
        entries = self._files.globStatus((self / pattern)._path) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


class ManagedFolder:
    """A folder owned by this run, which must not exist yet. The library deletes no other folders."""

    def __init__(self, location: Location):
        if location.exists():
            raise FileExistsError(location.uri())
        self._path = location._path
        self._files = location._files

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
