"""File operations used by the writers, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def qualified(self) -> str:
        """The fully qualified URI, as required by a catalog."""
        return self._files.makeQualified(self._path).toString()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in the folder, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, target: "Location") -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(target.parent._path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        # Bypass Hadoop's local checksum file, which would make reads fail after a manual edit.
        adds_checksums = (
            self._files.getUri().getScheme() == "file"
            and "getRawFileSystem" in dir(self._files)
        )
        fs = self._files.getRawFileSystem() if adds_checksums else self._files
        stream = fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
