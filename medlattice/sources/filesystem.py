"""Small-file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this is not an existing directory."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: "Location") -> None:
        """Rename this path within the same file system. Never overwrites an existing target."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_folder(self) -> "OwnFolder":
        """Create a directory, failing if the path already exists."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(self._path.toString())
        return OwnFolder(self._files, self._path)


class OwnFolder:
    """A directory created by this run. These are the only paths the library can delete."""

    def __init__(self, filesystem, path):
        self._files = filesystem
        self._path = path

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def delete_when_application_ends(self) -> None:
        self._files.deleteOnExit(self._path)
