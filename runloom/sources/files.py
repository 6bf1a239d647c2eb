"""File utilities for any Hadoop file system that Spark is configured to use."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_any(self, pattern: str) -> bool:
        """Check whether any entry in the directory matches a glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"cannot create {name} in {self.path}")

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, randomly named directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/runloom-scratch-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a subdirectory into ``target`` under a new random name. Both must be on the same file system."""
        self._fs.mkdirs(target._path)
        if not self._fs.rename(self._child(name), target._child(uuid4().hex)):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def try_rename(self, name: str, target: Folder) -> bool:
        """Rename a subdirectory to the new path ``target``. Return False on failure, e.g. across mounts."""
        if not self._fs.getUri().equals(target._fs.getUri()):
            return False
        self._fs.mkdirs(target._path.getParent())
        try:
            return self._fs.rename(self._child(name), target._path)
        except Py4JJavaError:
            return False

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
