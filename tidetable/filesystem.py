"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self._own_mark = uuid.uuid4().hex[:16]
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file; see ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The destination must not already exist."""
        temp_name = f".draft-{self.fresh_name()}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry within the same file system, failing if the destination exists."""
        if target.has(new_name):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._fs.rename(self._child(name), target._child(new_name)):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )

    def fresh_name(self) -> str:
        """Generate a unique name. Entries whose names contain it are owned by this instance."""
        return f"{self._own_mark}{uuid.uuid4().hex[:12]}"

    def remove_if_own(self, name: str) -> bool:
        """Delete an entry only if it was named using this instance's ``fresh_name``."""
        return self._own_mark in name and self._fs.delete(self._child(name), True)
