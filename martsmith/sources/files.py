"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._locate()).toString()

    def split(self) -> tuple[Folder, str]:
        """Return the parent folder and this folder's base name."""
        qualified_path = self._fs.makeQualified(self._locate())
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def files(self, name: str) -> list[str]:
        """Recursively list data files at ``name``. Like Spark, skip entries that start with a dot or an underscore."""
        if self._fs.isFile(self._locate(name)):
            return [name]
        return [
            file
            for entry in self._visible(name)
            for file in self.files(f"{name}/{entry}")
        ]

    def _visible(self, name: str) -> list[str]:
        return [entry for entry in self.names(name) if not entry.startswith((".", "_"))]

    def size(self, name: str = "") -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
        target = self._locate(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def merge(self, name: str, target_name: str) -> None:
        """Merge any data files from one subfolder into another, using as few renames as possible."""
        if self.exists(target_name):
            for entry in self._visible(name):
                self.merge(f"{name}/{entry}", f"{target_name}/{entry}")
        elif self.exists(name):
            self.move(name, target_name)

    def create(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._fs.deleteOnExit(self._locate(name))
        return name

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders the caller has just created."""
        self._fs.cancelDeleteOnExit(self._locate(name))
        self._fs.delete(self._locate(name), True)
