"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system directory, used for listings and JSON files of a few kilobytes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def read_json(self, name: str) -> dict:
        """Read and parse the JSON file ``name``."""
        if not self._fs.exists(self._child(name)):
            raise FileNotFoundError(f"{self.path}/{name} does not exist.")
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run.")

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Callers should only delete entries they created."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)


class Versions:
    """The numbered commit log in ``<path>/versions``. ``latest`` is empty before any commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/versions")
        commit_files = [name for name in self._folder.names() if name.endswith(".json")]
        self.latest = self._folder.read_json(commit_files[-1]) if commit_files else {}

    def add(self, **metadata: object) -> None:
        """Commit the next version, or raise ``FileExistsError`` if it already exists."""
        version = {"number": self.latest.get("number", 0) + 1, **metadata}
        self._folder.create_json(f"{version['number']:010d}.json", version)
        self.latest = version
