"""Read and write small metadata files on any file system Spark supports, such as HDFS or an object store."""

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. Paths are relative to its absolute `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_class(root).getFileSystem(hadoop_conf)
        self.root = (
            self._file_system.makeQualified(self._path_class(root))
            .toString()
            .rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._file_system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the sorted names in a directory, excluding hidden and marker files, or [] if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def bytes_in(self, path: str) -> int:
        return self._file_system.getContentSummary(self._path(path)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
        matches = self._file_system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_json(self, path: str) -> dict:
        stream = self._file_system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        target_path = self._path(path)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.partial"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{path}")

    def _path(self, path: str):
        return self._path_class(f"{self.root}/{path}")
