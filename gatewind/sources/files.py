"""File operations needed for commits, using the same Hadoop file system that Spark resolves for a path."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Names are relative to it, and nothing is overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop.Path(path).getFileSystem(self._configuration)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is the same for all equivalent forms of the path."""
        return self._files.makeQualified(self._hadoop.Path(self.path)).toString()

    def _locate(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._locate(pattern)) or []
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Atomically rename a file or directory. Return False if the destination already exists."""
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._configuration
        )
        no_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            file_context.rename(self._locate(name), self._locate(new_name), no_options)
        except Py4JJavaError:
            if self.has(new_name):
                return False
            raise
        return True
