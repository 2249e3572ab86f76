"""Lightweight I/O helpers for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path(self.location))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        location = f"{self.location}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(location))
        self._fs.deleteOnExit(self._path(location))
        return location

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._fs.getContentSummary(self._path(self.location)).getLength()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current job."""
        self._fs.delete(self._path(self.location), True)

    def json_files(self) -> list[str]:
        """Return the sorted JSON file names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(self.location))
        )
        return sorted(name for name in names if name.endswith(".json"))

    def read_json(self, name: str) -> dict[str, Any]:
        stream = self._fs.open(self._path(self.location, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict[str, Any]) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._path(self.location, f"_{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        target_path = self._path(self.location, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name} was written by another job")


def read_first_bytes(
    spark: SparkSession, files: Sequence[str], num_bytes: int
) -> list[bytes]:
    """Read the first ``num_bytes`` bytes of each file, decompressing it if its extension matches a codec."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_prefix(file: str) -> bytes:
        path = path_class(file)
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    with ThreadPoolExecutor() as pool:
        return list(pool.map(read_prefix, files))
