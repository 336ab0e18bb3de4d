"""Atomic commits for files written by Spark.

A job writes its output to a new folder and then commits a small numbered JSON manifest that points to it. Readers use
the highest version number, so they never see partial output. Versions are never overwritten or deleted.
"""

import json
import os
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from takthouse.errors import ConcurrentWriteError


class Versions:
    """A log of numbered manifest files under `folder`, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest, or `(0, {})` if no version exists.

        Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
        """
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return 0, {}
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )
        stream = self._files.open(self._file_of(latest_version))
        try:
            return latest_version, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, version: int, manifest: dict) -> None:
        """Commit `manifest` as `version`, raising `ConcurrentWriteError` if that version already exists."""
        temp_path = self._path(f"{self.folder}/_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if not self._is_absent(version) or not self._claim(
            temp_path, self._file_of(version)
        ):
            raise ConcurrentWriteError(
                f"Version {version} already exists in {self.folder}."
            )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern` on the same file system."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def _claim(self, temp_path, target_path) -> bool:
        """Atomically move `temp_path` to `target_path`, returning False if another writer already created it.

        An HDFS rename fails if the target exists. On a local or mounted disk a rename would overwrite it, so use a
        hard link, which fails instead.
        """
        if self._files.getUri().getScheme() != "file":
            return self._files.rename(temp_path, target_path)
        try:
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)
        return True

    def _file_of(self, version: int):
        return self._path(f"{self.folder}/_versions/{version:012d}.json")

    def _is_absent(self, version: int) -> bool:
        return not self._files.exists(self._file_of(version))
