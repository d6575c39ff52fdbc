"""A commit log of numbered JSON files that tracks the current data directories."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tillbook.storage import Folder


class CommitLog:
    """Version history of a dataset with one writer at a time.

    Data is always written to a new directory, then published atomically by a small commit file. Readers
    therefore see either the old or the new version, and an interrupted write is never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_commits")
        self._known_version = 0

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` before the first commit."""
        # Versions are contiguous, so an exponential search finds the latest without listing the whole log.
        version, stride = self._known_version, 1
        while stride:
            if self._folder.holds(_commit_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version, self.entry(version)

    def entry(self, version: int) -> dict:
        """Return the commit entry for ``version``."""
        return (
            json.loads(self._folder.read_text(_commit_file_name(version)))
            if version
            else {}
        )

    def commit(self, version: int, entry: dict) -> None:
        """Publish ``entry``. Raises ``FileExistsError`` if another writer has already committed ``version``."""
        self._folder.create_text(
            _commit_file_name(version), json.dumps(entry, indent=1)
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
