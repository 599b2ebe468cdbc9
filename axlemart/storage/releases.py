"""Publish multiple tables atomically on storage that supports neither transactions nor atomic renames."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from axlemart.storage import paths
from axlemart.storage.layer import Layer

PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned releases, stored in ``release-<number>`` subfolders of ``folder``.

    The current release is the latest one with a ``_PUBLISHED`` marker file. Published releases are never
    modified or deleted, so a reader always sees a consistent snapshot from a single run.
    """

    spark: SparkSession
    folder: str

    def latest_number(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        for name in reversed(paths.list_names(self.spark, self.folder)):
            release_match = re.fullmatch(r"release-(\d+)", name)
            if release_match and paths.exists(
                self.spark, paths.join(self.folder, name, PUBLISHED_MARKER)
            ):
                return int(release_match[1])
        return 0

    def numbered(self, number: int) -> Layer:
        """Return the layer for the given release number."""
        return Layer(self.spark, paths.join(self.folder, f"release-{number:06d}"))

    def current(self) -> Layer:
        """Return the current release's layer, which is empty if nothing has been published."""
        return self.numbered(self.latest_number())

    @contextmanager
    def publishing(self) -> Iterator[Layer]:
        """Yield the next release and publish it if the block succeeds. On failure, the next attempt overwrites it."""
        release = self.numbered(self.latest_number() + 1)
        yield release
        paths.write_text(self.spark, paths.join(release.folder, PUBLISHED_MARKER), "")
