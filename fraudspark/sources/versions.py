"""Atomic, versioned outputs.

A run writes its output to a new subfolder and then publishes it by creating an empty marker file. Readers
use the latest published version, so a rerun replaces the output atomically and a failed run leaves the
previous version intact. This module never deletes data; superseded versions are left to retention policies.
"""

import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fraudspark.sources import files

PUBLISHED_MARKER = "_PUBLISHED"

_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-\d+")


class Version(NamedTuple):
    """The number and path of one output version."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    _seen_published: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield the latest published attempt of each version, newest first, optionally only those below ``before``."""
        for name in reversed(files.list_directory(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and (before is None or int(match[1]) < before):
                version = Version(int(match[1]), f"{self.path}/{name}")
                if name in self._seen_published or files.exists(
                    self.spark, f"{version.path}/{PUBLISHED_MARKER}"
                ):
                    self._seen_published.add(name)
                    before = version.number
                    yield version

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.newest_first(before), None)

    def current_path(self) -> str:
        """Return the path of the latest published version. Raises if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(
                f"No complete output has been published in {self.path}"
            )
        return latest.path

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        latest = self.latest()
        return 0 if latest is None else latest.number + 1

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an exception."""
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        version = Version(
            version_number, f"{self.path}/v{version_number:08d}-{time.time_ns()}"
        )
        yield version
        files.create_text(self.spark, f"{version.path}/{PUBLISHED_MARKER}", "")

    def publish_table(
        self, df: DataFrame, version_number: int | None = None
    ) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        with self.publishing(version_number) as version:
            df.write.parquet(version.path)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read_table(self) -> DataFrame:
        """Read the latest published Parquet table."""
        return self.spark.read.parquet(self.current_path())
