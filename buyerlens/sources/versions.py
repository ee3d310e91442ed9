"""Atomic, versioned publishing of results.

Each write goes to a new numbered subfolder and creates its commit marker last. Readers use the highest committed
version, so a failed or in-progress write leaves the previous result current, and nothing is overwritten or deleted.
A folder supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from buyerlens.support import files

COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


class MissingResultError(FileNotFoundError):
    """Raised when an expected result has not been published or is missing."""


@dataclass(frozen=True)
class Version:
    """One version of a result: its subfolder and the JSON metadata (``note``) stored in its commit marker."""

    path: str
    note: dict


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_child_names(spark, folder)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    ]


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version in a folder, or ``None`` if there is none."""
    for name in reversed(_list_version_names(spark, folder)):
        marker_path = f"{folder}/{name}/{COMPLETE_MARKER}"
        if files.exists(spark, marker_path):
            return Version(
                f"{folder}/{name}", json.loads(files.read_text(spark, marker_path))
            )
    return None


def get_published_path(spark: SparkSession, folder: str, *required_tables: str) -> str:
    """Return the path of the current version, after checking that it contains the required tables."""
    version = get_current_version(spark, folder)
    if version is None:
        raise MissingResultError(
            f"Nothing has been published in {folder}; run the job that writes it first"
        )
    for name in required_tables:
        if all(
            child.startswith(("_", "."))
            for child in files.list_child_names(spark, f"{version.path}/{name}")
        ):
            raise MissingResultError(
                f"The result '{name}' is missing from {version.path}; publish it again"
            )
    return version.path


@contextmanager
def publish_version(
    spark: SparkSession, folder: str, metadata: dict | None = None
) -> Iterator[Version]:
    """Yield the next version to write to, and commit it if the block exits without an error."""
    existing_versions = _list_version_names(spark, folder)
    next_number = int(existing_versions[-1][1:]) + 1 if existing_versions else 1
    version = Version(f"{folder}/v{next_number:08d}", dict(metadata or {}))
    yield version
    files.write_text_atomically(
        spark, f"{version.path}/{COMPLETE_MARKER}", json.dumps(version.note)
    )
