"""Keyed merge-on-read Parquet tables whose write cost scales with the delivery size, not the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerlens.sources.versions import (
    MissingResultError,
    get_current_version,
    publish_version,
)

# Once a table has this many parts, the next write compacts them into one.
MAX_PARTS = 16


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as a few parts, which ``fold`` merges into one row per key on read.

    ``fold`` must preserve the schema and return the same rows whether or not some parts were already compacted. Writes
    are atomic: each creates a new version whose commit marker lists the active parts and the batches they include.
    """

    spark: SparkSession
    folder: str
    fold: Callable[[DataFrame], DataFrame]

    def _note(self) -> dict:
        version = get_current_version(self.spark, self.folder)
        return version.note if version else {"parts": [], "sources": {}, "writes": 0}

    @property
    def writes(self) -> int:
        """The number of deliveries or batches committed to the table."""
        return self._note()["writes"]

    @property
    def sources(self) -> dict[str, dict]:
        """The last committed ``batch`` and its details for each source, ordered by the source's first write."""
        return self._note()["sources"]

    def read(self) -> DataFrame:
        """Read the table as of the last committed write."""
        metadata = self._note()
        if not metadata["parts"]:
            raise MissingResultError(f"Nothing has been stored in {self.folder} yet")
        return (
            self._parts(metadata)
            if len(metadata["parts"]) == 1
            else self.fold(self._parts(metadata))
        )

    def apply(self, df: DataFrame, source: str, batch: int = 0, **details) -> bool:
        """Merge rows with unique keys, unless this source's batch is already committed. Return whether it wrote."""
        metadata = self._note()
        if (
            source in metadata["sources"]
            and batch <= metadata["sources"][source]["batch"]
        ):
            return False
        if len(metadata["parts"]) >= MAX_PARTS:
            df, metadata["parts"] = self.fold(self._parts(metadata).unionByName(df)), []
        with publish_version(self.spark, self.folder) as version:
            df.write.parquet(f"{version.path}/rows")
            version.note.update(
                parts=[*metadata["parts"], version.path.rpartition("/")[2]],
                sources=metadata["sources"] | {source: {"batch": batch, **details}},
                writes=metadata["writes"] + 1,
                schema=df.schema.jsonValue(),
            )
        return True

    def _parts(self, metadata: dict) -> DataFrame:
        paths = (f"{self.folder}/{part}/rows" for part in metadata["parts"])
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )
