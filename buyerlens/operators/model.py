"""The trained segmentation model, which assigns clients to named segments."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.centroids import CENTROIDS_SCHEMA, Centroids
from buyerlens.operators.encoding import Encoding
from buyerlens.operators.master import fill_nulls
from buyerlens.operators.naming import attach_segments
from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.session import run_concurrently

_SEGMENTS_SCHEMA = "cluster int, segment_id int, segment_name string"


@dataclass(frozen=True)
class SegmentModel:
    """A feature encoding, centroids in its vector space and a cluster-to-segment lookup, saved as Parquet tables."""

    encoding: Encoding
    centroids: Centroids
    segments: DataFrame

    def save(self, path: str) -> None:
        if not np.isfinite(self.centroids.centres).all():
            raise ValueError("A model whose centroids are not finite cannot be saved")
        spark = self.segments.sparkSession
        write_jobs = [
            lambda: self.encoding.save(path),
            lambda: self.centroids.to_table(spark)
            .coalesce(1)
            .write.parquet(f"{path}/centroids"),
            lambda: self.segments.coalesce(1).write.parquet(f"{path}/segments"),
        ]
        run_concurrently(spark, write_jobs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        encoding = Encoding.load(spark, path)
        centroids = spark.read.schema(CENTROIDS_SCHEMA).parquet(f"{path}/centroids")
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
        return cls(
            encoding,
            Centroids.from_table(centroids, encoding.width),
            prepare_lookup_table(segments),
        )

    def score(self, master_rows: DataFrame) -> DataFrame:
        """Add ``unseen_values``, the nearest cluster, the distance to it and its segment, without refitting the model.

        Missing scores and ages are imputed with the training medians, so a client's result doesn't depend on other rows.
        """
        encoded = self.encoding.encode(fill_nulls(master_rows, self.encoding.fills))
        assigned = encoded.withColumn("nearest", self.centroids.nearest())
        return attach_segments(
            assigned.select(*master_rows.columns, "unseen_values", "nearest.*"),
            self.segments,
            "left",
        )
