"""Segment clients by externally supplied labels, such as the groups assigned by sales staff."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from buyerlens.operators.centroids import Centroids, compute_position_moments
from buyerlens.operators.clients import attach_labels, deduplicate_clients
from buyerlens.operators.encoding import Encoding
from buyerlens.operators.extras import pack_extras
from buyerlens.operators.kmeans import refine_centroids
from buyerlens.operators.listings import aggregate_purchase_totals
from buyerlens.operators.master import Master, assemble_master
from buyerlens.operators.model import SegmentModel
from buyerlens.operators.naming import build_segment_lookup, attach_segments
from buyerlens.operators.points import Points
from buyerlens.operators.segments import build_metrics_document, summarize_segments
from buyerlens.operators.validation import rank_labellings
from buyerlens.plans.results import METRICS_DIR, MODEL_DIR, write_results
from buyerlens.sources.tables import publish, write_json_document
from buyerlens.sources.versions import publish_version
from buyerlens.support.session import run_concurrently

MAIN_LABELLING = "desk_group"
LABELLINGS = ("coarse_group", MAIN_LABELLING, "fine_group")


@dataclass(frozen=True)
class LabelledClients:
    """A master table with label columns, and the results derived from it. Each step is computed lazily.

    The ``cluster`` column is a copy of the ``main`` labelling, and is null for unlabelled clients.
    """

    master: Master
    main: str
    labellings: Sequence[str]

    @classmethod
    def build(
        cls,
        raw_clients: DataFrame,
        raw_listings: DataFrame,
        labels: DataFrame,
        main_labelling: str = MAIN_LABELLING,
        labellings: Sequence[str] = LABELLINGS,
        without: Sequence[str] = (),
    ) -> "LabelledClients":
        clients = attach_labels(
            deduplicate_clients(pack_extras(raw_clients)), labels, labellings
        ).drop("label_rows")
        master = assemble_master(
            clients.withColumn("cluster", col(main_labelling)),
            aggregate_purchase_totals(raw_listings),
            without,
        )
        return cls(master, main_labelling, labellings)

    @cached_property
    def segments(self) -> DataFrame:
        return build_segment_lookup(self.master.table)

    @cached_property
    def segmented(self) -> DataFrame:
        """The labelled clients with their named segments."""
        return attach_segments(self.master.table.drop(*self.labellings), self.segments)

    @cached_property
    def encoding(self) -> Encoding:
        """The feature encoding, fitted on both labelled and unlabelled clients."""
        return Encoding.fit(self.master)

    @cached_property
    def points(self) -> Points:
        """All clients with their feature vectors."""
        return self.encoding.points(self.master)

    @cached_property
    def centroids(self) -> Centroids:
        """The mean feature vector of each cluster."""
        return Centroids.from_table(
            compute_position_moments(self.points.table.filter("cluster IS NOT NULL")),
            self.points.width,
        )

    @cached_property
    def model(self) -> SegmentModel:
        """The nearest-centroid model for the main labelling."""
        spark = self.master.table.sparkSession
        centroids, segments = run_concurrently(
            spark, [lambda: self.centroids, lambda: self.segments]
        )
        return SegmentModel(self.encoding, centroids, segments)

    def refitted(self) -> DataFrame:
        """Run K-Means initialised with the label centroids.

        Returns each client's original ``start_cluster`` with the resulting ``cluster`` and ``inertia``. If no client
        is labelled, there are no initial centroids and the result is empty.
        """
        with self.points.cached() as cached_points:
            fit = refine_centroids(cached_points, self.centroids)
        result_columns = {
            "start_cluster": col("cluster"),
            "cluster": fit.centroids.label(),
            "inertia": lit(fit.inertia),
        }
        return self.points.table.filter(lit(len(fit.sizes) > 0)).withColumns(
            result_columns
        )

    def quality(self) -> tuple[int | None, float | None]:
        """Return the cluster count of the best labelling by silhouette, and the main labelling's silhouette score."""
        rankings = {
            row.labelling: row
            for row in rank_labellings(self.points, self.labellings).collect()
        }
        return (
            next((row.k for row in rankings.values() if row.is_best), None),
            rankings[self.main].silhouette,
        )

    def publish_metrics(self, output_dir: str) -> DataFrame:
        """Publish only the metrics document, and return it as stored."""
        segmented, quality = self._segmented_and_quality()
        return publish(
            build_metrics_document(segmented, summarize_segments(segmented), *quality),
            output_dir,
            METRICS_DIR,
            write_json_document,
        )

    def publish(self, output_dir: str, with_model: bool = False) -> None:
        """Publish the segments as the current result set. Set ``with_model`` to also save the model for scoring."""
        segmented, quality = self._segmented_and_quality()
        with publish_version(segmented.sparkSession, output_dir) as version:
            write_results(segmented, *quality, version.path)
            if with_model:
                self.model.save(f"{version.path}/{MODEL_DIR}")

    def _segmented_and_quality(self) -> list:
        return run_concurrently(
            self.master.table.sparkSession, [lambda: self.segmented, self.quality]
        )
