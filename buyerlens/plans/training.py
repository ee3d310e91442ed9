"""Training job: build named segments from the raw feeds, save the model and publish the result set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS
from buyerlens.functions.vectors import Block
from buyerlens.operators import segments
from buyerlens.operators.centroids import with_cluster_labels
from buyerlens.operators.encoding import Encoding
from buyerlens.operators.extras import pack_extras, unpack_extras
from buyerlens.operators.kmeans import KMeansFit, KMeansSettings, fit_kmeans
from buyerlens.operators.master import Master, build_master
from buyerlens.operators.microclusters import MicroClusters, find_micro_clusters
from buyerlens.operators.model import SegmentModel
from buyerlens.operators.naming import build_segment_lookup, attach_segments
from buyerlens.operators.points import Points
from buyerlens.operators.silhouette_estimate import estimate_silhouettes
from buyerlens.operators.ward import map_micro_clusters_to_ward_labels
from buyerlens.plans.results import (
    MASTER_DIR,
    MODEL_DIR,
    Results,
    load_results,
    write_results,
)
from buyerlens.schema import normalize_and_validate_columns
from buyerlens.sources.tables import write_csv
from buyerlens.sources.versions import get_current_version, publish_version
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import materialize
from buyerlens.support.session import run_concurrently

log = logging.getLogger(__name__)

SWEEP_DIR = "k_sweep"

_SWEEP_SCHEMA = """
    k int, inertia double, silhouette double, smallest_cluster bigint, largest_cluster bigint, is_best boolean
"""


@dataclass(frozen=True)
class TrainingSettings:
    """The number of clusters to train, the k values to sweep for evaluation only, and the accepted date formats."""

    k: int = 4
    swept_ks: Sequence[int] = range(2, 11)
    kmeans: KMeansSettings = KMeansSettings()
    date_forms: Sequence[str] = DEFAULT_DATE_FORMATS


@dataclass(frozen=True)
class SweepResult:
    """The elbow and silhouette ``curves``, the k with the best silhouette score, and the score at the configured k."""

    curves: DataFrame
    optimal_k: int | None
    silhouette: float | None


@dataclass(frozen=True)
class Trainer:
    """Runs the clustering steps on the encoded clients of a master table."""

    master: Master
    encoding: Encoding
    points: Points
    settings: TrainingSettings

    @classmethod
    def build(
        cls,
        raw_clients: DataFrame,
        raw_listings: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "Trainer":
        master = build_master(
            pack_extras(raw_clients), raw_listings, date_forms=settings.date_forms
        )
        encoding = Encoding.fit(master)
        return cls(master, encoding, encoding.points(master), settings)

    @cached_property
    def summary(self) -> MicroClusters:
        max_k = max(self.settings.k, *self.settings.swept_ks, 1)
        return find_micro_clusters(
            self.points, self.settings.kmeans.seed, at_least=max_k + 1
        )

    def fit(self) -> KMeansFit:
        """Fit K-Means for the configured k only."""
        with self.points.packed():
            return fit_kmeans(
                self.points, self.summary, [self.settings.k], self.settings.kmeans
            )[self.settings.k]

    @property
    def possible_ks(self) -> list[int]:
        return [k for k in self.settings.swept_ks if k < len(self.summary)]

    @cached_property
    def fits(self) -> dict[int, KMeansFit]:
        """K-Means fits for the configured k and for every swept k below the number of distinct vectors."""
        with self.points.packed():
            k_values = sorted({*self.possible_ks, self.settings.k})
            return fit_kmeans(self.points, self.summary, k_values, self.settings.kmeans)

    def sweep(self) -> SweepResult:
        """Evaluate all ``fits`` by silhouette score."""
        with self.points.cached() as cached_points:
            return self._labelled(cached_points.table, self.fits).sweep()

    def label(self, fits: dict[int, KMeansFit]) -> "Labelled":
        """Materialize the clients with their micro-cluster and their cluster for each fit, in a single pass."""
        return self._labelled(self.points.table, fits, micro=self.summary.seeds)

    def _labelled(
        self, encoded: DataFrame, fits: dict[int, KMeansFit], **seeds: Block
    ) -> "Labelled":
        labelled = with_cluster_labels(
            encoded, {f"k{k}": fit.centroids for k, fit in fits.items()}, seeds
        )
        return Labelled(self, fits, materialize(labelled, "labels"))

    def segment(self, fit: KMeansFit) -> tuple[DataFrame, SegmentModel]:
        """Map a fit's clusters to named segments, and return the segmented clients and the corresponding model."""
        labelled = self.points.table.select(
            *self.master.table.columns,
            fit.centroids.label().alias(f"k{self.settings.k}"),
        )
        return Labelled(
            self, {self.settings.k: fit}, materialize(labelled, "labels")
        ).segment()


@dataclass(frozen=True)
class Labelled:
    """A materialized client ``table`` with a ``k<k>`` label column per fit, and the outputs derived from it."""

    trainer: Trainer
    fits: dict[int, KMeansFit]
    table: DataFrame

    @property
    def _k(self) -> int:
        return self.trainer.settings.k

    def sweep(self) -> SweepResult:
        """Evaluate the fits by silhouette score."""
        fits = self.fits
        k_values = self.trainer.possible_ks
        seed = self.trainer.settings.kmeans.seed
        points = replace(self.trainer.points, table=self.table)
        scores = estimate_silhouettes(
            points, [f"k{k}" for k in fits], per_cluster=False, seed=seed
        )
        score_by_labelling = dict(
            scores.select("labelling", "overall_silhouette").distinct().collect()
        )
        silhouettes = {k: score_by_labelling.get(f"k{k}") for k in fits}

        scored_ks = [k for k in k_values if silhouettes[k] is not None]
        best_k = min(scored_ks, key=lambda k: (-silhouettes[k], k), default=None)
        rows = [
            (
                k,
                fits[k].inertia,
                silhouettes[k],
                fits[k].sizes.min(),
                fits[k].sizes.max(),
                k == best_k,
            )
            for k in k_values
        ]
        return SweepResult(
            create_local_dataframe(self.table.sparkSession, rows, _SWEEP_SCHEMA),
            best_k,
            silhouettes[self._k],
        )

    def both_labels(self) -> DataFrame:
        """Return each client's ``kmeans_cluster`` and, as a cross-check independent of K-Means, ``ward_cluster``."""
        assignments = self.table.selectExpr(
            "row_ord", "micro", "client_id", f"k{self._k} AS kmeans_cluster"
        )
        return map_micro_clusters_to_ward_labels(
            assignments, self.trainer.summary, {"ward_cluster": self._k}
        ).drop("row_ord")

    def segment(self) -> tuple[DataFrame, SegmentModel]:
        """Map the configured k's clusters to named segments, and return the segmented clients and their model."""
        clustered = self.table.selectExpr(
            *self.trainer.master.table.columns, f"k{self._k} AS cluster"
        )
        segment_lookup = build_segment_lookup(clustered)
        return attach_segments(clustered, segment_lookup), SegmentModel(
            self.trainer.encoding, self.fits[self._k].centroids, segment_lookup
        )


def publish_clustering(trainer: Trainer, output_dir: str) -> DataFrame:
    """Run only the modelling stage: publish the sweep curves and the model, but no client table.

    Returns each client's K-Means and Ward clusters, with the fit's inertia and silhouette score and the sweep's best k.
    """
    spark = trainer.points.table.sparkSession
    labelled = trainer.label(trainer.fits)
    fit = trainer.fits[trainer.settings.k]
    sweep, labels, (_, model) = run_concurrently(
        spark, [labelled.sweep, labelled.both_labels, labelled.segment]
    )
    with publish_version(spark, output_dir) as version:
        model.save(f"{version.path}/{MODEL_DIR}")
        write_csv(sweep.curves.coalesce(1), f"{version.path}/{SWEEP_DIR}")
    return labels.withColumns(
        {
            "inertia": lit(fit.inertia),
            "silhouette": lit(sweep.silhouette).cast("double"),
            "optimal_k": lit(sweep.optimal_k).cast("int"),
        }
    )


def train(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    metadata: dict | None = None,
) -> Results:
    """Train on the feeds and atomically publish the output as the current result set.

    The best k is only reported, and the Ward clusters are only a cross-check. ``metadata`` is stored with the results
    to record which state of the sources they cover.
    """
    spark = raw_clients.sparkSession
    trainer = Trainer.build(raw_clients, raw_listings, settings)
    log.info(
        "Clustering %d clients by %d features",
        trainer.points.count,
        trainer.points.width,
    )
    labelled = trainer.label(trainer.fits)
    sweep, labels, (segmented, model) = run_concurrently(
        spark, [labelled.sweep, labelled.both_labels, labelled.segment]
    )

    tables = {
        MASTER_DIR: unpack_extras(trainer.master.table),
        "ward_clusters": labels.drop("kmeans_cluster"),
        SWEEP_DIR: sweep.curves.coalesce(1),
        "segment_profile": segments.compute_segment_profiles(segmented),
        "segment_distribution": segments.compute_segment_distribution(segmented),
    }
    with publish_version(spark, output_dir, metadata) as version:
        write_tasks = [
            partial(
                write_results,
                segmented,
                sweep.optimal_k,
                sweep.silhouette,
                version.path,
            ),
            partial(model.save, f"{version.path}/{MODEL_DIR}"),
            *(
                partial(write_csv, table, f"{version.path}/{name}")
                for name, table in tables.items()
            ),
        ]
        run_concurrently(spark, write_tasks)
    log.info(
        "Published %s: silhouette %s, best k %s",
        version.path,
        sweep.silhouette,
        sweep.optimal_k,
    )
    return load_results(spark, output_dir)


class RetrainOutcome(NamedTuple):
    """Whether the results were stale, and the retraining status: 'trained', 'skipped', or 'failed' with the error."""

    stale: bool
    status: str
    error: Exception | None = None


def get_source_watermarks(
    raw_clients: DataFrame, raw_listings: DataFrame
) -> dict[str, str]:
    """Return ``train`` metadata with the latest ``received_at`` across both feeds, as a string that sorts by time."""
    clients = normalize_and_validate_columns(
        raw_clients, ("received_at",), "client"
    ).select("received_at")
    listings = normalize_and_validate_columns(
        raw_listings, ("received_at",), "listing"
    ).select("received_at")
    return {
        "covers_until": clients.union(listings)
        .selectExpr("string(max(received_at))")
        .first()[0]
        or ""
    }


def is_stale(spark: SparkSession, results_dir: str, watermarks: dict[str, str]) -> bool:
    """Return whether the results are missing or older than the ``watermarks`` from ``get_source_watermarks``."""
    version = get_current_version(spark, results_dir)
    return version is None or watermarks["covers_until"] > version.note.get(
        "covers_until", ""
    )


def retrain_when_stale(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    results_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> RetrainOutcome:
    """Retrain only if the results are stale. A failure is logged and returned, leaving the existing results intact."""
    watermarks = get_source_watermarks(raw_clients, raw_listings)
    if not is_stale(raw_clients.sparkSession, results_dir, watermarks):
        return RetrainOutcome(False, "skipped")
    try:
        train(raw_clients, raw_listings, results_dir, settings, watermarks)
    except Exception as error:
        log.exception(
            "Retraining failed; the earlier results in %s stay in force", results_dir
        )
        return RetrainOutcome(True, "failed", error)
    return RetrainOutcome(True, "trained")
