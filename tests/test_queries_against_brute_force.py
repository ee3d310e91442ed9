"""Tests for the model-fitting and approximate queries against NumPy reference results on the sample tables."""

import csv
import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from buyerlens.functions.text import NULL_TOKENS
from buyerlens.operators.naming import name_clusters, compute_cluster_profiles
from buyerlens.queries import (
    csv_intake,
    csv_intake_sql,
    features,
    segments,
    updates,
)
from buyerlens.queries.inputs import load_labelled_clients, load_trainer
from tests import brute_force, builders
from tests.compare import assert_matches_sql, assert_rows_equal


@dataclass(frozen=True)
class Sample:
    """The labelled master rows of one data folder, with their feature vectors in the same row order."""

    folder: str
    clients: pd.DataFrame
    matrix: np.ndarray

    @classmethod
    def of(cls, spark, folder: str) -> "Sample":
        labelled = load_labelled_clients(spark, folder)
        return cls(
            folder,
            labelled.master.table.orderBy("row_ord").toPandas(),
            builders.collect_matrix(labelled.points),
        )

    def aligned(self, per_client_df: DataFrame) -> pd.DataFrame:
        per_client_pdf = per_client_df.toPandas()
        assert len(per_client_pdf) == len(self.clients)
        return self.clients[["client_id"]].merge(
            per_client_pdf, on="client_id", how="left", validate="one_to_one"
        )

    def filed(self, label_column: str = "desk_group") -> tuple[np.ndarray, np.ndarray]:
        labels = self.clients[label_column]
        return self.matrix[labels.notna()], labels.dropna().to_numpy(int)

    def check_kmeans(self, labels: pd.Series, inertia: pd.Series | None = None) -> None:
        recomputed_inertia = brute_force.inertia(self.matrix, labels.to_numpy())
        assert set(labels) == {0, 1, 2, 3}
        assert (
            brute_force.nearest_centroid_agreement(self.matrix, labels.to_numpy())
            >= 0.99
        )
        assert recomputed_inertia <= 1.02 * brute_force.median_single_start_inertia(
            self.matrix, 4
        )
        assert inertia is None or np.allclose(inertia, recomputed_inertia, rtol=1e-9)


@pytest.fixture(scope="module")
def small(spark, small_data) -> Sample:
    return Sample.of(spark, small_data)


@pytest.fixture(scope="module")
def medium(spark, medium_data) -> Sample:
    return Sample.of(spark, medium_data)


@pytest.fixture(scope="module")
def ward_merges(small) -> list[tuple]:
    return brute_force.ward_merges(small.matrix)


def test_sweep_silhouette_matches_brute_force_for_every_k(spark, medium):
    trainer = load_trainer(spark, medium.folder)
    for row in trainer.sweep().curves.collect():
        labels = brute_force.pairwise_distances(
            trainer.fits[row.k].centroids.centres, medium.matrix
        ).argmin(axis=0)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(medium.matrix, labels).mean(), abs=0.01
        )


def test_refresh_from_csv(spark, small_data):
    segmented_df = updates.refresh_from_csv(spark, small_data)
    assert_matches_sql(
        segmented_df.select(segmented_df.columns[:-3]),
        csv_intake_sql.MASTER_FROM_CSV,
        small_data,
    )
    expected_names_df = name_clusters(compute_cluster_profiles(segmented_df)).drop(
        "reason"
    )
    assert_rows_equal(
        segmented_df.select(segmented_df.columns[-3:]).distinct(), expected_names_df
    )


def test_carry_client_columns(spark, medium_data):
    csv_by_file_id = dict(
        spark.read.parquet(f"{medium_data}/csv_exports.parquet")
        .select("file_id", "csv_text")
        .collect()
    )
    rows = csv_intake.carry_client_columns(spark, medium_data).collect()
    for row in rows:
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(
                        csv_by_file_id[row.file_id].removeprefix("\ufeff"), newline=""
                    )
                ),
            )
        )
        raw_value = dict(
            zip((name.strip().lower() for name in records[0]), records[row.record_no])
        ).get(row.column_name)
        assert row.value == (None if raw_value in NULL_TOKENS else raw_value)
    assert any(row.value for row in rows) and {row.cluster for row in rows} == {
        0,
        1,
        2,
        3,
    }
    master_keys_df = csv_intake.master_from_csv(spark, medium_data).select(
        "client_id", "file_id", "record_no"
    )
    assert_rows_equal(
        {(row.client_id, row.file_id, row.record_no) for row in rows}, master_keys_df
    )


def test_feature_quantiles_approx(spark, medium):
    rows = features.feature_quantiles_approx(spark, medium.folder).collect()
    assert len({(row.measure, row.percent) for row in rows}) == len(rows) == 40
    for row in rows:
        values = np.sort(medium.clients[row.measure])
        ranks = np.flatnonzero(np.isclose(values, row.estimate, rtol=1e-12)) + 1
        assert (row.clients, row.min_value, row.max_value) == pytest.approx(
            (len(values), values[0], values[-1])
        )
        assert (
            np.abs(ranks - len(values) * row.percent / 100).min()
            <= len(values) / 1000 + 1
        )
