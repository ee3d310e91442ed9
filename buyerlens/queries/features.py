"""Queries for the numeric clustering features and the fitted preprocessing state."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.clients import deduplicate_clients
from buyerlens.operators.contrasts import compute_feature_drift
from buyerlens.operators.encoding import (
    LABEL_ENCODED_FEATURES,
    ONE_HOT_FEATURES,
    SCALED_FEATURES,
    Encoding,
    Vocabulary,
    fit_scalers,
)
from buyerlens.operators.master import fill_nulls
from buyerlens.operators.quality import compute_approx_quantiles
from buyerlens.plans.results import load_encoding, publish_encoding
from buyerlens.queries.inputs import load_master, load_new_master_rows
from buyerlens.sources.feeds import read_table
from buyerlens.support.scratch import create_scratch_folder

_FLAG_COLUMNS = ("is_investor", "loan_applied_flag")


def _fit_and_reload_encoding(spark: SparkSession, sf_dir: str) -> Encoding:
    """Fit the encoding, save it, and return the copy loaded from storage."""
    folder = create_scratch_folder(spark, "model")
    publish_encoding(Encoding.fit(load_master(spark, sf_dir)), folder)
    return load_encoding(spark, folder)


def feature_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of numeric features, to spot skew and outliers before scaling."""
    return compute_approx_quantiles(
        load_master(spark, sf_dir).table,
        [name for name in SCALED_FEATURES if name not in _FLAG_COLUMNS],
    )


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's ten numeric features, standardised to mean 0 and population variance 1."""
    master_df = load_master(spark, sf_dir).table
    scaled_columns = (
        scaler.standardize(name).alias(name)
        for name, scaler in fit_scalers(master_df).items()
    )
    return master_df.select("client_id", *scaled_columns)


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's acquisition purpose and gender with their label-encoded values."""
    clients_df = deduplicate_clients(
        read_table(spark, sf_dir, "buyers_raw"), attributes=LABEL_ENCODED_FEATURES
    )
    encoded_df = Vocabulary.fit(clients_df, LABEL_ENCODED_FEATURES).with_codes(
        clients_df, LABEL_ENCODED_FEATURES
    )
    return encoded_df.selectExpr(
        "client_id",
        *LABEL_ENCODED_FEATURES,
        "acquisition_purpose_code AS purpose_code",
        "gender_code"
    )


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the index of the active indicator for each client and one-hot feature."""
    clients_df = deduplicate_clients(
        read_table(spark, sf_dir, "buyers_raw"), attributes=ONE_HOT_FEATURES
    )
    return Vocabulary.fit(clients_df, ONE_HOT_FEATURES).indicator_slots(clients_df)


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the encoding, then return every client's feature vector in long format."""
    master = load_master(spark, sf_dir)
    encoding = Encoding.fit(master)
    publish_encoding(encoding, create_scratch_folder(spark, "model"))
    return encoding.encode_long(master.table)


def preprocessor_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the medians, scaler parameters and vocabularies after a save/load round trip."""
    return _fit_and_reload_encoding(spark, sf_dir).describe()


def encode_new_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the saved encoding to new clients and return their feature vectors in long format."""
    encoding = _fit_and_reload_encoding(spark, sf_dir)
    return encoding.encode_long(
        fill_nulls(load_new_master_rows(spark, sf_dir), encoding.fills)
    )


def delivery_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-feature drift between new and training clients, as a signal for when to retrain."""
    master = load_master(spark, sf_dir)
    return compute_feature_drift(
        master.table, fill_nulls(load_new_master_rows(spark, sf_dir), master.fills)
    )
