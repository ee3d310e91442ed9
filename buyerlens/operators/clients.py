"""Clean and deduplicate the raw client feed into one row per client."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from buyerlens.functions.keys import client_key
from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS, parse_date, parse_number
from buyerlens.functions.text import nullify_tokens, title_case, upper_case
from buyerlens.operators.extras import get_extras_columns
from buyerlens.schema import CLIENT_COLUMNS, normalize_and_validate_columns

FILE_ORDER = ("row_ord",)

CLEANERS = {
    "client_type": title_case,
    "gender": upper_case,
    "country": title_case,
    "region": title_case,
    "date_of_birth": parse_date,
    "acquisition_purpose": title_case,
    "loan_applied": title_case,
    "referral_channel": title_case,
    "satisfaction_score": parse_number,
}
# Categorical columns whose nulls are filled with 'Unknown'. The other three keep their nulls.
UNKNOWN_FILL_COLUMNS = ("gender", "country", "region", "referral_channel")
UNKNOWN = "Unknown"


def prepare_client_rows(
    raw_clients: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return every raw row with its client key, ordering columns and text columns, converting null tokens to null."""
    feed = normalize_and_validate_columns(
        raw_clients, (*order, *CLIENT_COLUMNS), "client"
    )
    text_cols = (nullify_tokens(name).alias(name) for name in CLIENT_COLUMNS)
    return feed.select(
        client_key(nullify_tokens("client_id")),
        *order,
        *text_cols,
        *get_extras_columns(feed),
    )


def earliest_per_client(
    rows: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first row per ``client_key`` by ``order``, which must be unique, and sum ``rows_seen`` if present.

    Partial aggregation runs before the shuffle, so an ID with many rows does not cause skew. The function can be
    reapplied to a union of its own outputs.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    count_cols = [name for name in rows.columns if name == "rows_seen"]
    value_cols = ", ".join(
        name for name in rows.columns if name not in ("client_key", *count_cols)
    )
    return (
        rows.groupBy("client_key")
        .agg(
            expr(f"min_by(struct({value_cols}), {sort_key}) AS kept"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .selectExpr("client_key", "kept.*", *count_cols)
    )


def deduplicate_clients(
    raw_clients: DataFrame,
    order: Sequence[str] = FILE_ORDER,
    attributes: Sequence[str] = tuple(CLEANERS),
    date_forms: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Return each client's first row, cleaned, with its raw row count as ``rows_seen``. Only ``attributes`` are read.

    IDs are matched exactly. A missing or unparseable score stays null, since imputing it depends on all other clients.
    """
    prepared = prepare_client_rows(raw_clients, order)
    prepared = prepared.selectExpr(
        "client_key", *order, "client_id", *attributes, *get_extras_columns(raw_clients)
    )
    cleaners = CLEANERS | {"date_of_birth": partial(parse_date, forms=date_forms)}
    cleaned = {name: cleaners[name](col(name)) for name in attributes}
    filled = {
        name: coalesce(cleaned[name], lit(UNKNOWN))
        for name in attributes
        if name in UNKNOWN_FILL_COLUMNS
    }
    return earliest_per_client(
        prepared.withColumn("rows_seen", lit(1)), order
    ).withColumns(cleaned | filled)


def attach_labels(
    clients: DataFrame, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``label_cols`` from each client's first label row, and add its label row count as ``label_rows``.

    Client IDs in ``labels`` are not normalized: null matches the client with no ID, and an empty string never matches.
    """
    first_labels = (
        normalize_and_validate_columns(
            labels, ("row_ord", "client_id", *label_cols), "label"
        )
        .groupBy(client_key())
        .agg(
            *(min_by(name, "row_ord").alias(name) for name in label_cols),
            count("*").alias("label_rows"),
        )
    )
    return clients.join(first_labels.hint("merge"), "client_key", "left").fillna(
        0, ["label_rows"]
    )
