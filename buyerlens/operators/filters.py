"""The dashboard's four filters, and the saved views that hold their settings.

A view filters only on the columns it sets, and expressing that as a join condition would require a cross join of
clients and views. Instead, each row is exploded into one join key per combination of filter columns in use, and
matched to the views with an equi-join.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from buyerlens.operators import tallies
from buyerlens.support.bounded import create_local_dataframe, prepare_lookup_table

ALL = "All"
# Each filter's bit in a ``filter_mask``.
FILTER_BITS = {"country": 8, "region": 4, "acquisition_purpose": 2, "client_type": 1}
FILTER_COLUMNS = tuple(FILTER_BITS)

VIEWS_SCHEMA = """
    view_id bigint, country string, region string, acquisition_purpose string, client_type string,
    chosen_segment string, top_n int
"""
_SETTING_COLUMNS = [f"{name}_setting" for name in FILTER_COLUMNS]


@dataclass(frozen=True)
class View:
    """A saved dashboard state. A filter that is ``None``, empty or 'All' matches every client."""

    view_id: int = 1
    country: str | None = None
    region: str | None = None
    acquisition_purpose: str | None = None
    client_type: str | None = None
    chosen_segment: str | None = None
    top_n: int | None = None


def build_views_table(spark: SparkSession, *views: View) -> DataFrame:
    return create_local_dataframe(
        spark, [astuple(view) for view in views], VIEWS_SCHEMA
    )


def _expand_filter_combinations(
    df: DataFrame, masks: Iterable[int] = range(2 ** len(FILTER_COLUMNS))
) -> DataFrame:
    """Explode each row once per mask and add its matching filter settings. Null settings never match and are dropped."""
    setting_exprs = (
        f"if(filter_mask & {bit} = 0, '{ALL}', {name}) AS {name}_setting"
        for name, bit in FILTER_BITS.items()
    )
    return (
        df.selectExpr(
            "*",
            f"explode(cast(array({', '.join(map(str, masks))}) AS array<int>)) AS filter_mask",
        )
        .selectExpr("*", *setting_exprs)
        .dropna(subset=_SETTING_COLUMNS)
    )


def join_matching_views(df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Join each client or aggregate row to every view that matches it, adding view_id, chosen_segment and top_n.

    The views are broadcast when small enough, to avoid a shuffle.
    """
    is_set = {name: f"{name} NOT IN ('', '{ALL}')" for name in FILTER_COLUMNS}
    settings_df = views_df.selectExpr(
        "view_id",
        "chosen_segment",
        "top_n",
        " + ".join(f"if({is_set[name]}, {bit}, 0)" for name, bit in FILTER_BITS.items())
        + " AS filter_mask",
        *(
            f"if({is_set[name]}, {name}, '{ALL}') AS {name}_setting"
            for name in FILTER_COLUMNS
        ),
    )
    settings_df, join_keys = prepare_lookup_table(settings_df), [
        "filter_mask",
        *_SETTING_COLUMNS,
    ]
    masks = sorted(
        row.filter_mask
        for row in settings_df.select("filter_mask").distinct().collect()
    )
    return (
        _expand_filter_combinations(df, masks)
        .join(settings_df, join_keys)
        .drop(*join_keys)
    )


def aggregate_for_views(
    segmented_df: DataFrame, views_df: DataFrame, *extra_dimensions: str
) -> DataFrame:
    """Aggregate each view's clients by the four filter columns, segment_name and any ``extra_dimensions``.

    Clients are scanned once and pre-aggregated before the join, regardless of the number of views.
    """
    return join_matching_views(
        tallies.tally_clients(
            segmented_df, [*FILTER_COLUMNS, "segment_name", *extra_dimensions]
        ),
        views_df,
    )


def options(segmented_df: DataFrame) -> DataFrame:
    """Return each filter's options: 'All' at position 0, then its distinct non-null values in code point order."""
    position = row_number().over(
        Window.partitionBy("filter_name").orderBy("option_value")
    )
    values_df = (
        segmented_df.unpivot([], list(FILTER_COLUMNS), "filter_name", "option_value")
        .dropna()
        .distinct()
    )
    all_option_df = create_local_dataframe(
        segmented_df.sparkSession,
        [(name, 0, ALL) for name in FILTER_COLUMNS],
        "filter_name string, position int, option_value string",
    )
    return all_option_df.union(
        values_df.select("filter_name", position, "option_value")
    )


def build_segment_cube(segmented_df: DataFrame) -> DataFrame:
    """Precompute segment metrics for every non-empty filter combination, so changing a filter needs no client scan."""
    setting_columns = (
        col(setting).alias(name)
        for name, setting in zip(FILTER_COLUMNS, _SETTING_COLUMNS)
    )
    return (
        _expand_filter_combinations(
            tallies.tally_clients(segmented_df, [*FILTER_COLUMNS, "segment_name"])
        )
        .groupBy("filter_mask", *setting_columns, "segment_name")
        .agg(tallies.buyer_count(), *tallies.behavior_measures())
    )
