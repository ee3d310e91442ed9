"""Pre-aggregated sums and counts of segmented clients, used to derive the reports' means and modes.

A tally is a partial aggregate over any number of clients. Tallies are additive, so a report first aggregates clients to
one tally per combination of categories, then runs all further computations on that small table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

AVERAGED_COLUMNS = (
    "age",
    "satisfaction_score",
    "total_investment",
    "num_properties",
    "is_investor",
    "loan_applied_flag",
)
MODE_COLUMNS = {
    "top_country": "country",
    "top_region": "region",
    "top_referral": "referral_channel",
}

_TALLY_AGGREGATES = (
    {"buyers": "count(*)", "identified": "count(client_id)"}
    | {f"{name}_sum": f"sum({name})" for name in AVERAGED_COLUMNS}
    | {f"{name}_count": f"count({name})" for name in AVERAGED_COLUMNS}
)


def tally_clients(clients: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate clients by ``group_cols``. ``buyers`` counts all rows; ``identified`` counts non-null client IDs."""
    return clients.groupBy(*group_cols).agg(
        *(
            expr(f"{expression} AS {name}")
            for name, expression in _TALLY_AGGREGATES.items()
        )
    )


def buyer_count() -> Column:
    """Return the total client count for a group of tallies."""
    return expr("sum(buyers) AS buyers")


def mean(column: str) -> Column:
    """Return the client-level mean of a master table column for a group of tallies."""
    return expr(f"try_divide(sum({column}_sum), sum({column}_count))")


def profile_measures() -> list[Column]:
    """Return aggregates for mean investment (in thousands), mean satisfaction and loan rate (in percent)."""
    return [
        (mean("total_investment") / 1000).alias("avg_investment_k"),
        mean("satisfaction_score").alias("avg_satisfaction"),
        (mean("loan_applied_flag") * 100).alias("loan_rate"),
    ]


def behavior_measures() -> list[Column]:
    """Return aggregates for mean investment, property count and satisfaction, and investor and loan percentages."""
    return [
        mean("total_investment").alias("avg_investment"),
        mean("num_properties").alias("avg_properties"),
        (mean("is_investor") * 100).alias("investment_rate"),
        (mean("loan_applied_flag") * 100).alias("loan_rate"),
        mean("satisfaction_score").alias("avg_satisfaction"),
    ]


def describe(tallies: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's counts, unrounded means, and most frequent country, region and referral channel.

    The modes are computed by grouping on each value, so no task holds a frequency table in memory as with ``mode``.
    Ties are broken by the smallest value in code point order.
    """
    frequencies = (
        tallies.unpivot(
            [*group_cols, *_TALLY_AGGREGATES],
            list(MODE_COLUMNS.values()),
            "attribute",
            "value",
        )
        .groupBy(*group_cols, "attribute", "value")
        .agg(
            expr("sum(buyers) AS frequency"),
            # The unpivot repeats each client once per attribute, so sum only one attribute to avoid overcounting.
            *(
                expr(f"sum({name}) FILTER (WHERE attribute = 'country') AS {name}")
                for name in _TALLY_AGGREGATES
            ),
        )
    )
    return frequencies.groupBy(*group_cols).agg(
        buyer_count(),
        F.sum("identified").alias("identified"),
        mean("age").alias("avg_age"),
        (mean("is_investor") * 100).alias("pct_investment"),
        (mean("loan_applied_flag") * 100).alias("pct_loan"),
        mean("satisfaction_score").alias("avg_satisfaction"),
        mean("total_investment").alias("avg_investment"),
        mean("num_properties").alias("avg_properties"),
        *(
            expr(
                f"min_by(value, struct(-frequency, value)) FILTER (WHERE attribute = '{column}') AS {name}"
            )
            for name, column in MODE_COLUMNS.items()
        ),
    )
