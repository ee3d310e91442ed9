"""Assign business segment names to clusters by comparing each cluster's profile with the medians across clusters."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, median, row_number, when

from buyerlens.support.bounded import prepare_lookup_table


class NamingRule(NamedTuple):
    """A segment and the profile metrics that must be > (``above``) or >= (``at_least``) their medians to match."""

    segment_id: int
    segment_name: str
    above: tuple[str, ...] = ()
    at_least: tuple[str, ...] = ()

    @property
    def condition(self) -> str:
        predicates = [f"{metric} > median_{metric}" for metric in self.above]
        predicates += [f"{metric} >= median_{metric}" for metric in self.at_least]
        return f"coalesce({' AND '.join(predicates)}, false)"


# Rules for the four business segments, in priority order.
NAMING_RULES = (
    NamingRule(2, "Corporate Buyers", above=("corporate_rate",)),
    NamingRule(0, "Global Investors", above=("investment_rate", "avg_investment")),
    NamingRule(3, "Luxury Investors", at_least=("avg_satisfaction", "avg_investment")),
    NamingRule(1, "First-Time Buyers", above=("loan_rate",)),
)
# Default segment for clusters that no rule selects.
FALLBACK_RULE = NamingRule(0, "Global Investors")

RULE_MEASURES = (
    "corporate_rate",
    "investment_rate",
    "avg_investment",
    "avg_satisfaction",
    "loan_rate",
)

_PROFILE_AGGREGATES = {
    "clients": "count(*)",
    "avg_age": "avg(age)",
    "investment_rate": "avg(is_investor)",
    "corporate_rate": "avg(int(client_type <=> 'Company'))",
    # Sum as decimal so that ties between clusters don't depend on row order.
    "avg_investment": "double(sum(cast(total_investment AS decimal(30, 2)))) / count(total_investment)",
    "avg_satisfaction": "avg(satisfaction_score)",
    "loan_rate": "avg(loan_applied_flag)",
    "avg_properties": "avg(num_properties)",
}


def compute_cluster_profiles(
    clustered: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the size and unrounded means of each non-null ``cluster`` of master rows, per ``group_cols`` group."""
    agg_exprs = (
        expr(f"{expression} AS {name}")
        for name, expression in _PROFILE_AGGREGATES.items()
    )
    return (
        clustered.filter("cluster IS NOT NULL")
        .groupBy(*group_cols, "cluster")
        .agg(*agg_exprs)
    )


def compute_profile_medians(profiles: DataFrame) -> DataFrame:
    """Return one row with the cluster count and the medians used as rule thresholds, weighting clusters equally."""
    return profiles.selectExpr(
        "count(*) AS clusters", *(f"median({name}) AS {name}" for name in RULE_MEASURES)
    )


def name_clusters(profiles: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Assign each cluster a ``segment_id``, a ``segment_name`` and the ``reason`` for the assignment.

    Rules are applied in order. Each selects the unassigned cluster with the highest mean investment among those that
    satisfy it ('matched'), or among all unassigned clusters if none does ('fallback'). Ties are broken by the lowest
    cluster id. Any remaining clusters are marked 'leftover'.
    """
    group_window = Window.partitionBy(*group_cols)

    def build_assignment(rule: NamingRule, reason_sql: str) -> Column:
        return expr(
            f"struct({rule.segment_id} segment_id, '{rule.segment_name}' segment_name, {reason_sql} reason)"
        )

    # There is only one profile per cluster, so the windows below run on a single small partition without a shuffle.
    labelled = profiles.coalesce(1).withColumns(
        {f"median_{name}": median(name).over(group_window) for name in RULE_MEASURES}
        | {"naming": build_assignment(FALLBACK_RULE, "'leftover'")}
    )
    is_unassigned = expr("naming.reason = 'leftover'")
    for rule in NAMING_RULES:
        sort_keys = [
            desc(is_unassigned),
            desc(expr(rule.condition)),
            desc("avg_investment"),
            "cluster",
        ]
        is_selected = is_unassigned & (
            row_number().over(group_window.orderBy(*sort_keys)) == 1
        )
        assignment = build_assignment(
            rule, f"if({rule.condition}, 'matched', 'fallback')"
        )
        labelled = labelled.withColumn(
            "naming", when(is_selected, assignment).otherwise(col("naming"))
        )
    return labelled.select(*group_cols, "cluster", "naming.*")


def build_segment_lookup(clustered: DataFrame) -> DataFrame:
    """Build the ``cluster`` to ``segment_id`` and ``segment_name`` lookup for these master rows, evaluating it once."""
    return prepare_lookup_table(
        name_clusters(compute_cluster_profiles(clustered)).drop("reason")
    )


def attach_segments(
    clustered: DataFrame, segment_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its segment from ``build_segment_lookup``. By default, rows without a cluster are dropped."""
    other_cols = [name for name in clustered.columns if name != "cluster"]
    return clustered.join(segment_lookup, "cluster", how).selectExpr(
        *other_cols, *segment_lookup.columns
    )
