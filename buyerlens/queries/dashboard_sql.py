"""DuckDB SQL for the dashboard queries, computed directly from client-level rows."""

from buyerlens.queries.cleaning_sql import build_query
from buyerlens.queries.segments_sql import (
    SEGMENTED_CTES,
    round_half_even_sql,
    most_frequent_sql,
)

_FILTER_COLUMNS = ("country", "region", "acquisition_purpose", "client_type")
_VIEW_FILTER_SQL = " AND ".join(
    f"(coalesce(v.{name}, '') IN ('', 'All') OR v.{name} = s.{name})"
    for name in _FILTER_COLUMNS
)
_BEHAVIOR_AGGREGATES_SQL = """avg(total_investment) AS avg_investment, avg(num_properties) AS avg_properties,
               avg(is_investor) * 100 AS investment_rate, avg(loan_applied_flag) * 100 AS loan_rate,
               avg(satisfaction_score) AS avg_satisfaction"""


def _top_value_sql(column: str) -> str:
    return (
        f"coalesce({most_frequent_sql(column, 'kept', 'r.view_id = p.view_id')}, 'N/A')"
    )


_REPORT_CTES = f"""{SEGMENTED_CTES},
    selected AS MATERIALIZED (SELECT view_id, top_n, s.* FROM dashboard_views v JOIN segmented s ON {_VIEW_FILTER_SQL}),
    picks AS (
        SELECT view_id, coalesce(chosen_segment, min(segment_name)) AS segment_name, count(row_ord) AS total_buyers
        FROM dashboard_views LEFT JOIN selected USING (view_id) GROUP BY view_id, chosen_segment
    ),
    kept AS MATERIALIZED (FROM selected SEMI JOIN picks USING (view_id, segment_name)),
    overview_kpis AS (SELECT view_id FROM dashboard_views),
    view_segment_split AS (
        SELECT view_id, segment_name, count(*) AS buyers,
               count(*) / sum(count(*)) OVER (PARTITION BY view_id) * 100 AS share_pct,
               row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, segment_name)::INT AS size_rank,
               row_number() OVER (PARTITION BY view_id ORDER BY segment_name)::INT AS option_position
        FROM selected GROUP BY view_id, segment_name
    ),
    segment_profile_long AS (
        SELECT view_id, segment_name, unnest(['Avg Investment ($K)', 'Avg Satisfaction', 'Loan Rate (%)']) AS metric,
               unnest([avg(total_investment) / 1000, avg(satisfaction_score), avg(loan_applied_flag) * 100]) AS value
        FROM selected GROUP BY view_id, segment_name
    ),
    investor_behavior AS (SELECT view_id, segment_name, {_BEHAVIOR_AGGREGATES_SQL} FROM selected GROUP BY ALL),
    purpose_mix AS (
        SELECT view_id, segment_name, acquisition_purpose, count(*) AS buyers
        FROM selected WHERE acquisition_purpose IS NOT NULL GROUP BY ALL
    ),
    largest AS (
        SELECT view_id, region, count(*) AS buyers,
               row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, region)::INT AS region_rank
        FROM selected GROUP BY view_id, top_n, region
        QUALIFY region_rank <= least(greatest(coalesce(top_n, 10), 5), 15)
    ),
    region_segment_share AS (
        SELECT view_id, region, segment_name, count(*) AS buyers,
               {round_half_even_sql("count(*) / largest.buyers * 100", 1)} AS share_pct
        FROM selected JOIN largest USING (view_id, region) GROUP BY view_id, region, segment_name, largest.buyers
    ),
    country_segment_counts AS (SELECT view_id, country, segment_name, count(*) AS buyers FROM selected GROUP BY ALL),
    region_summary AS (
        SELECT view_id, region, largest.buyers AS total_buyers, segment_name AS leading_segment,
               printf('%.1f%%', share_pct) AS leading_share_pct, region_rank AS position
        FROM region_segment_share s JOIN largest USING (view_id, region)
        QUALIFY row_number() OVER (PARTITION BY view_id, region ORDER BY s.buyers DESC, segment_name) = 1
    ),
    segment_insight AS (
        SELECT p.view_id, p.segment_name, count(row_ord) AS buyers, avg(age) AS avg_age,
               avg(is_investor) * 100 AS pct_investment, avg(loan_applied_flag) * 100 AS pct_loan,
               avg(satisfaction_score) AS avg_satisfaction, avg(total_investment) AS avg_investment,
               {_top_value_sql("country")} AS top_country, {_top_value_sql("region")} AS top_region,
               {_top_value_sql("referral_channel")} AS top_referral
        FROM picks p LEFT JOIN kept USING (view_id) GROUP BY p.view_id, p.segment_name
    ),
    referral_mix AS (
        SELECT view_id, segment_name, referral_channel AS channel, count(*) AS buyers,
               row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, referral_channel)::INT AS position
        FROM kept GROUP BY view_id, segment_name, referral_channel
    ),
    financing_mix AS (
        SELECT view_id, segment_name, loan_applied, count(*) AS buyers,
               count(*) / sum(count(*)) OVER (PARTITION BY view_id) * 100 AS share_pct
        FROM kept WHERE loan_applied IS NOT NULL GROUP BY view_id, segment_name, loan_applied
    ),
    segment_members AS (
        SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY row_ord)::INT AS position, client_id,
               client_type, country, region, acquisition_purpose, total_investment, num_properties, satisfaction_score,
               loan_applied
        FROM kept QUALIFY position <= 50
    )"""

VIEW_SEGMENT_SPLIT = build_query(_REPORT_CTES, "SELECT * FROM view_segment_split")
SEGMENT_PROFILE_LONG = build_query(_REPORT_CTES, "SELECT * FROM segment_profile_long")
INVESTOR_BEHAVIOR = build_query(_REPORT_CTES, "SELECT * FROM investor_behavior")
PURPOSE_MIX = build_query(_REPORT_CTES, "SELECT * FROM purpose_mix")
REGION_SEGMENT_SHARE = build_query(_REPORT_CTES, "SELECT * FROM region_segment_share")
COUNTRY_SEGMENT_COUNTS = build_query(
    _REPORT_CTES, "SELECT * FROM country_segment_counts"
)
REGION_SUMMARY = build_query(_REPORT_CTES, "SELECT * FROM region_summary")
SEGMENT_INSIGHT = build_query(_REPORT_CTES, "SELECT * FROM segment_insight")
REFERRAL_MIX = build_query(_REPORT_CTES, "SELECT * FROM referral_mix")
FINANCING_MIX = build_query(_REPORT_CTES, "SELECT * FROM financing_mix")
SEGMENT_MEMBERS = build_query(_REPORT_CTES, "SELECT * FROM segment_members")
APPLY_FILTERS = build_query(
    _REPORT_CTES,
    f"SELECT view_id, client_id, {', '.join(_FILTER_COLUMNS)}, segment_name, total_investment FROM selected",
)
TOP_REGIONS = build_query(
    _REPORT_CTES,
    "SELECT *, (count(*) OVER (PARTITION BY view_id) + 1 - region_rank)::INT AS chart_order FROM largest",
)
SEGMENT_INSIGHT_CARDS = build_query(
    _REPORT_CTES,
    """SELECT view_id, segment_name, buyers, format('{:,}', total_buyers) AS total_buyers,
              printf('%.1f', avg_age) AS avg_age,
              format('${:,}', round_even(avg_investment, 0)::HUGEINT) AS avg_investment,
              printf('%.2f', avg_satisfaction) AS avg_satisfaction,
              printf('%.1f%%', pct_investment) AS pct_investment, printf('%.1f%%', pct_loan) AS pct_loan
       FROM segment_insight JOIN picks USING (view_id, segment_name) WHERE buyers > 0""",
)

_REPORT_NAMES = (
    "overview_kpis",
    "view_segment_split",
    "segment_profile_long",
    "investor_behavior",
    "purpose_mix",
    "region_segment_share",
    "country_segment_counts",
    "region_summary",
    "segment_insight",
    "referral_mix",
    "financing_mix",
    "segment_members",
)
DASHBOARD_REPORTS = build_query(
    _REPORT_CTES,
    " UNION ALL ".join(
        f"""SELECT p.view_id, '{name}' AS report, count(r.view_id) AS row_count, p.total_buyers AS selected_buyers
            FROM picks p LEFT JOIN {name} r USING (view_id) GROUP BY p.view_id, p.total_buyers"""
        for name in _REPORT_NAMES
    ),
)

FILTER_OPTIONS = build_query(
    SEGMENTED_CTES,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS filter_name, 0 AS position, 'All' AS option_value
            UNION ALL
            SELECT DISTINCT '{name}', dense_rank() OVER (ORDER BY {name})::INT, {name}
            FROM segmented WHERE {name} IS NOT NULL""" for name in _FILTER_COLUMNS
    ),
)

_FILTER_LABELS_SQL = ", ".join(
    f"if(grouping(s.{name}) = 1, 'All', s.{name}) AS {name}" for name in _FILTER_COLUMNS
)
FILTER_COMBINATIONS = build_query(
    SEGMENTED_CTES,
    f"""SELECT * FROM (
            SELECT (15 - grouping({", ".join(f"s.{name}" for name in _FILTER_COLUMNS)}))::INT AS filter_mask, {_FILTER_LABELS_SQL},
                   segment_name, count(*) AS buyers, {_BEHAVIOR_AGGREGATES_SQL}
            FROM segmented s GROUP BY segment_name, CUBE ({", ".join(f"s.{name}" for name in _FILTER_COLUMNS)})
        ) WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _FILTER_COLUMNS)}""",
)
DASHBOARD_PANELS = build_query(
    _REPORT_CTES,
    f"""cards AS (
        SELECT c.* REPLACE (c.buyers::VARCHAR AS buyers), top_country, top_region, top_referral
        FROM ({SEGMENT_INSIGHT_CARDS}) c JOIN segment_insight USING (view_id)
    )""",
    f"""SELECT view_id, item, 0 AS position, display_text
        FROM cards UNPIVOT INCLUDE NULLS (display_text FOR item IN (COLUMNS(* EXCLUDE view_id)))
        UNION ALL SELECT view_id, 'segment_option', option_position - 1, segment_name FROM view_segment_split
        UNION ALL SELECT NULL, * FROM ({FILTER_OPTIONS})
        UNION ALL SELECT NULL, 'loaded_buyers', 0, format('{{:,}}', count(*)) FROM segmented""",
)
