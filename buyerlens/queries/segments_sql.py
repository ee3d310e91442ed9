"""DuckDB SQL for the segment queries."""

from buyerlens.operators.encoding import SCALED_FEATURES
from buyerlens.queries.cleaning_sql import MASTER_CTES, build_query
from buyerlens.queries.features_sql import build_traits_cte

_RULE_MEASURES = (
    "corporate_rate",
    "investment_rate",
    "avg_investment",
    "avg_satisfaction",
    "loan_rate",
)
_MEDIANS_SQL = ", ".join(f"median({name}) AS {name}" for name in _RULE_MEASURES)

# (segment_id, condition) pairs in priority order. Alias p is the cluster profile and m is the medians.
_NAMING_RULES = (
    (2, "p.corporate_rate > m.corporate_rate"),
    (
        0,
        "p.investment_rate > m.investment_rate AND p.avg_investment > m.avg_investment",
    ),
    (
        3,
        "p.avg_satisfaction >= m.avg_satisfaction AND p.avg_investment >= m.avg_investment",
    ),
    (1, "p.loan_rate > m.loan_rate"),
)
_RULE_MATCH_CTES = ", ".join(f"""
    picked_{step + 1} AS MATERIALIZED (
        FROM picked_{step}
        UNION ALL
        (SELECT labelling, cluster, {segment_id}, if({condition}, 'matched', 'fallback')
         FROM profiles p JOIN thresholds m USING (labelling) ANTI JOIN picked_{step} USING (labelling, cluster)
         QUALIFY row_number() OVER (
             PARTITION BY labelling ORDER BY coalesce({condition}, false) DESC, p.avg_investment DESC, cluster) = 1)
    )""" for step, (segment_id, condition) in enumerate(_NAMING_RULES))

SEGMENTED_CTES = f"""{MASTER_CTES},
    first_labels AS (
        SELECT *, count(*) OVER (PARTITION BY client_id) AS label_rows
        FROM buyer_labels QUALIFY row_ord = min(row_ord) OVER (PARTITION BY client_id)
    ),
    filed AS MATERIALIZED (
        SELECT m.*, labelling, cluster
        FROM master m
        JOIN (UNPIVOT first_labels ON coarse_group, desk_group, fine_group INTO NAME labelling VALUE cluster) l
          ON m.client_id IS NOT DISTINCT FROM l.client_id
    ),
    profiles AS MATERIALIZED (
        SELECT labelling, cluster, count(*) AS clients, avg(age) AS avg_age, avg(is_investor) AS investment_rate,
               avg(if(client_type = 'Company', 1, 0)) AS corporate_rate, avg(total_investment) AS avg_investment,
               avg(satisfaction_score) AS avg_satisfaction, avg(loan_applied_flag) AS loan_rate,
               avg(num_properties) AS avg_properties
        FROM filed GROUP BY ALL
    ),
    thresholds AS (SELECT labelling, {_MEDIANS_SQL} FROM profiles GROUP BY ALL),
    picked_0 AS (SELECT labelling, cluster, 0 AS segment_id, '' AS reason FROM profiles WHERE false),
    {_RULE_MATCH_CTES},
    named AS (
        SELECT labelling, cluster, coalesce(segment_id, 0) AS segment_id,
               ['Global Investors', 'First-Time Buyers', 'Corporate Buyers', 'Luxury Investors']
                   [coalesce(segment_id, 0) + 1] AS segment_name,
               coalesce(reason, 'leftover') AS reason
        FROM profiles LEFT JOIN picked_{len(_NAMING_RULES)} USING (labelling, cluster)
    ),
    segmented AS MATERIALIZED (
        SELECT filed.* EXCLUDE (labelling), segment_id, segment_name
        FROM filed JOIN named USING (labelling, cluster) WHERE labelling = 'desk_group'
    )"""


def round_half_even_sql(expression: str, decimals: int) -> str:
    return f"round_even(({expression}) * {10**decimals}, 0) / {10**decimals}"


def most_frequent_sql(column: str, table: str, condition: str) -> str:
    return f"(SELECT {column} FROM {table} r WHERE {condition} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


ATTACH_CLUSTERS = build_query(
    SEGMENTED_CTES,
    """SELECT c.row_ord, c.client_id, desk_group AS cluster, coalesce(label_rows, 0) AS label_rows
       FROM clients c LEFT JOIN first_labels l ON c.client_id IS NOT DISTINCT FROM l.client_id""",
)
CLUSTER_PROFILES = build_query(
    SEGMENTED_CTES,
    "SELECT * EXCLUDE (labelling) FROM profiles WHERE labelling = 'desk_group'",
)
PROFILE_MEDIANS = build_query(
    SEGMENTED_CTES,
    f"SELECT count(*) AS clusters, {_MEDIANS_SQL} FROM profiles WHERE labelling = 'desk_group'",
)
NAME_SEGMENTS = build_query(SEGMENTED_CTES, "SELECT * FROM named")
SEGMENTED_CLIENTS = build_query(SEGMENTED_CTES, "SELECT * FROM segmented")
ARTIFACTS_LOAD = build_query(
    SEGMENTED_CTES,
    """SELECT *, count(client_id) OVER (PARTITION BY segment_id) AS segment_buyers, count(*) OVER () AS total_clients
       FROM segmented""",
)
SEGMENT_SUMMARY = build_query(
    SEGMENTED_CTES,
    f"""SELECT segment_id, segment_name, count(client_id) AS buyers,
               {round_half_even_sql("avg(age)", 2)} AS avg_age,
               {round_half_even_sql("avg(is_investor) * 100", 1)} AS pct_investment,
               {round_half_even_sql("avg(loan_applied_flag) * 100", 1)} AS pct_loan,
               {round_half_even_sql("avg(satisfaction_score)", 2)} AS avg_satisfaction,
               {round_half_even_sql("avg(total_investment)", 2)} AS avg_investment,
               {round_half_even_sql("avg(num_properties)", 2)} AS avg_properties,
               {most_frequent_sql("country", "segmented", "r.segment_id = s.segment_id")} AS top_country,
               {most_frequent_sql("region", "segmented", "r.segment_id = s.segment_id")} AS top_region,
               {most_frequent_sql("referral_channel", "segmented", "r.segment_id = s.segment_id")} AS top_referral
        FROM segmented s GROUP BY segment_id, segment_name""",
)
SEGMENT_PROFILE = build_query(
    SEGMENTED_CTES,
    """SELECT segment_name, avg(total_investment) / 1000 AS avg_investment_k,
              avg(satisfaction_score) AS avg_satisfaction, avg(loan_applied_flag) * 100 AS loan_rate
       FROM segmented GROUP BY ALL""",
)
SEGMENT_DISTRIBUTION = build_query(
    SEGMENTED_CTES,
    """SELECT segment_name, count(*) AS buyers, count(*) / sum(count(*)) OVER () * 100 AS share_pct,
              row_number() OVER (ORDER BY count(*) DESC, segment_name)::INT AS size_rank
       FROM segmented GROUP BY segment_name""",
)

_ATTRIBUTES_UNION = " UNION ALL ".join(
    f"SELECT '{name}' AS attribute, {name} AS attribute_value, * FROM master"
    for name in (
        "client_type",
        "acquisition_purpose",
        "loan_applied",
        "country",
        "region",
    )
)
MARKET_MIX = build_query(
    MASTER_CTES,
    f"""SELECT attribute, attribute_value, count(*) AS buyers,
               count(*) / (SELECT count(*) FROM master) * 100 AS share_pct,
               avg(num_properties) AS avg_properties, avg(total_investment) AS avg_investment,
               avg(satisfaction_score) AS avg_satisfaction,
               avg(avg_sale_price) FILTER (num_properties > 0) AS avg_unit_price
        FROM ({_ATTRIBUTES_UNION}) GROUP BY attribute, attribute_value""",
)
FINANCING_BY_AGE = build_query(
    SEGMENTED_CTES,
    """SELECT segment_name, (floor(age / 10) * 10)::INT AS age_decade, count(*) AS buyers,
              count(*) - count(date_of_birth) AS imputed_ages, sum(loan_applied_flag)::BIGINT AS loan_applicants,
              avg(loan_applied_flag) * 100 AS loan_rate,
              avg(total_investment) FILTER (loan_applied_flag = 1) AS avg_applicant_investment
       FROM segmented GROUP BY ALL""",
)
SEGMENT_UNIT_PREFERENCES = build_query(
    SEGMENTED_CTES,
    """bought AS (
        SELECT segment_name, unit_category, count(*) AS sold_rows, count(DISTINCT client_id) AS buyers,
               coalesce(sum(sale_price), 0)::DOUBLE AS total_price, avg(sale_price) AS avg_price
        FROM listings JOIN segmented ON client_ref = client_id WHERE listing_status = 'Sold' GROUP BY ALL
    )""",
    """SELECT *, sold_rows / sum(sold_rows) OVER (PARTITION BY segment_name) * 100 AS share_pct,
              unit_category IS NOT NULL AND row_number() OVER (
                  PARTITION BY segment_name, unit_category IS NULL ORDER BY sold_rows DESC, unit_category) = 1
                  AS is_preferred
       FROM bought""",
)
REGIONAL_TARGETING = build_query(
    SEGMENTED_CTES,
    """places AS (
        SELECT segment_name, country, region, count(*) AS buyers, sum(total_investment) AS total_investment,
               count(*) / sum(count(*)) OVER (PARTITION BY country, region) * 100 AS density_pct
        FROM segmented GROUP BY segment_name, country, region
    )""",
    """SELECT *, density_pct / (sum(buyers) OVER (PARTITION BY segment_name) / sum(buyers) OVER () * 100) AS lift,
              row_number() OVER (PARTITION BY segment_name ORDER BY buyers DESC, country, region)::INT AS place_rank
       FROM places""",
)
SEGMENT_TRAITS = build_query(
    SEGMENTED_CTES,
    build_traits_cte("segmented", "segment_name"),
    f"""SELECT segment_name, feature, category, avg(value) AS segment_mean, overall_mean,
               (segment_mean - overall_mean) / nullif(deviation, 0) AS effect
        FROM (SELECT *, avg(value) OVER trait AS overall_mean, stddev_pop(value) OVER trait AS deviation
              FROM traits WINDOW trait AS (PARTITION BY feature, category))
        GROUP BY segment_name, feature, category, overall_mean, deviation
        HAVING feature IN {SCALED_FEATURES} OR segment_mean > 0""",
)
RECOMMEND_LISTINGS = build_query(
    SEGMENTED_CTES,
    f"preferred AS (FROM ({SEGMENT_UNIT_PREFERENCES}) WHERE is_preferred)",
    """offers AS (
        FROM listings WHERE listing_id IS NOT NULL
        QUALIFY row_ord = max(row_ord) OVER (PARTITION BY listing_id)
            AND listing_status = 'Available' AND sale_price > 0
    )""",
    """targets AS (
        SELECT client_id, segment_name, unit_category,
               floor(if(avg_sale_price > 0, avg_sale_price, avg_price))::BIGINT AS target_price
        FROM segmented JOIN preferred USING (segment_name) WHERE client_id IS NOT NULL AND target_price IS NOT NULL
    )""",
    """SELECT client_id,
              row_number() OVER (
                  PARTITION BY client_id ORDER BY abs(sale_price - target_price), sale_price, listing_id
              )::INT AS position,
              segment_name, target_price, listing_id, unit_category, sale_price
       FROM targets JOIN offers USING (unit_category) QUALIFY position <= 5""",
)
