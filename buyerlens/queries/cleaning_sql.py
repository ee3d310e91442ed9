"""DuckDB SQL for the cleaning queries, and the CTEs shared by the other SQL modules.

Each CTE fragment holds one or more common table expressions; ``build_query`` combines them with a final SELECT.
"""

from buyerlens.functions.text import NULL_TOKENS
from buyerlens.schema import CLIENT_COLUMNS, LISTING_COLUMNS

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\p{Z}]+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def build_query(*ctes_and_select: str) -> str:
    *ctes, select = ctes_and_select
    return f"WITH {', '.join(ctes)} {select}"


def nullify_tokens_sql(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({_NULL_TOKENS_SQL}) THEN {text} END"


def trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _nullify_columns_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{nullify_tokens_sql(name)} AS {name}" for name in columns)


def _title_case_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({trim_sql(text)}, '\p{{L}}+|\P{{L}}+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({title_cased}, '') END"


def _cast_numeric_sql(text: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract({trim_sql(text)}, '^{_NUMBER_PATTERN}$') AS {sql_type})"


def _parse_number_sql(text: str) -> str:
    return f"CASE WHEN isfinite({_cast_numeric_sql(text, 'DOUBLE')}) THEN {_cast_numeric_sql(text, 'DOUBLE')} END"


def _parse_money_sql(text: str) -> str:
    return _cast_numeric_sql(f"translate({text}, '$,', '')", "DECIMAL(18, 2)")


def _parse_date_sql(text: str) -> str:
    formats = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d\d?-\d\d?-\d{4}": "%m-%d-%Y",
    }
    cases = " ".join(
        f"WHEN regexp_full_match({trim_sql(text)}, '{pattern}') THEN try_strptime({trim_sql(text)}, '{fmt}')::DATE"
        for pattern, fmt in formats.items()
    )
    return f"CASE WHEN contains({text}, '0000') THEN NULL {cases} END"


def build_clients_cte(name: str, raw_table: str, order: str = "row_ord") -> str:
    """Build a CTE that cleans ``raw_table`` and keeps each client's first row. Satisfaction scores are not imputed."""
    return f"""
    {name} AS (
        SELECT {order}, client_id,
               {_title_case_sql("client_type")} AS client_type,
               coalesce(upper({trim_sql("gender")}), 'Unknown') AS gender,
               coalesce({_title_case_sql("country")}, 'Unknown') AS country,
               coalesce({_title_case_sql("region")}, 'Unknown') AS region,
               {_parse_date_sql("date_of_birth")} AS date_of_birth,
               {_title_case_sql("acquisition_purpose")} AS acquisition_purpose,
               {_title_case_sql("loan_applied")} AS loan_applied,
               coalesce({_title_case_sql("referral_channel")}, 'Unknown') AS referral_channel,
               {_parse_number_sql("satisfaction_score")} AS satisfaction_score,
               rows_seen
        FROM (
            SELECT *, count(*) OVER (PARTITION BY client_id) AS rows_seen
            FROM (SELECT {order}, {_nullify_columns_sql(CLIENT_COLUMNS)} FROM {raw_table})
            QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY {order}) = 1
        )
    )"""


def build_listings_cte(name: str, raw_table: str, order: str = "row_ord") -> str:
    return f"""
    {name} AS (
        SELECT {order}, listing_id, tower, client_ref,
               {_title_case_sql("listing_status")} AS listing_status,
               {_parse_money_sql("sale_price")} AS sale_price,
               {_parse_number_sql("floor_area_sqft")} AS floor_area_sqft,
               {_title_case_sql("unit_category")} AS unit_category,
               {_parse_date_sql("transaction_date")} AS transaction_date
        FROM (SELECT {order}, {_nullify_columns_sql(LISTING_COLUMNS)} FROM {raw_table})
    )"""


def build_portfolios_cte(name: str, listings: str) -> str:
    return f"""
    {name} AS (
        SELECT client_ref AS client_id,
               count(listing_id) AS num_properties,
               coalesce(sum(sale_price), 0)::DOUBLE AS total_investment,
               avg(sale_price) AS avg_sale_price,
               avg(floor_area_sqft) AS avg_floor_area,
               max(sale_price)::DOUBLE AS max_sale_price,
               coalesce(string_agg(DISTINCT unit_category, ',' ORDER BY unit_category), '') AS unit_categories
        FROM {listings}
        WHERE listing_status = 'Sold' AND client_ref IS NOT NULL
        GROUP BY client_ref
    )"""


AGE_SQL = """CASE WHEN date_of_birth IS NOT NULL
              THEN least(greatest((DATE '2024-01-01' - date_of_birth) / 365.25::DOUBLE, 18), 100) END"""


def build_master_cte(
    name: str, clients: str, portfolios: str, medians_of: str | None = None
) -> str:
    """Build the master CTE, imputing age and satisfaction with medians from ``medians_of`` (default: ``clients``)."""
    median_source = medians_of or clients
    return f"""
    {name} AS (
        SELECT c.* EXCLUDE (satisfaction_score, rows_seen),
               coalesce(satisfaction_score, (SELECT median(satisfaction_score) FROM {median_source})) AS satisfaction_score,
               coalesce(p.num_properties, 0) AS num_properties,
               coalesce(p.total_investment, 0) AS total_investment,
               coalesce(p.avg_sale_price, 0) AS avg_sale_price,
               coalesce(p.avg_floor_area, 0) AS avg_floor_area,
               coalesce(p.max_sale_price, 0) AS max_sale_price,
               coalesce(p.unit_categories, 'None') AS unit_categories,
               coalesce({AGE_SQL}, (SELECT median({AGE_SQL}) FROM {median_source})) AS age,
               coalesce(acquisition_purpose = 'Investment', false)::INT AS is_investor,
               coalesce(loan_applied = 'Yes', false)::INT AS loan_applied_flag,
               if(p.avg_floor_area > 0, coalesce(p.avg_sale_price, 0) / p.avg_floor_area, 0) AS price_per_sqft
        FROM {clients} c LEFT JOIN {portfolios} p ON c.client_id = p.client_id
    )"""


CLIENTS_CTE = build_clients_cte("clients", "buyers_raw")
NEW_CLIENTS_CTE = build_clients_cte("new_clients", "new_buyers")
LISTINGS_CTE = build_listings_cte("listings", "listings_raw")
PORTFOLIOS_CTE = build_portfolios_cte("portfolios", "listings")
MASTER_CTES = ", ".join(
    [
        CLIENTS_CTE,
        LISTINGS_CTE,
        PORTFOLIOS_CTE,
        build_master_cte("master", "clients", "portfolios"),
    ]
)
# Portfolios aggregated over both historical and new listings. Requires the ``listings`` CTE.
ALL_PORTFOLIOS_CTES = ", ".join(
    [
        build_listings_cte("delivered_listings", "new_listings"),
        build_portfolios_cte(
            "all_portfolios", "(FROM listings UNION ALL FROM delivered_listings)"
        ),
    ]
)

CLEAN_CLIENTS = build_query(
    CLIENTS_CTE,
    """SELECT * EXCLUDE (satisfaction_score, rows_seen),
              coalesce(satisfaction_score, median(satisfaction_score) OVER ()) AS satisfaction_score
       FROM clients""",
)
CLEAN_LISTINGS = build_query(LISTINGS_CTE, "SELECT * FROM listings")
CLEAN_PROPERTIES = build_query(LISTINGS_CTE, PORTFOLIOS_CTE, "SELECT * FROM portfolios")
MASTER_DATASET = build_query(MASTER_CTES, "SELECT * FROM master")

IMPUTATION_MEDIANS = build_query(
    CLIENTS_CTE,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS measure, count({expr}) AS known_count, count(*) - count({expr}) AS imputed_count,
                   median({expr}) AS median_value
            FROM clients"""
        for name, expr in {
            "satisfaction_score": "satisfaction_score",
            "age": AGE_SQL,
        }.items()
    ),
)

_PARSERS = {
    "date_of_birth": _parse_date_sql,
    "satisfaction_score": _parse_number_sql,
    "sale_price": _parse_money_sql,
    "floor_area_sqft": _parse_number_sql,
    "transaction_date": _parse_date_sql,
}
MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(raw) AS null_count, count(raw) - count(kept) AS token_count,
               count(kept) - count(parsed) AS unparsed_count, count(parsed) AS usable_count
        FROM (SELECT *, {_PARSERS.get(name, str)("kept")} AS parsed
              FROM (SELECT {name} AS raw, {nullify_tokens_sql(name)} AS kept FROM {table}))"""
    for table, columns in {
        "buyers_raw": CLIENT_COLUMNS,
        "listings_raw": LISTING_COLUMNS,
    }.items()
    for name in columns
)

_COLUMN_DIFFS_SQL = ", ".join(
    f"if(r.{name} IS DISTINCT FROM k.{name}, '{name}', NULL)"
    for name in sorted(CLIENT_COLUMNS)
)
DUPLICATE_CLIENTS = build_query(
    f"cells AS (SELECT row_ord, {_nullify_columns_sql(CLIENT_COLUMNS)} FROM buyers_raw)",
    "kept AS (FROM cells QUALIFY row_ord = min(row_ord) OVER (PARTITION BY client_id))",
    f"""SELECT r.row_ord, r.client_id, k.row_ord AS kept_row_ord, concat_ws(',', {_COLUMN_DIFFS_SQL}) AS differing_columns
        FROM cells r JOIN kept k ON r.client_id IS NOT DISTINCT FROM k.client_id AND r.row_ord > k.row_ord""",
)

LISTING_RECONCILIATION = build_query(
    CLIENTS_CTE,
    LISTINGS_CTE,
    """SELECT CASE WHEN listing_status IS DISTINCT FROM 'Sold' THEN 'not_sold'
                   WHEN client_ref IS NULL THEN 'no_client_ref'
                   WHEN client_id IS NULL THEN 'unknown_client' ELSE 'counted' END AS outcome,
              count(*) AS listing_rows,
              count(*) - count(listing_id) AS rows_without_id,
              count(*) - count(sale_price) AS rows_without_price,
              count(DISTINCT client_ref) AS client_refs,
              coalesce(sum(sale_price), 0)::DECIMAL(28, 2) AS amount
       FROM listings LEFT JOIN clients ON client_ref = client_id
       GROUP BY outcome""",
)

# Pairs of a date regex and the strptime formats used to parse its matches.
_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", ["%Y-%m-%d"]),
    (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y"]),
    (r"\d\d?-\d\d?-\d{4}", ["%m-%d-%Y"]),
    (r"\d\d?/\d\d?/\d{4}", ["%d/%m/%Y"]),
    (r"\d\d?-\d\d?-\d{4}", ["%d-%m-%Y"]),
    (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
    (r"\d{8}", ["%Y%m%d"]),
    (r"[A-Za-z]+ \d\d?, \d{4}", ["%B %d, %Y", "%b %d, %Y"]),
    (r"\d\d? [A-Za-z]+ \d{4}", ["%d %B %Y", "%d %b %Y"]),
    (
        r"\d{4}-\d\d?-\d\d?[ T]\d\d:\d\d:\d\d",
        ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"],
    ),
)
_DATE_PARSE_ATTEMPTS_SQL = ", ".join(
    f"if(regexp_full_match(text, '{pattern}'), try_strptime(text, {formats})::DATE, NULL)"
    for pattern, formats in _DATE_FORMATS
)
PARSE_DATE_FORMS = build_query(
    f"""texts AS (
        SELECT 'buyers_raw' AS table_name, row_ord, {trim_sql("date_of_birth")} AS text FROM buyers_raw
        UNION ALL SELECT 'listings_raw', row_ord, {trim_sql("transaction_date")} FROM listings_raw
    )""",
    f"""readings AS (
        SELECT *, [{_DATE_PARSE_ATTEMPTS_SQL}] AS dates, list_position([year(one) > 0 FOR one IN dates], true) AS form_no FROM texts
    )""",
    "SELECT table_name, row_ord, dates[form_no] AS parsed_date, form_no FROM readings",
)
