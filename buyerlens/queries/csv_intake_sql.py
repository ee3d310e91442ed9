"""DuckDB SQL for the CSV intake queries."""

from buyerlens.queries.cleaning_sql import (
    nullify_tokens_sql,
    build_clients_cte,
    build_listings_cte,
    build_master_cte,
    build_portfolios_cte,
    build_query,
    trim_sql,
)
from buyerlens.schema import CLIENT_COLUMNS, LISTING_COLUMNS, REQUIRED_LISTING_COLUMNS

_ORDER_COLUMNS_SQL = "file_id, record_no"
_RECORD_PATTERN = r'(?:"[^"]*"|[^"\r\n])+'
_FIELD_PATTERN = r'((?:"[^"]*"|[^",])*),'


def _fields(record: str) -> str:
    unquoted = """if(field[1] = '"', replace(field[2:-2], '""', '"'), field)"""
    return f"list_transform(regexp_extract_all({record} || ',', '{_FIELD_PATTERN}', 1), lambda field: {unquoted})"


def _build_records_cte(name: str, feed: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        nullify_tokens_sql(f"fields[list_position(names, '{column}')]")
        + f" AS {column}"
        for column in columns
    )
    return f"{name} AS (SELECT {_ORDER_COLUMNS_SQL}, {select_list} FROM records WHERE feed = '{feed}' AND len(fields) <= len(names))"


FILE_CTES = f"""
    files AS (
        SELECT file_id, feed, csv_text, regexp_extract_all(ltrim(csv_text, chr(65279)), '{_RECORD_PATTERN}') AS lines,
               CASE feed WHEN 'clients' THEN {sorted(CLIENT_COLUMNS)}
                         WHEN 'properties' THEN {sorted(REQUIRED_LISTING_COLUMNS)} ELSE [] END AS required
        FROM csv_exports
    ),
    headers AS (
        SELECT *, coalesce(list_transform({_fields("lines[1]")}, lambda title: lower({trim_sql("title")})), []) AS names
        FROM files
    ),
    checked AS (
        SELECT *, len(required) > 0
                  AND list_sort(list_filter(names, lambda title: list_contains(required, title))) = required
                  AS accepted,
               coalesce(array_to_string(list_filter(required, lambda title: NOT list_contains(names, title)), ','), '')
                   AS missing_names
        FROM headers
    ),
    records AS (
        SELECT file_id, feed, names, record_no, line, {_fields("line")} AS fields
        FROM (SELECT file_id, feed, names, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS record_no
              FROM checked WHERE accepted)
    ),
    {_build_records_cte("client_records", "clients", CLIENT_COLUMNS)},
    {_build_records_cte("listing_records", "properties", LISTING_COLUMNS)}"""

CSV_HEADER_CHECK = build_query(
    FILE_CTES,
    """SELECT file_id, feed, coalesce(array_to_string(names, ','), '') AS header_names, missing_names, accepted
       FROM checked""",
)
CSV_SCAN_CLIENTS = build_query(FILE_CTES, "SELECT * FROM client_records")
CSV_SCAN_LISTINGS = build_query(FILE_CTES, "SELECT * FROM listing_records")
CSV_QUARANTINE = build_query(
    FILE_CTES,
    """SELECT file_id, record_no, feed, 'more fields than the header' AS reason, line AS text
       FROM records WHERE len(fields) > len(names)
       UNION ALL
       SELECT file_id, 0, feed,
              CASE WHEN required = [] THEN 'unknown feed' WHEN names = [] THEN 'empty file'
                   WHEN missing_names != '' THEN 'missing columns: ' || missing_names ELSE 'repeated columns' END,
              csv_text
       FROM checked WHERE NOT accepted""",
)
MASTER_FROM_CSV = build_query(
    FILE_CTES,
    build_clients_cte("clients", "client_records", _ORDER_COLUMNS_SQL),
    build_listings_cte("listings", "listing_records", _ORDER_COLUMNS_SQL),
    build_portfolios_cte("portfolios", "listings"),
    build_master_cte("master", "clients", "portfolios"),
    "SELECT * FROM master",
)
