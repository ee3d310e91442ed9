"""DuckDB SQL for the incremental and streaming queries, expressed as full recomputations."""

from buyerlens.queries.cleaning_sql import (
    ALL_PORTFOLIOS_CTES,
    CLEAN_PROPERTIES,
    CLIENTS_CTE,
    LISTINGS_CTE,
    MASTER_DATASET,
    MASTER_CTES,
    PORTFOLIOS_CTE,
    build_clients_cte,
    build_listings_cte,
    build_master_cte,
    build_portfolios_cte,
    build_query,
)
from buyerlens.queries.csv_intake_sql import FILE_CTES
from buyerlens.queries.groupings_sql import SCORE_NEW_CLIENTS, SCORE_CTES
from buyerlens.queries.segments_sql import SEGMENTED_CTES

# Ordering by origin works only because the two table names happen to sort in arrival order.
_ALL_CLIENTS_STEP = build_clients_cte(
    "all_clients",
    "(SELECT 'buyers_raw' AS origin, * FROM buyers_raw UNION ALL SELECT 'new_buyers', * FROM new_buyers)",
    order="origin, row_ord",
)

MERGE_NEW_CLIENTS = build_query(
    _ALL_CLIENTS_STEP, "SELECT * EXCLUDE (rows_seen) FROM all_clients"
)
UPSERT_PORTFOLIO = build_query(
    LISTINGS_CTE,
    PORTFOLIOS_CTE,
    ALL_PORTFOLIOS_CTES,
    build_portfolios_cte("delivered", "delivered_listings"),
    """SELECT *, CASE WHEN client_id NOT IN (SELECT client_id FROM portfolios) THEN 'inserted'
                      WHEN client_id IN (SELECT client_id FROM delivered) THEN 'updated'
                      ELSE 'unchanged' END AS change_type
       FROM all_portfolios""",
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(abs(n.{name} - o.{name}) > 1e-6 OR (n.{name} IS NULL) != (o.{name} IS NULL), '{name}', NULL)"
    for name in (
        "age",
        "avg_floor_area",
        "avg_sale_price",
        "max_sale_price",
        "num_properties",
        "price_per_sqft",
        "satisfaction_score",
        "total_investment",
    )
)
MASTER_CHANGES = build_query(
    MASTER_CTES,
    _ALL_CLIENTS_STEP,
    ALL_PORTFOLIOS_CTES,
    build_master_cte("new_master", "all_clients", "all_portfolios"),
    f"""SELECT * FROM (
            SELECT n.client_id, if(o.row_ord IS NULL, 'added', 'changed') AS change_type,
                   if(o.row_ord IS NULL, NULL,
                      concat_ws(',', {_CHANGED_COLUMN_EXPRS}, if(n.unit_categories != o.unit_categories, 'unit_categories', NULL)))
                       AS changed_columns,
                   o.total_investment AS old_total_investment, n.total_investment, n.num_properties, n.age,
                   n.satisfaction_score
            FROM new_master n LEFT JOIN master o ON n.client_id IS NOT DISTINCT FROM o.client_id
        ) WHERE change_type = 'added' OR changed_columns != ''""",
)
UPSERT_SEGMENT_LABELS = build_query(
    SCORE_CTES,
    """SELECT client_id, coalesce(n.segment_id, o.segment_id) AS segment_id,
              coalesce(n.segment_name, o.segment_name) AS segment_name, o.segment_name AS previous_segment_name,
              CASE WHEN o.client_id IS NULL THEN 'inserted' WHEN n.client_id IS NULL THEN 'untouched'
                   WHEN n.segment_id = o.segment_id THEN 'confirmed' ELSE 'moved' END AS change_type
       FROM segmented o FULL JOIN scores n USING (client_id) WHERE client_id IS NOT NULL""",
)

STREAM_LAND_SOURCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, received_at::DATE AS received_day, count(*) AS landed_rows,
               min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
        FROM {table} GROUP BY received_day"""
    for table in ("buyers_raw", "listings_raw")
)
STREAM_CSV_INGEST = build_query(
    FILE_CTES,
    """SELECT file_id, f.feed, if(accepted, 'landed', 'rejected') AS status,
              count(*) FILTER (len(fields) <= len(f.names)) AS landed_records,
              count(*) FILTER (len(fields) < len(f.names)) AS short_records,
              count(*) FILTER (len(fields) > len(f.names)) AS overlong_records
       FROM checked f LEFT JOIN records USING (file_id) GROUP BY ALL""",
)
STREAM_FIRST_CLIENTS = build_query(CLIENTS_CTE, "SELECT * FROM clients")
STREAM_PORTFOLIO = CLEAN_PROPERTIES
STREAM_MASTER = MASTER_DATASET
STREAM_SCORE_CLIENTS = SCORE_NEW_CLIENTS
STREAM_SEGMENT_SALES = build_query(
    SEGMENTED_CTES,
    build_listings_cte("arrived", "new_listings"),
    """SELECT coalesce(segment_name, 'Unassigned') AS segment_name,
              date_trunc('month', transaction_date)::DATE AS sale_month, count(*) AS sold_rows,
              coalesce(sum(sale_price), 0)::DOUBLE AS total_price, max(sale_price)::DOUBLE AS max_price
       FROM arrived LEFT JOIN segmented ON client_ref = client_id
       WHERE listing_status = 'Sold' AND client_ref IS NOT NULL GROUP BY 1, 2""",
)
