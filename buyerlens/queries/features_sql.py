"""DuckDB SQL for the feature queries."""

from buyerlens.operators import encoding
from buyerlens.queries.cleaning_sql import (
    AGE_SQL,
    ALL_PORTFOLIOS_CTES,
    MASTER_CTES,
    NEW_CLIENTS_CTE,
    build_master_cte,
    build_query,
)


def _unpivot_sql(master: str, features: tuple[str, ...], value_template: str) -> str:
    """Unpivot to one row per client and feature; ``value_template`` has a ``{}`` placeholder for the column name."""
    selects = (
        f"SELECT client_id, '{name}' AS feature, {index} AS place, {value_template.format(name)} FROM {master}"
        for index, name in enumerate(features)
    )
    return f"({' UNION ALL '.join(selects)})"


def _unpivot_numeric_sql(master: str) -> str:
    return _unpivot_sql(master, encoding.SCALED_FEATURES, "{}::DOUBLE AS amount")


def _unpivot_one_hot_sql(master: str) -> str:
    return _unpivot_sql(master, encoding.ONE_HOT_FEATURES, "{} AS category")


def _unpivot_label_encoded_sql(master: str) -> str:
    return _unpivot_sql(
        master, encoding.LABEL_ENCODED_FEATURES, "coalesce({}, 'nan') AS category"
    )


def _build_vectors_cte(name: str, master: str) -> str:
    return f"""
    {name} AS (
        SELECT client_id, s.place AS position, feature, NULL::VARCHAR AS category,
               coalesce((amount - mean_value) / scale_value, 0) AS value, true AS seen
        FROM {_unpivot_numeric_sql(master)} JOIN scales s USING (feature)
        UNION ALL
        SELECT client_id, 10 + slot, c.feature, c.category, 1, true
        FROM {_unpivot_one_hot_sql(master)} c
        JOIN slots s ON c.feature = s.feature AND c.category IS NOT DISTINCT FROM s.category
        UNION ALL
        SELECT client_id, (10 + (SELECT count(*) FROM slots) + c.place)::INT, c.feature, NULL,
               coalesce(code, (SELECT count(*) FROM codes known WHERE known.feature = c.feature)), code IS NOT NULL
        FROM {_unpivot_label_encoded_sql(master)} c LEFT JOIN codes USING (feature, category)
    )"""


def build_traits_cte(source: str, group_column: str) -> str:
    """Build a CTE that unpivots each row into its numeric features and a 0/1 indicator per observed category."""
    selects = [
        f"SELECT {group_column}, '{name}' AS feature, NULL::VARCHAR AS category, {name}::DOUBLE AS value FROM {source}"
        for name in encoding.SCALED_FEATURES
    ]
    selects += [
        f"""SELECT {group_column}, '{name}', category, ({name} IS NOT DISTINCT FROM category)::INT
            FROM {source}, (SELECT DISTINCT {name} AS category FROM {source})"""
        for name in encoding.CATEGORICAL_FEATURES
    ]
    return f"traits AS ({' UNION ALL '.join(selects)})"


# The fitted encoding and the training feature vectors in long format. Requires the ``master`` CTE.
ENCODING_CTES = f"""
    scales AS (
        SELECT feature, place, avg(amount) AS mean_value,
               if(min(amount) < max(amount), stddev_pop(amount), 1) AS scale_value
        FROM {_unpivot_numeric_sql("master")} GROUP BY ALL
    ),
    slots AS (
        SELECT *, (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS slot
        FROM (SELECT DISTINCT feature, place, category FROM {_unpivot_one_hot_sql("master")})
    ),
    codes AS (
        SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code
        FROM (SELECT DISTINCT feature, place, category FROM {_unpivot_label_encoded_sql("master")})
    ),
    {_build_vectors_cte("vectors", "master")}"""
NEW_VECTORS_CTES = ", ".join(
    [
        NEW_CLIENTS_CTE,
        ALL_PORTFOLIOS_CTES,
        build_master_cte(
            "new_master", "new_clients", "all_portfolios", medians_of="clients"
        ),
        _build_vectors_cte("new_vectors", "new_master"),
    ]
)

FEATURE_MATRIX = build_query(
    MASTER_CTES, ENCODING_CTES, "SELECT * EXCLUDE (seen) FROM vectors"
)
ENCODE_NEW_CLIENTS = build_query(
    MASTER_CTES,
    ENCODING_CTES,
    NEW_VECTORS_CTES,
    "SELECT * EXCLUDE (seen) FROM new_vectors",
)

_SCALED_COLUMNS = ", ".join(
    f"max(value) FILTER (feature = '{name}') AS {name}"
    for name in encoding.SCALED_FEATURES
)
STANDARD_SCALE = build_query(
    MASTER_CTES,
    ENCODING_CTES,
    f"SELECT client_id, {_SCALED_COLUMNS} FROM vectors GROUP BY client_id",
)
LABEL_ENCODE = build_query(
    MASTER_CTES,
    """SELECT client_id, acquisition_purpose, gender,
              (dense_rank() OVER (ORDER BY coalesce(acquisition_purpose, 'nan')) - 1)::INT AS purpose_code,
              (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code
       FROM clients""",
)
ONE_HOT = build_query(
    MASTER_CTES,
    ENCODING_CTES,
    f"""SELECT client_id, feature, category, position - 10 AS slot, (SELECT count(*)::INT FROM slots) AS slot_count
        FROM vectors WHERE feature IN {encoding.ONE_HOT_FEATURES}""",
)
PREPROCESSOR_ROUNDTRIP = build_query(
    MASTER_CTES,
    ENCODING_CTES,
    f"""SELECT place AS position, NULL::VARCHAR AS category, 'scaled' AS kind, feature, mean_value, scale_value,
               CASE feature WHEN 'age' THEN (SELECT median({AGE_SQL}) FROM clients)
                            WHEN 'satisfaction_score' THEN (SELECT median(satisfaction_score) FROM clients)
               END AS fill_value,
               NULL::INT AS code
        FROM scales
        UNION ALL SELECT 10 + slot, category, 'one_hot', feature, NULL, NULL, NULL, NULL FROM slots
        UNION ALL
        SELECT (10 + (SELECT count(*) FROM slots) + place)::INT, category, 'label', feature, NULL, NULL, NULL, code
        FROM codes""",
)
DELIVERY_DRIFT = build_query(
    MASTER_CTES,
    ENCODING_CTES,
    NEW_VECTORS_CTES,
    build_traits_cte(
        "(SELECT false AS is_new, * FROM master UNION ALL SELECT true, * FROM new_master)",
        "is_new",
    ),
    f"""SELECT feature, category,
               avg(value) FILTER (NOT is_new) AS training_mean, avg(value) FILTER (is_new) AS new_mean,
               feature IN {encoding.CATEGORICAL_FEATURES} AND training_mean = 0 AS is_unseen,
               (new_mean - training_mean) / nullif(stddev_pop(value) FILTER (NOT is_new), 0) AS shift
        FROM traits GROUP BY feature, category""",
)
