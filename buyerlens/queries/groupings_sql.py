"""DuckDB SQL for the queries that evaluate staff-assigned clusters and score new clients against their centroids."""

from buyerlens.queries.cleaning_sql import build_query
from buyerlens.queries.features_sql import ENCODING_CTES, NEW_VECTORS_CTES
from buyerlens.queries.segments_sql import SEGMENTED_CTES


def _build_dense_vectors_cte(name: str, vectors: str) -> str:
    """Build a CTE with each client's feature vector as a dense list, filling missing positions with zero."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT client_id, unseen_values, list_transform(range(width), lambda p: coalesce(entries[p::INT], 0)) AS vector
        FROM (
            SELECT client_id, map(list(position), list(value)) AS entries, max(position) + 1 AS width,
                   (16 - count(*) FILTER (seen))::INT AS unseen_values
            FROM {vectors} GROUP BY client_id
        )
    )"""


CENTROID_CTES = f"""{SEGMENTED_CTES}, {ENCODING_CTES}, {_build_dense_vectors_cte("dense", "vectors")},
    members AS MATERIALIZED (
        SELECT row_ord, s.client_id, cluster, vector
        FROM segmented s JOIN dense d ON s.client_id IS NOT DISTINCT FROM d.client_id
    ),
    centroid_entries AS (
        SELECT cluster, position, count(*) AS clients, avg(value) AS value
        FROM (SELECT cluster, (generate_subscripts(vector, 1) - 1)::INT AS position, unnest(vector) AS value
              FROM members)
        GROUP BY ALL
    ),
    centroids AS (SELECT cluster, list(value ORDER BY position) AS centre FROM centroid_entries GROUP BY cluster)"""

SCORE_CTES = f"""{CENTROID_CTES}, {NEW_VECTORS_CTES}, {_build_dense_vectors_cte("new_dense", "new_vectors")},
    scores AS MATERIALIZED (
        SELECT client_id, cluster, segment_id, segment_name, list_distance(vector, centre) AS distance, unseen_values
        FROM new_dense, centroids JOIN named USING (cluster)
        WHERE labelling = 'desk_group'
        QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY distance, cluster) = 1
    )"""

CLUSTER_CENTROIDS = build_query(
    CENTROID_CTES,
    """SELECT cluster, position, feature, category, clients, value
       FROM centroid_entries JOIN (SELECT DISTINCT position, feature, category FROM vectors) USING (position)""",
)
CLUSTER_INERTIA = build_query(
    CENTROID_CTES,
    """SELECT *, sum(inertia) OVER () AS total_inertia
       FROM (SELECT cluster, count(*) AS clients, sum(list_distance(vector, centre) ** 2) AS inertia
             FROM members JOIN centroids USING (cluster) GROUP BY cluster)""",
)
SCORE_NEW_CLIENTS = build_query(SCORE_CTES, "SELECT * FROM scores")
