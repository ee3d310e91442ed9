"""The grouping and join key for clients, purchases and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr


def client_key(client_id: Column | str = "client_id") -> Column:
    """Build the join key by prefixing the id with its hash. Null ids get only the hash, so they count as one client.

    A non-null key lets every join reuse the partitioning of upstream aggregations, whereas a null-safe join would
    add a shuffle. The hash also speeds up sorting: Spark first compares strings by an eight-byte prefix, which is
    identical for sequential ids like ``B0000001234``.
    """
    return concat_ws(":", F.hash(client_id).cast("string"), client_id).alias(
        "client_key"
    )


def client_id_from_key() -> Column:
    """Extract ``client_id`` from ``client_key``. Only valid for keys built from a non-null id."""
    return expr("substr(client_key, instr(client_key, ':') + 1) AS client_id")
