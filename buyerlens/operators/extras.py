"""Pass client columns outside the known schema, such as names or notes, through to the published tables.

They are packed into a single struct so that their names cannot collide with intermediate columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from buyerlens.functions.text import nullify_tokens
from buyerlens.schema import CLIENT_COLUMNS, SEGMENTED_COLUMNS, normalize_column_name

EXTRAS_COLUMN = "extras"
_FEED_COLUMNS = ("row_ord", *CLIENT_COLUMNS, "received_at")


def get_extras_columns(df: DataFrame) -> list[str]:
    """Return a list containing the extras struct's column name, or an empty list if there is no such struct."""
    return [
        field.name
        for field in df.schema
        if field.name == EXTRAS_COLUMN and isinstance(field.dataType, StructType)
    ]


def pack_extras(raw_clients_df: DataFrame) -> DataFrame:
    """Pack a client feed's extra columns into the extras struct as strings, replacing null tokens with null.

    Column names are normalised. For duplicate names the first column is kept, and extra columns that collide with an
    output column are dropped.
    """
    names = list(map(normalize_column_name, raw_clients_df.columns))
    extra_names = [
        name
        for name in dict.fromkeys(names)
        if name and name not in (*_FEED_COLUMNS, *SEGMENTED_COLUMNS)
    ]
    if not extra_names or get_extras_columns(raw_clients_df):
        return raw_clients_df
    feed_df = raw_clients_df.toDF(*(f"column_{index}" for index in range(len(names))))
    known_columns = (
        feed_df[index].alias(name)
        for index, name in enumerate(names)
        if name in _FEED_COLUMNS
    )
    extra_fields = (
        nullify_tokens(feed_df.columns[names.index(name)]).alias(name)
        for name in extra_names
    )
    return feed_df.select(*known_columns, struct(*extra_fields).alias(EXTRAS_COLUMN))


def unpack_extras(df: DataFrame) -> DataFrame:
    """Flatten the extras struct into top-level columns, placed after all other columns."""
    if not get_extras_columns(df):
        return df
    return df.select(*df.drop(EXTRAS_COLUMN).columns, f"{EXTRAS_COLUMN}.*")
