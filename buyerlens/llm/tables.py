"""Join and row-numbering helpers that handle skewed keys, null keys and column name collisions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_identity(key: str, text: str) -> Column:
    """Return a struct that identifies documents and sorts them by key (nulls first), then by text hash."""
    return struct(col(key).alias("key"), xxhash64(text).alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case for an aggregate
    on the join keys. Joining on a single struct of the keys forces that shuffle after the aggregate.
    """
    keyed_lookup = lookup_df.withColumn("join_key", struct(*keys)).drop(*keys)
    return df.join(keyed_lookup, struct(*keys) == col("join_key"), how).drop("join_key")


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matched lookup row as a struct, or null if there is no match. A shuffled hash join
    avoids sorting the rows of ``df``, which may contain long texts.
    """
    key_col = unused_column_name(df, "wanted")
    match_col = unused_column_name(df, "found")
    packed_lookup = lookup_df.select(struct("*").alias(match_col)).hint("shuffle_hash")
    joined = df.withColumn(key_col, key).join(
        packed_lookup, col(key_col) == col(match_col)[lookup_df.columns[0]], "left"
    )
    return joined.withColumns(build_columns(col(match_col))).drop(key_col, match_col)


def with_ordered_id(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add increasing, non-consecutive row ids using a distributed sort.

    ``order`` must have no ties, so that retried tasks assign the same ids.
    """
    return df.orderBy(*order).withColumn(name, monotonically_increasing_id())
