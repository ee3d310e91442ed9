"""Size checks for data that is collected to the driver or broadcast to the executors."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from buyerlens.support.scratch import materialize

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 * 2**20
MAX_BLOOM_WORDS = 2**21
_KEYS_PER_BLOOM_WORD = 6


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size in bytes of each row once collected."""
    row_bytes = lit(8 * len(table.columns)).cast("long")
    for index, field in enumerate(table.schema):
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += coalesce(octet_length(table[index].cast("string")), lit(0))
    return row_bytes


def collect_if_small(table: DataFrame) -> pa.Table | None:
    """All rows of a table that is within the size limits, or ``None`` if the caller must stay distributed.

    The rows are counted and weighed on an executor, which sends only nulls in their place if they are too much.
    """
    head_df = table.limit(MAX_SMALL_ROWS + 1)
    window = Window.partitionBy()
    is_small = (count("*").over(window) <= MAX_SMALL_ROWS) & (
        F.sum(_estimate_row_bytes(head_df)).over(window) <= MAX_SMALL_BYTES
    )
    arrow_table = head_df.select(
        *(when(is_small, head_df[name]).alias(name) for name in head_df.columns),
        when(is_small, 1),
    ).toArrow()
    return (
        None
        if arrow_table.columns[-1].null_count
        else arrow_table.select(table.columns)
    )


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Compute the lookup side of a join once: broadcast it if small, otherwise materialize it for a shuffle join."""
    arrow_table = collect_if_small(table)
    if arrow_table is None:
        return materialize(table, "lookup")
    return broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))


def prefilter_by_join_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter out all or most rows with no match in ``keys_df``, before an equi-join that would drop them anyway.

    This avoids shuffling all of a large table to join it with a small one. A small key set is broadcast directly, and a
    larger one as a Bloom filter of bounded size. If there are too many keys for that, the table is returned unchanged.
    """
    keys_df = keys_df.dropna()
    collected_keys = collect_if_small(keys_df.distinct())
    if collected_keys is not None:
        return table.join(
            broadcast(
                table.sparkSession.createDataFrame(collected_keys, keys_df.schema)
            ),
            keys_df.columns,
            "left_semi",
        )

    key_hash = xxhash64(*keys_df.columns)
    num_words = (
        keys_df.agg(approx_count_distinct(key_hash)).first()[0] // _KEYS_PER_BLOOM_WORD
        + 1
    )
    if num_words > MAX_BLOOM_WORDS:
        return table
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    mask = bit_mask(key_hash)
    for shift in (6, 12, 18):
        mask = mask.bitwiseOR(bit_mask(shiftright(key_hash, shift)))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return table.join(
        broadcast(bloom_df),
        (word_index == bloom_df["_word"])
        & (mask.bitwiseAND(bloom_df["_bits"]) == mask),
        "semi",
    )


def bit_mask(place: Column) -> Column:
    """Return a 64-bit mask with only bit ``place`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that scanning it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
