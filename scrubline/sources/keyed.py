"""Parquet tables optimized for key lookups whose cost scales with batch size rather than table size."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from scrubline.sources.sizes import fits_broadcast

# Maximum key counts for Parquet page skipping (min/max statistics) and row group skipping (Bloom filters).
_KEYS_BY_PAGE, _KEYS_BY_ROW_GROUP = 128, 2048
_PAGE_ROWS, _ROW_GROUP_ROWS = 512, 2**15
_FILTER_WORDS = 2**21


def write_by_key(df: DataFrame, folder: str, key: str) -> None:
    """Write key-sorted partitions with small pages and Bloom filters so :func:`filter_by_batch_keys` can skip data."""
    parquet_options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": _ROW_GROUP_ROWS,
        f"parquet.bloom.filter.fpp#{key}": 1e-5,
    }
    df.sortWithinPartitions(key).write.options(**parquet_options).parquet(folder)


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a materialized batch without shuffling the whole table.

    Small batches push their keys down to the scan; larger ones push down their min/max range. If the
    keys are too large to broadcast, a fixed-size Bloom filter is applied and only passing rows are shuffled.
    """
    keys_df = batch_df.select(key).dropna()
    key_values = [
        value for (value,) in keys_df.distinct().limit(_KEYS_BY_ROW_GROUP + 1).collect()
    ]
    if len(key_values) <= _KEYS_BY_ROW_GROUP:
        return df.filter(_equals_any(col(key), key_values))
    in_range_df = df.filter(
        col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    )
    if fits_broadcast(keys_df):
        return in_range_df.join(broadcast(keys_df), key, "left_semi").select(
            *df.columns
        )
    return (
        _apply_bloom_filter(in_range_df, keys_df, key)
        .join(keys_df.hint("merge"), key, "left_semi")
        .select(*df.columns)
    )


def _equals_any(key: Column, values: list) -> Column:
    """Build a membership predicate, split into short IN lists when page skipping applies.

    Parquet skips pages on individual equality predicates, but uses only the min and max of a long IN list.
    """
    if len(values) <= 8 or len(values) > _KEYS_BY_PAGE:
        return key.isin(values)
    return _equals_any(key, values[::2]) | _equals_any(key, values[1::2])


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    word_index = pmod(key_hash, _FILTER_WORDS)
    masks = [call_function("shiftleft", one, pos) for pos in positions]
    key_bits_df = keys_df.select(
        word_index.alias("_word"), explode(array(*masks)).alias("bit")
    )
    bloom_df = key_bits_df.groupBy("_word").agg(bit_or("bit").alias("_bits"))
    all_bits_set = reduce(
        operator.and_, [col("_bits").bitwiseAND(mask) != 0 for mask in masks]
    )
    return df.join(
        broadcast(bloom_df), (word_index == col("_word")) & all_bits_set, "left_semi"
    )
