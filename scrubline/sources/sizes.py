"""Estimate DataFrame sizes to decide whether to broadcast them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32


def _sum_pairwise(sizes: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree, because Spark's analyzer fails on a chain of about 100 additions."""
    return (
        sizes[0].cast("long")
        if len(sizes) == 1
        else _sum_pairwise(sizes[::2]) + _sum_pairwise(sizes[1::2])
    )


def _cell_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(column), lit(0)) + 8
    if isinstance(data_type, AtomicType):
        return lit(8)
    if isinstance(data_type, StructType):
        return _sum_pairwise(
            [
                lit(16),
                *(
                    _cell_bytes(column[field.name], field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return coalesce(array_size(column), lit(0)) * 8 + 8
    return _cell_bytes(to_json(column), StringType())


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its decoded size in bytes, which can be 100 times its size on disk."""
    column_sizes = [_cell_bytes(col(field.name), field.dataType) for field in df.schema]
    return (
        df.agg(F.sum(_sum_pairwise([lit(_ROW_OVERHEAD_BYTES), *column_sizes]))).first()[
            0
        ]
        or 0
    )


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return measure_size_bytes(stored) <= BROADCAST_BYTES


def with_join_hint(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, otherwise a sort-merge join hint."""
    return broadcast(stored) if fits_broadcast(stored) else stored.hint("merge")
