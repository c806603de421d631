"""Compact hash keys for wide rows. All distinguish null from the empty string and preserve column boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    isnull,
    octet_length,
    sha2,
    transform,
    unhex,
    when,
    xxhash64,
)

from scrubline.functions.text import ColumnOrName


def digest(*texts: ColumnOrName) -> Column:
    """Compute a SHA-256 over string columns, safe to use as a grouping or join key at any table size."""
    prefixed = transform(
        array(*texts),
        lambda text: concat_ws(":", octet_length(text).cast("string"), text),
    )
    return unhex(sha2(array_join(prefixed, ","), 256))


def row_hash(*cells: ColumnOrName) -> Column:
    """Compute a fast 64-bit hash, for checksums and for distinguishing rows that already share a key."""
    return xxhash64(*[part for cell in cells for part in (isnull(cell), cell)])


def is_long(text: ColumnOrName) -> Column:
    """Check whether the text is at least as long as a hex-encoded SHA-256 digest (64 bytes)."""
    return octet_length(text) >= 64


def hash_if_long(text: Column) -> Column:
    """Replace long text with its SHA-256, leaving short text and nulls unchanged. Equal results imply equal inputs."""
    return when(is_long(text), sha2(text, 256)).otherwise(text)
