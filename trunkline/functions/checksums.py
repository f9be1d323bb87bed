"""Row hashes and order-independent aggregate checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, isnull, lit, xxhash64


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash over the given columns.

    `xxhash64` skips nulls, so each value is preceded by a null flag. Otherwise, swapping a value with a null
    in an adjacent column would produce the same hash.
    """
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate row hashes into an exact sum.

    Unlike with XOR, duplicate rows do not cancel out. Partial checksums add up to the overall checksum.
    """
    return F.sum(row_fingerprint(columns).cast("decimal(28,0)"))


def set_fingerprint(column: str) -> Column:
    """Aggregate values into an order-independent 128-bit hash string. Expects distinct, non-null values."""
    return concat_ws(
        ":", *(F.hex(bit_xor(xxhash64(lit(salt), column))) for salt in ("high", "low"))
    )
