"""Aggregate hashes for comparing sets of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_xor, lit, xxhash64


def set_digest(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit hash."""
    return array(*(bit_xor(xxhash64(lit(salt), *columns)) for salt in (0, 1)))
