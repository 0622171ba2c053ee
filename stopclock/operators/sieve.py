"""Pre-filter wide rows by id, so that only the few candidate matches need to be shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from stopclock.operators.sizing import get_broadcast_limit
from stopclock.workspace import checkpoint

MAX_LISTED_IDS = 1000
# The Bloom filter has at most 2 ** 20 rows of two longs, regardless of the number of ids.
WORD_NUMBER_BITS = 20
BITS_PER_ID = 3


def sieve(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``ids``.

    ``ids`` must have a single integer column with the same name as in ``rows``. Null ids never
    match. A small id set becomes an IN predicate that is pushed down to the scan; a larger one
    falls back to ``bloom_sieve``, which reads ``ids`` again.
    """
    (key,) = ids.columns
    limit = min(MAX_LISTED_IDS, get_broadcast_limit(rows.sparkSession))
    id_literals = [f"{row[key]:d}" for row in ids.dropna().take(limit + 1)]
    if len(id_literals) > limit:
        return bloom_sieve(rows, ids)
    if not id_literals:
        return rows.limit(0), rows
    # Parsing a SQL IN list takes one JVM call, whereas ``isin`` makes several per value.
    is_match = expr(f"`{key}` IN ({', '.join(id_literals)})")
    return rows.where(is_match), rows.where(~is_match | isnull(key))


def bloom_sieve(
    rows: DataFrame, ids: DataFrame, word_number_bits: int = WORD_NUMBER_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` like ``sieve``, using a broadcast blocked Bloom filter of bounded size.

    Each id sets bits in a single word, and rows with the same id end up in the same output. More
    ids only raise the false positive rate: about 1% at five million ids and 20% at twenty million.
    """
    (key,) = ids.columns
    key_hash = xxhash64(col(key).cast("long"))
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 64 - word_number_bits)
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_ID)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = (
        ids.dropna().groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    bloom_filter = broadcast(checkpoint(bloom_filter))
    all_bits_set = (bloom_filter["_word"] == word_index) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    might_match = all_bits_set & isnotnull(key)
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )
