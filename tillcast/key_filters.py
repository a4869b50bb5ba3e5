"""Bloom filters that select the few rows needing a join or aggregation, to avoid shuffling the rest.

A filter is a DataFrame of at most ``WORDS`` rows, so it can always be broadcast. It has no false negatives, but
the false positive rate grows with the number of keys, so matches still need an exact check. The input
being filtered is read more than once, so it should be a plain scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, zeroifnull

from tillcast.joins import repartition_and_group

WORDS = 1 << 20

_HASH = "filter_hash"
_WORD = "filter_word"
_BITS = "filter_bits"
_PASSES = "filter_passes"


def build_bloom_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit ``key_hash`` of each row."""
    return (
        rows.select(key_hash.alias(_HASH))
        .groupBy(_word_index().alias(_WORD))
        .agg(bit_or(_bit_mask()).alias(_BITS))
    )


def build_duplicate_key_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of the key hashes that occur more than once. Only the hashes are shuffled."""
    counts = repartition_and_group(
        rows.select(key_hash.alias(_HASH)), [_HASH], rows.count()
    ).count()
    return build_bloom_filter(counts.filter("count > 1"), col(_HASH))


def flag_by_filter(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add a column ``name`` that is true if ``bloom_filter`` might contain the row's hash, and false otherwise."""
    with_bits = rows.withColumn(_HASH, key_hash).join(
        broadcast(bloom_filter), _word_index() == col(_WORD), "left"
    )
    return with_bits.withColumn(
        name, zeroifnull(_BITS).bitwiseAND(_bit_mask()) == _bit_mask()
    ).drop(_HASH, _WORD, _BITS)


def split_by_filter(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches. Rows with the same key stay together."""
    flagged = flag_by_filter(rows, key_hash, bloom_filter, _PASSES)
    return flagged.filter(col(_PASSES)).drop(_PASSES), flagged.filter(
        ~col(_PASSES)
    ).drop(_PASSES)


def _word_index() -> Column:
    return pmod(_HASH, lit(WORDS))


def _bit_mask() -> Column:
    """Return the mask of the three bits a key sets in its word, derived from the upper 32 bits of its hash."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
