"""A blocked Bloom filter stored as a table, so its size is not limited by one machine's memory.

Each id sets two bits in each of the four words of one block (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built with an aggregation and probed with a
join on the block index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from eventmart.operators.id_sets import bit_mask

# At this load factor the filter uses 2.5 bytes per id, with a false positive rate of about 0.15%.
IDS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
FILTER_COLUMNS = dict.fromkeys(("block", *_WORD_COLUMNS), "bigint")


def required_blocks(num_ids: int) -> int:
    """Return the number of blocks needed for a filter of ``num_ids`` ids."""
    return num_ids // IDS_PER_BLOCK + 1


def build(
    df: DataFrame, key: str, num_blocks: int, earlier: DataFrame | None = None
) -> DataFrame:
    """Build a filter from the keys of ``df``, merging in an ``earlier`` one of equal block count."""
    word_masks = (mask.alias(word) for word, mask in _bit_masks(key).items())
    bits_df = df.select(_block_index(key, num_blocks), *word_masks)
    if earlier is not None:
        bits_df = bits_df.unionByName(earlier)
    return bits_df.groupBy("block").agg(
        *(bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )


def probe(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add a boolean column that is false only if the key is definitely not in the filter.

    The keys of ``df`` must be distinct.
    """
    might_contain = col(_WORD_COLUMNS[0]).isNotNull()
    for word, mask in _bit_masks(key).items():
        might_contain &= col(word).bitwiseAND(mask) == mask
    indexed_df = df.select("*", _block_index(key, num_blocks))
    return indexed_df.join(bloom_df, "block", "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word. Each bit index uses six bits of a second hash."""
    bit_hash = xxhash64(key, lit("bits"))
    bits = [
        bit_mask(shiftright(bit_hash, 6 * i)) for i in range(2 * len(_WORD_COLUMNS))
    ]
    return {
        word: bits[2 * i].bitwiseOR(bits[2 * i + 1])
        for i, word in enumerate(_WORD_COLUMNS)
    }
