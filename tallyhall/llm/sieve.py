"""Pre-filter documents to avoid shuffling their texts when joining against an id list too large to broadcast.

The ids are summarized in a split-block Bloom filter: each id hashes to one block (a `cell`) and sets one bit in each of
that block's words. The number of blocks is bounded, so the filter can be broadcast regardless of the number of ids.
Only built-in DataFrame functions are used.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A hash table of all blocks takes about 64 MB.
CELLS = 500_000
WORDS_PER_CELL = 8

# The false positive rate is about 1/3 with this many ids, and about 1/40 with half as many.
CAPACITY = 128 * CELLS


def split_by_bloom_filter(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `ids_df` and rows whose `doc_id` is definitely not.

    Neither output is shuffled. Null is treated like any other id. If `ids_df` is empty, so is the first output.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    block_index = pmod(id_hash, CELLS)
    bit_positions = [
        shiftright(xxhash64(id_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_CELL)
    ]
    words = (
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), pos))
        for pos in bit_positions
    )
    bloom_df = broadcast(
        ids_df.groupBy(block_index.alias("cell")).agg(array(*words).alias("words"))
    )
    bit_checks = (
        bit_get(bloom_df["words"][i], pos) == 1 for i, pos in enumerate(bit_positions)
    )
    might_contain = reduce(and_, bit_checks, bloom_df["cell"] == block_index)
    return docs.join(bloom_df, might_contain, "left_semi"), docs.join(
        bloom_df, might_contain, "left_anti"
    )
