"""Stable, balanced sharding with Maglev consistent hashing (Eisenbud et al., 2016), using only DataFrame functions.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot in
round-robin order. Slot counts therefore differ by at most one, and few slots are reassigned when a shard is added or
removed. Assigning a row takes one hash and one lookup.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillroll.llm.texts import unique_column_name
from tillroll.operators.skew import array_literal

SLOTS = 65_537
MAX_SLOTS = 2**21


def build_lookup_table(shards: Iterable[int], num_slots: int = SLOTS) -> list[int]:
    """Build the slot-to-shard table. It depends only on the set of shard ids and on `num_slots`, never on the data.

    `num_slots` must be prime, ideally at least 100 times the shard count, and must stay the same when shards change.
    """
    shard_ids = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime below {MAX_SLOTS}")
    if not 0 < len(shard_ids) <= num_slots:
        raise ValueError(f"there must be from 1 to {num_slots} shards")

    def iter_preferred_slots(shard: int) -> Iterable[int]:
        stride, offset = divmod(
            int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big"),
            num_slots,
        )
        return (
            position % num_slots
            for position in count(offset, stride % (num_slots - 1) + 1)
        )

    table = [None] * num_slots
    for shard, preferred_slots in islice(
        cycle([(shard, iter_preferred_slots(shard)) for shard in shard_ids]), num_slots
    ):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", num_slots: int = SLOTS
) -> DataFrame:
    """Add or replace `slot` and `shard` without a shuffle. The broadcast lookup table has at most `MAX_SLOTS` rows.

    No rows are dropped. Rows with equal keys go to the same shard, as do all rows with a null key.
    """
    temp_col = unique_column_name(df)
    lookup = df.sparkSession.range(1).select(
        F.posexplode(
            array_literal(build_lookup_table(shards, num_slots), IntegerType())
        )
    )
    lookup = lookup.select(F.struct("pos", "col").alias(temp_col))
    slot = F.col(temp_col)["pos"]
    shard = F.col(temp_col)["col"]
    joined = df.join(
        F.broadcast(lookup), F.pmod(F.xxhash64(key), F.lit(num_slots)) == slot
    )
    return joined.withColumns({"slot": slot, "shard": shard}).drop(temp_col)


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    num_slots: int = SLOTS,
) -> DataFrame:
    """Write the rows to a new path, partitioned into `shard=N` directories, and return a scan of the output.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    sharded = assign_shards(df, shards, key, num_slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
