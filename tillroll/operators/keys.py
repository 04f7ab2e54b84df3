"""Primary key enforcement through deduplication and anti joins, keeping the first row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.packed_keys import packed, unpack_keys
from tillroll.operators.bloom import filter_size_bytes, bloom_prefilter
from tillroll.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    fits_large_broadcast,
)
from tillroll.schema import KEY

# With up to this many stored keys per incoming row, shuffling them is cheaper than prefiltering.
_SHORT_HISTORY = 2


def deduplicate_by_key(
    df: DataFrame, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row for each key by `order_by`, which must be unique, plus any per-key `aggregates`.

    Partial aggregation keeps one row per key in each task before the shuffle, so heavily duplicated keys are safe.
    """
    value_cols = [name for name in df.columns if name != KEY]
    first_row = F.min(
        F.struct(*order_by, *(name for name in value_cols if name not in order_by))
    )
    grouped = df.groupBy(KEY).agg(first_row.alias("_first"), *aggregates)
    return grouped.selectExpr(
        KEY, *(f"_first.{name}" for name in value_cols), *grouped.columns[2:]
    )


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Prefilter `stored`, whose keys must be unique, for a primary key join with `incoming`.

    The stored table is usually far larger than the incoming batch, so it is filtered before any shuffle. The keys
    of a small batch are broadcast, which leaves at most `incoming_count` rows. A larger batch uses a Bloom filter.
    The whole table is shuffled only if that filter is also too large to broadcast.
    """
    keys = incoming.select(KEY)
    if fits_broadcast(keys, incoming_count):
        return broadcast_if_small(
            stored.join(F.broadcast(keys), KEY, "left_semi"), incoming_count
        )
    if fits_large_broadcast(stored.sparkSession, filter_size_bytes(incoming_count)):
        return bloom_prefilter(stored, keys, KEY, incoming_count)
    return stored


def find_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str],
    incoming_count: int | None = None,
) -> DataFrame:
    """Return the first incoming row for each key that is not already stored.

    All stored keys are checked, because a key may reappear with a different user and date.
    """
    if incoming_count is None:
        incoming_count = incoming.count()
    stored_keys = stored.select(KEY)
    if (
        fits_broadcast(stored_keys, incoming_count)
        or stored_keys.count() > _SHORT_HISTORY * incoming_count
    ):
        stored_keys = prefilter_stored_rows(stored_keys, incoming, incoming_count)
    return unpack_keys(
        deduplicate_by_key(packed(incoming), order_by).join(
            packed(stored_keys.dropna()), KEY, "left_anti"
        )
    )
