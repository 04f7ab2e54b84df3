"""Skew-aware joins for large tables with hot keys. A table is broadcast only after a size check."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillroll.operators.skew import SAMPLES_PER_SHARE, sample_for_skew
from tillroll.session import parallelism, get_conf_bytes

# Estimated bytes per column of a broadcast row. String, binary and nested values must be no longer than a key.
_FIXED_BYTES, _SHORT_VALUE_BYTES = 8, 48

LARGE_BROADCAST_BYTES = 256 * 1024**2


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` rows with the schema of `df` fit within the session's broadcast threshold."""
    variable_types = (StringType, BinaryType, ArrayType, StructType)
    row_bytes = sum(
        _SHORT_VALUE_BYTES if isinstance(f.dataType, variable_types) else _FIXED_BYTES
        for f in df.schema
    )
    return row_count * row_bytes <= _broadcast_limit(df.sparkSession)


def fits_large_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` fits the higher limit for broadcasts that avoid shuffling a much larger table."""
    return _broadcast_limit(spark) > 0 and size_bytes <= LARGE_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `df` fits the threshold, given `row_count` as an upper bound.

    Adaptive query execution would only switch to a broadcast after starting to shuffle the other side.
    """
    return F.broadcast(df) if fits_broadcast(df, row_count) else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `facts` to a lookup table with few rows per key, using a broadcast if it fits and `salted_join` otherwise.

    `lookup` is counted unless `lookup_rows` gives an upper bound.
    """
    if fits_broadcast(lookup, lookup.count() if lookup_rows is None else lookup_rows):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, spread=spread)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    bulky: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute their fact rows across tasks.

    The salt is a hash of the `spread` columns, which should vary within a key. Only lookup rows with hot keys are
    replicated. Spark's skew join optimization is not enough: it is skipped when the join is next to an aggregation.

    Set `bulky` when lookup rows are very large, so that the cost depends on the output size, which Spark cannot
    estimate. Even a small fact table is then repartitioned across all tasks, and the lookup is never broadcast.
    """
    salt_buckets = _salt_buckets_per_key(facts, keys, min_share=0 if bulky else None)
    if salt_buckets is not None:
        facts = facts.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread), salt_buckets).cast("int")
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        keys = [*keys, "_salt"]
    if bulky:
        facts = facts.repartition(parallelism(facts.sparkSession), *keys)
        lookup = lookup.hint("merge")
    return facts.join(lookup, list(keys), how).drop("_salt")


def _broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _salt_buckets_per_key(
    facts: DataFrame, keys: Sequence[str], min_share: int | None
) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if no key is hot.

    The count is a power of two, with roughly one bucket per share of the table that the key holds.
    """
    dtypes = dict(facts.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys)
    )
    tiers = defaultdict(list)
    for (hash_value,), sample_count in Counter(
        sample_for_skew(facts.selectExpr(key_hash), min_share=min_share)
    ).items():
        if sample_count > SAMPLES_PER_SHARE:
            tiers[2 ** (sample_count // SAMPLES_PER_SHARE).bit_length()].append(
                f"{hash_value}L"
            )
    if not tiers:
        return None
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {buckets}"
        for buckets, hashes in tiers.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END")
