"""Look up rows by key or user in a large table, at a cost that scales with the number of values requested."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bloom import filter_size_bytes, bloom_prefilter
from tillroll.operators.joins import fits_broadcast, fits_large_broadcast

MAX_IN_LIST_VALUES = 256
_PREVIEW_ROWS = 4096
# For longer IN lists, Parquet predicate pushdown only uses the minimum and maximum value.
_VALUES_PER_LIST = 10


@dataclass(frozen=True)
class Wanted:
    """The distinct column values to look up. `count` is an upper bound, and null is treated as a regular value."""

    values: DataFrame
    count: int
    listed: list | None

    @classmethod
    def of(cls, df: DataFrame, column: str, row_count: int | None = None) -> "Wanted":
        """Build a lookup from `column`, collecting up to `MAX_IN_LIST_VALUES` distinct values for an IN filter.

        A distinct count runs only if the preview rows and the optional `row_count` are not enough to pick a strategy.
        """
        values = df.select(column).distinct()
        preview = df.select(column).take(_PREVIEW_ROWS)
        seen = {value for (value,) in preview}
        if len(preview) < _PREVIEW_ROWS:
            return cls(
                values,
                len(seen),
                list(seen) if len(seen) <= MAX_IN_LIST_VALUES else None,
            )
        if (
            len(seen) > MAX_IN_LIST_VALUES
            and row_count
            and fits_broadcast(values, row_count)
        ):
            return cls(values, row_count, None)
        count = values.count()
        return cls(
            values,
            count,
            (
                [value for (value,) in values.collect()]
                if count <= MAX_IN_LIST_VALUES
                else None
            ),
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter out as many non-matching rows as possible without a shuffle.

        An IN list is pushed down to the scan, so files sorted by the column need one page read per value. Larger
        sets use a broadcast semi join if they fit, or else a Bloom filter.
        """
        (column,) = self.values.columns
        if self.listed is not None:
            return df.where(_in_list_predicate(column, self.listed))
        if fits_broadcast(self.values, self.count):
            return _semi_join(df, F.broadcast(self.values))
        if fits_large_broadcast(df.sparkSession, filter_size_bytes(self.count)):
            return bloom_prefilter(df, self.values, column, self.count)
        return df

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, with no false positives."""
        is_exact = self.listed is not None or fits_broadcast(self.values, self.count)
        return self.narrow(df) if is_exact else _semi_join(self.narrow(df), self.values)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop nearly all rows with no match in `keys`, without shuffling `df`. Keys may repeat but must not be null."""
    if fits_broadcast(keys, key_count):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    if fits_large_broadcast(df.sparkSession, filter_size_bytes(key_count)):
        return bloom_prefilter(df, keys, ", ".join(keys.columns), key_count)
    return df


def _semi_join(df: DataFrame, values: DataFrame) -> DataFrame:
    return df.join(
        values.toDF("_wanted"), F.expr(f"{values.columns[0]} <=> _wanted"), "left_semi"
    )


def _in_list_predicate(column: str, values: Sequence[int | str | None]) -> Column:
    """Combine one full IN list for per-row hash lookups with short lists of the same values for Parquet skipping."""

    def build_in_lists(literals: Sequence[str], max_size: int) -> str:
        if len(literals) <= max_size:
            return f"{column} IN ({', '.join(literals)})" if literals else "false"
        mid = len(literals) // 2
        return f"({build_in_lists(literals[:mid], max_size)} OR {build_in_lists(literals[mid:], max_size)})"

    non_null = sorted(value for value in values if value is not None)
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in non_null
    ]
    condition = f"{build_in_lists(literals, MAX_IN_LIST_VALUES)} AND {build_in_lists(literals, _VALUES_PER_LIST)}"
    return F.expr(f"{condition} OR {column} IS NULL" if None in values else condition)
