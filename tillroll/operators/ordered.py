"""Window functions that never send a large group to one task.

`Window.partitionBy("user_id")` sorts all rows of a user in a single task, which cannot work when one user
holds a third of the table, and a global rank puts every row there. `OrderedGroups` cuts the hot groups into
consecutive slices of their order and runs the window in each slice. What a slice needs from the others is
aggregated before any shuffle into at most three rows per share of the table, and broadcast. Groups of
ordinary size stay whole, and the table is shuffled once.

Rows that tie in the order share a slice. A tie that is hot by itself, such as a reset clock, gets a slice
of its own, which is dealt out to several lanes.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import WindowSpec

from tillroll.operators.skew import (
    SAMPLES_PER_SHARE,
    array_literal,
    sample_for_skew,
    with_bucket_index,
)

# Slices ascend with the order, and odd numbers are kept for hot ties. `_split` marks the rows of cut groups.
_SLICE = "_slice"
_LANE = "_lane"
_SPLIT = "_split"
_IN_HOT_TIE = f"{_SLICE} % 2 = 1"

AggregateName = Literal["sum", "min", "max"]
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over part of a row's group. It ignores nulls, and is null if nothing is left."""

    frame: Literal["before", "through", "overall"]
    function: AggregateName
    value: Column | str


def before(function: AggregateName, value: Column | str) -> RunningAggregate:
    """Over the rows strictly earlier in the order, which must be a single whole-number column."""
    return RunningAggregate("before", function, value)


def through(function: AggregateName, value: Column | str) -> RunningAggregate:
    """Over the earlier rows, the row itself and all rows that tie with it."""
    return RunningAggregate("through", function, value)


def overall(function: AggregateName, value: Column | str) -> RunningAggregate:
    """Over the whole group."""
    return RunningAggregate("overall", function, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. Null keys form a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        spread: str | None = None,
        row_count: int | None = None,
        min_slice: int | None = None,
    ) -> "OrderedGroups":
        """Probe `rows` and cut the hot groups. `rows` is read several times, so it should be a plain scan.

        `spread` names a column that tells tied rows apart. It is read only if a tie is hot, and can be
        omitted if the order is unique. Passing a known `row_count` saves a job.
        """
        cuts = _choose_split_points(
            sample_for_skew(
                rows.selectExpr(_group_hash(keys), *order), row_count, min_slice
            )
        )
        if not cuts:
            return cls.bounded(rows, keys, order)
        return cls(
            _assign_slices(rows, keys, order, cuts, spread), keys, order, has_cuts=True
        )

    @classmethod
    def bounded(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Leave every group whole, for callers who know that groups are small."""
        return cls(
            rows.selectExpr(
                "*", f"0 AS {_SLICE}", f"0 AS {_LANE}", f"false AS {_SPLIT}"
            ),
            keys,
            order,
            False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _LANE, _SPLIT)

    def slice_number(self, name: str) -> "OrderedGroups":
        """Add a number that is equal within a slice and rises by one at each cut."""
        return replace(
            self, sliced=self.sliced.withColumn(name, F.expr(f"{_SLICE} DIV 2"))
        )

    def previous(self, name: str) -> "OrderedGroups":
        """Add struct `name` with the order columns of the row just before; null for a group's first row."""
        value = F.struct(*self.order)
        rows = self.sliced.withColumn(name, F.lag(value).over(self._within_slice()))
        if not self.has_cuts:
            return replace(self, sliced=rows)
        # The maximum of a plain column is found by hashing; that of a struct needs a local sort.
        last = (
            F.max(value)
            if len(self.order) > 1
            else F.struct(F.max(*self.order).alias(*self.order))
        )
        last_rows = self._per_slice([last.alias(name)], _LANE)
        carried = {name: F.lag(name).over(self._across_slices(_LANE))}
        return self._combine(
            rows, last_rows, carried, {name: f"coalesce({name}, _carry.{name})"}, _LANE
        )

    def dense_rank(self, name: str) -> "OrderedGroups":
        """Add the rank from 1 within the group. Ties share a rank and none is skipped."""
        rows = self.sliced.withColumn(
            name, F.dense_rank().over(self._within_slice()).cast("bigint")
        )
        if not self.has_cuts:
            return replace(self, sliced=rows)
        ranks_taken = self._per_slice(
            [F.count_distinct(F.struct(*self.order)).alias(name)]
        )
        carried = {
            name: F.sum(name).over(
                self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
            )
        }
        return self._combine(
            rows, ranks_taken, carried, {name: f"{name} + coalesce(_carry.{name}, 0)"}
        )

    def running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per aggregate made by `before`, `through` or `overall`."""
        values = {
            name: _AGGREGATE_FUNCTIONS[each.function](each.value)
            for name, each in aggregates.items()
        }
        local = _window_frames(self._within_slice())
        rows = self.sliced.withColumns(
            {name: values[name].over(local[aggregates[name].frame]) for name in values}
        )
        if not self.has_cuts:
            return replace(self, sliced=rows)

        across = _window_frames(self._across_slices())
        carried, results = {}, {}
        for name, each in aggregates.items():
            of_slices = _AGGREGATE_FUNCTIONS[each.function](name)
            carried[name] = of_slices.over(across[each.frame])
            results[name] = _MERGE_TEMPLATES[each.function].format(
                name, f"_carry.{name}"
            )
            if each.frame == "overall":
                results[name] = f"IF({_SPLIT}, _carry.{name}, {name})"
            elif each.frame == "through":
                # A lane sees only some of a hot tie, so the whole tie comes with the carry.
                carried[name] = F.when(F.expr(_IN_HOT_TIE), carried[name]).otherwise(
                    of_slices.over(across["before"])
                )
                results[name] = f"IF({_IN_HOT_TIE}, _carry.{name}, {results[name]})"
        totals = self._per_slice([value.alias(name) for name, value in values.items()])
        return self._combine(rows, totals, carried, results)

    def isolation(self, name: str) -> "OrderedGroups":
        """Add a lower bound on the distance to the nearest other row, in a one-column order; null if there is none.

        It is exact except at the ends of a cut group's slices, so it needs nothing from other slices.
        """
        place = F.col(*self.order)
        window = self._within_slice()
        distances = (
            place - F.lag(place).over(window),
            F.lead(place).over(window) - place,
        )
        bound = F.least(
            *(
                F.coalesce(distance, F.expr(f"CASE WHEN {_SPLIT} THEN 0 END"))
                for distance in distances
            )
        )
        return replace(self, sliced=self.sliced.withColumn(name, bound))

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def _within_slice(self) -> WindowSpec:
        """Without keys or cuts this is one task's window, over rows that were counted and found to be few."""
        return Window.partitionBy(*self.keys, _SLICE, _LANE, _SPLIT).orderBy(
            *self.order
        )

    def _across_slices(self, *finer: str) -> WindowSpec:
        """Without keys this is one task's window, over at most three rows per share."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE, *finer)

    def _per_slice(self, aggregates: list[Column], *finer: str) -> DataFrame:
        return (
            self.sliced.where(_SPLIT)
            .groupBy(*self.keys, _SLICE, *finer)
            .agg(*aggregates)
        )

    def _combine(
        self,
        rows: DataFrame,
        per_slice: DataFrame,
        carried: dict[str, Column],
        results: dict[str, str],
        *finer: str,
    ) -> "OrderedGroups":
        """Give each row its slice's `carried` values as struct `_carry`, and evaluate the SQL in `results`."""
        address = [*self.keys, _SLICE, *finer]
        carry = per_slice.select(
            F.struct(*address, *(c.alias(name) for name, c in carried.items())).alias(
                "_carry"
            )
        )
        same_slice = F.expr(
            " AND ".join(f"{column} <=> _carry.{column}" for column in address)
        )
        joined = rows.join(F.broadcast(carry), same_slice, "left")
        combined = joined.withColumns(
            {name: F.expr(sql) for name, sql in results.items()}
        )
        return replace(self, sliced=combined.drop("_carry"))


def _window_frames(window: WindowSpec) -> dict[str, WindowSpec]:
    return {
        "before": window.rangeBetween(Window.unboundedPreceding, -1),
        "through": window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


def _group_hash(keys: Sequence[str]) -> str:
    """Cuts know a group by this hash. Two groups with one hash would merely be cut at the same places."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _choose_split_points(probes: list[Row]) -> Counter[tuple]:
    """Cut each group after every full share. Cuts ascend, and one that is chosen several times is a hot tie."""
    ascending = sorted(
        map(tuple, probes),
        key=lambda values: [(value is not None, value) for value in values],
    )
    cuts = Counter()
    for _, group in groupby(ascending, key=itemgetter(0)):
        cuts.update(islice(group, SAMPLES_PER_SHARE, None, SAMPLES_PER_SHARE))
    return cuts


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: Counter[tuple],
    spread: str | None,
) -> DataFrame:
    cut_groups = ", ".join(sorted({f"{cut[0]}L" for cut in cuts}))
    placed = rows.selectExpr(
        "*",
        f"{_group_hash(keys)} IN ({cut_groups}) AS {_SPLIT}",
        f"CASE WHEN {_SPLIT} THEN struct({_group_hash(keys)} AS _group, {', '.join(order)}) END AS _position",
    )
    position = F.col("_position")
    position_type = placed.schema["_position"].dataType
    positions = [dict(zip(position_type.names, cut)) for cut in cuts]
    placed = with_bucket_index(placed, "_passed", "_position", positions)

    columns = {_SLICE: F.expr("2 * _passed"), _LANE: F.lit(0)}
    if spread and max(cuts.values()) > 1:
        last_cut = F.expr("_passed - 1")
        lanes = F.get(array_literal(cuts.values(), IntegerType()), last_cut)
        on_cut = F.get(array_literal(positions, position_type), last_cut).eqNullSafe(
            position
        )
        columns[_SLICE] -= on_cut.cast("int")
        columns[_LANE] = F.when(on_cut, F.pmod(F.xxhash64(spread), lanes)).otherwise(0)
    return placed.withColumns(columns).drop("_position", "_passed")
