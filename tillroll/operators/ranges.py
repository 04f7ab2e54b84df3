"""Join date ranges to daily pre-aggregates, at a cost that does not grow with the length of a range.

Days are rolled up into aligned blocks of 1, 32 and 1024 days. Each range decomposes into a few runs of
consecutive blocks, and each run is fetched by an equi-join on its parent block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join

BLOCK_COLUMNS = ("level", "parent", "block")

_BITS = 5
_FAN_OUT = 2**_BITS
_TOP_LEVEL = 2


def with_blocks(df: DataFrame, date_col: str) -> DataFrame:
    """Explode each row into the three blocks that contain its date, identified by `BLOCK_COLUMNS`."""
    blocks = []
    for level in range(_TOP_LEVEL + 1):
        block = f"shiftright(unix_date({date_col}), {_BITS * level})"
        parent = "0" if level == _TOP_LEVEL else f"shiftright({block}, {_BITS})"
        blocks.append(f"struct({level} AS level, {parent} AS parent, {block} AS block)")
    return df.selectExpr("*", f"inline(array({', '.join(blocks)}))")


def join_covering_blocks(
    ranges: DataFrame, blocks: DataFrame, keys: Sequence[str], range_id_col: str
) -> DataFrame:
    """Join each range, `start_date` to `end_date` inclusive, to the blocks that cover its days exactly once."""
    bounds = ["unix_date(start_date) AS _from0", "unix_date(end_date) + 1 AS _until0"]
    runs = []
    for level in range(_TOP_LEVEL):
        start = f"_from{level}"
        stop = f"_until{level}"
        parent_level = level + 1
        bounds += [
            f"shiftright({start} + {_FAN_OUT - 1}, {_BITS}) AS _from{parent_level}",
            f"shiftright({stop}, {_BITS}) AS _until{parent_level}",
        ]
        head_stop = f"least(_from{parent_level} * {_FAN_OUT}, {stop})"
        tail_start = f"greatest(_until{parent_level} * {_FAN_OUT}, {head_stop})"
        runs += [
            (level, f"shiftright({start}, {_BITS})", start, head_stop),
            (level, f"_until{parent_level}", tail_start, stop),
        ]
    runs.append((_TOP_LEVEL, "0", f"_from{_TOP_LEVEL}", f"_until{_TOP_LEVEL}"))
    structs = (
        "struct({} AS level, {} AS parent, {} AS _start, {} AS _stop)".format(*run)
        for run in runs
    )

    range_runs = (
        ranges.selectExpr("*", *bounds)
        .select(*ranges.columns, F.expr(f"inline(array({', '.join(structs)}))"))
        .where("_start < _stop")
    )
    candidate_blocks = salted_join(
        range_runs, blocks, [*keys, "level", "parent"], spread=[range_id_col]
    )
    return candidate_blocks.where("block >= _start AND block < _stop").drop(
        "_start", "_stop"
    )
