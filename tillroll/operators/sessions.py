"""Sessionization: group activity into maximal runs with no gap longer than `max_gap` microseconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import OrderedGroups, before, through


def sessionize_spans(spans: OrderedGroups, end_col: str, max_gap: int) -> DataFrame:
    """Add a `session` column with the start time of each span's session. `spans` must be ordered by start time."""
    return _assign_sessions(spans.running(_reach=before("max", end_col)), max_gap)


def sessionize_clustered_events(events: OrderedGroups, max_gap: int) -> DataFrame:
    """Sessionize point events like `sessionize_spans`, but drop most isolated events early.

    Use this when single-event sessions are not needed.
    """
    with_gaps = events.isolation("_isolation").running(
        _reach=before("max", *events.order)
    )
    return _assign_sessions(with_gaps.where(f"_isolation <= {max_gap}"), max_gap).drop(
        "_isolation"
    )


def _assign_sessions(groups: OrderedGroups, max_gap: int) -> DataFrame:
    (start_col,) = groups.order
    session_start = F.expr(
        f"CASE WHEN _reach IS NULL OR {start_col} - _reach > {max_gap} THEN {start_col} END"
    )
    return groups.running(session=through("max", session_start)).rows.drop("_reach")
