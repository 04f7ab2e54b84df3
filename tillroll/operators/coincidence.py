"""Find pairs of users whose events repeatedly co-occur: same keys, nearly the same time.

To avoid a row-level self-join, time is bucketed into cells as wide as the maximum gap. A user's rows in a cell
are aggregated into one *visit*, and only visits in the same or adjacent cells (a *frame*) are joined:

* Isolated rows, which are the vast majority, are filtered out first, followed by frames with a single user.
* Two visits usually match fully or not at all, so their match count is the product of their row counts. Partial
  matches are counted with a running sum.
* A dense frame, such as a flash sale, would still produce every pair of its users, mostly with one match. So a
  single-row visit is deferred (`aside`) if its frame size (`crowd`) exceeds its user's visit count, and deferred
  visits are not joined to each other directly. Instead, each user's deferred visits are paired, and only users who
  share a pair of frames are compared. One shared sale thus yields no candidates, and the cost of a visit is the
  smaller of its frame size and its user's visit count.
* The remaining visits of a dense frame are joined in tiles to distribute the work across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import period_index
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.operators.ordered import OrderedGroups, overall, through
from tillroll.operators.skew import share_count
from tillroll.schema import KEY
from tillroll.session import parallelism
from tillroll.workspace import materialize

# Up to this frame size, pairing visits directly produces fewer rows than deferring them.
DENSE_FRAME_THRESHOLD = 8
TILE_SIZE = 128


def find_repeated_cooccurrences(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    dense_threshold: int = DENSE_FRAME_THRESHOLD,
) -> DataFrame:
    """Return `match_count`, `first_micros` and `last_micros` for each `user_a < user_b` with at least two matches.

    `events` must have the payment key, `user_id`, `micros` and `keys`, all non-null. Two rows match if their
    users differ, their `keys` are equal and their timestamps are at most `max_gap` microseconds apart.
    `dense_threshold` only affects the join strategy, not the result.
    """
    frame_keys = [*keys, "frame"]
    instants = materialize(_instants_in_shared_frames(events, keys, max_gap))
    visits = instants.groupBy(*frame_keys, "late", "user_id").agg(
        F.sum("weight").alias("n"),
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
        F.max("crowd").alias("crowd"),
    )
    has_dense_frames = not instants.where(f"crowd > {dense_threshold}").isEmpty()
    visits = (
        _flag_deferred_visits(visits, frame_keys, dense_threshold)
        if has_dense_frames
        else visits.withColumn("aside", F.lit(False))
    )

    visit_pairs = _pair_visits(visits, frame_keys, "late", "n", "first", "last").where(
        "NOT (a.late AND b.late)"
    )
    full_match = f"greatest(a.last, b.last) - least(a.first, b.first) <= {max_gap}"
    matches = visit_pairs.where(full_match).selectExpr(
        "user_a",
        "user_b",
        "a.n * b.n AS match_count",
        "least(a.first, b.first) AS first_micros",
        "greatest(a.last, b.last) AS last_micros",
    )
    any_match = f"greatest(a.first, b.first) - least(a.last, b.last) <= {max_gap}"
    partial_pairs = materialize(visit_pairs.where(f"{any_match} AND NOT {full_match}"))
    if not partial_pairs.isEmpty():
        matches = matches.unionByName(
            _match_adjacent_cells(partial_pairs, instants, frame_keys, max_gap)
        )

    if has_dense_frames:
        matches = materialize(_aggregate_by_pair(matches))
        deferred = visits.where("aside")
        candidates = matches.select("user_a", "user_b").union(
            _find_deferred_candidate_pairs(deferred, keys)
        )
        matches = matches.unionByName(
            _match_deferred_visits(
                materialize(candidates.distinct()), deferred, frame_keys, max_gap
            )
        )
    return _aggregate_by_pair(matches).where("match_count >= 2")


def _aggregate_by_pair(matches: DataFrame) -> DataFrame:
    return matches.groupBy("user_a", "user_b").agg(
        F.sum("match_count").alias("match_count"),
        F.min("first_micros").alias("first_micros"),
        F.max("last_micros").alias("last_micros"),
    )


def _instants_in_shared_frames(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return each user's instants (distinct timestamps) in multi-user frames, with their row count as `weight`.

    A frame spans one cell and the next, which is flagged `late`. `crowd` is the number of instants in the frame.
    """
    timelines = OrderedGroups.of(events, keys, ["micros"], spread=KEY)
    nearby_events = timelines.isolation("isolation").rows.where(
        f"isolation <= {max_gap}"
    )
    framed = (
        materialize(
            nearby_events.groupBy(*keys, "user_id", "micros").agg(
                F.count("*").alias("weight")
            )
        )
        .withColumn("cell", period_index("micros", max_gap))
        .selectExpr("*", "explode(array(false, true)) AS late")
        .selectExpr(
            *keys, "cell - int(late) AS frame", "late", "user_id", "micros", "weight"
        )
    )
    with_frame_stats = OrderedGroups.of(
        framed, [*keys, "frame"], ["user_id"], spread="micros"
    ).running(
        lowest_user=overall("min", "user_id"),
        highest_user=overall("max", "user_id"),
        all_late=overall("min", "late"),
        crowd=overall("sum", F.lit(1)),
    )
    return with_frame_stats.rows.where(
        "lowest_user < highest_user AND NOT all_late"
    ).select(*keys, "frame", "late", "user_id", "micros", "weight", "crowd")


def _flag_deferred_visits(
    visits: DataFrame, frame_keys: Sequence[str], dense_threshold: int
) -> DataFrame:
    """Flag a visit as `aside` if it is its user's only row in a dense frame larger than that user's visit count."""
    visits = materialize(
        visits.withColumn(
            "rows", F.sum("n").over(Window.partitionBy(*frame_keys, "user_id"))
        )
    )
    with_counts = lookup_join(
        visits, visits.groupBy("user_id").count(), ["user_id"], spread=["first"]
    )
    return materialize(
        with_counts.withColumn(
            "aside", F.expr(f"rows = 1 AND crowd > greatest(count, {dense_threshold})")
        )
    )


def _pair_visits(
    visits: DataFrame, join_keys: Sequence[str], *fields: str
) -> DataFrame:
    """Self-join visits on `join_keys`, returning each pair from different users once, unless both are deferred.

    The structs `a` and `b` hold the `fields` of the two visits.
    """
    spark = visits.sparkSession
    grid_size = (
        f"least(ceil(crowd / {TILE_SIZE}), {math.isqrt(share_count(spark)) + 1})"
    )
    user_tile = F.expr(f"pmod(xxhash64(user_id), {grid_size})")
    all_tiles = F.expr(f"explode(sequence(0, {grid_size} - 1))")
    visit = F.struct("user_id", "aside", *fields)

    left = visits.select(
        *join_keys,
        user_tile.alias("tile_row"),
        all_tiles.alias("tile_column"),
        visit.alias("a"),
    )
    right = visits.where("NOT aside").select(
        *join_keys,
        all_tiles.alias("tile_row"),
        user_tile.alias("tile_column"),
        visit.alias("b"),
    )
    tile_keys = [*join_keys, "tile_row", "tile_column"]
    return (
        # Repartition explicitly: the output may be far larger than the input, so input size must not set parallelism.
        left.repartition(parallelism(spark), *tile_keys)
        .join(right, tile_keys)
        .where("IF(a.aside, a.user_id != b.user_id, a.user_id < b.user_id)")
        .select(*join_keys, "a", "b")
        .selectExpr(
            "*",
            "least(a.user_id, b.user_id) AS user_a",
            "greatest(a.user_id, b.user_id) AS user_b",
        )
    )


def _find_deferred_candidate_pairs(
    deferred: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return pairs of users with deferred visits in the same two frames, unless each has one row spanning both.

    Users in a coordinated group share many frame pairs. When that would produce more rows than pairing all of a
    frame's users, the affected users are paired just once for that frame.
    """
    visits = deferred.withColumns(
        {"here": F.struct(*keys, "frame"), "row": F.struct(*keys, "first")}
    )
    frame_pairs = materialize(
        visits.join(
            visits.selectExpr("user_id", "here AS there", "row AS other_row"), "user_id"
        )
        .where("here < there")
        .selectExpr("here", "there", "crowd", "user_id", "row = other_row AS aside")
    )
    shared = materialize(
        frame_pairs.groupBy("here", "there", "crowd")
        .agg(
            F.count("*").alias("users"),
            F.expr("(count(*) - 1D) * count_if(NOT aside) AS pairs"),
        )
        .where("pairs > 0")
    )
    shared_count = shared.count()
    costs = shared.groupBy("here").agg(
        F.expr("sum(pairs) > pow(max(crowd), 2) AS at_once")
    )
    shared = lookup_join(
        shared, costs, ["here"], spread=["there"], lookup_rows=shared_count
    ).drop("crowd", "pairs")
    candidates = lookup_join(
        frame_pairs,
        shared,
        ["here", "there"],
        spread=["user_id"],
        lookup_rows=shared_count,
    ).selectExpr(
        "here",
        "IF(at_once, here, there) AS there",
        "IF(at_once, crowd, users) AS crowd",
        "user_id",
        "aside AND NOT at_once AS aside",
    )
    return _pair_visits(candidates.distinct(), ["here", "there"]).select(
        "user_a", "user_b"
    )


def _match_deferred_visits(
    pairs: DataFrame, deferred: DataFrame, frame_keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Match the deferred visits of each user pair, probing from the user who has fewer of them."""
    row_count = deferred.count()
    visit_counts = deferred.groupBy("user_id").count()
    for user_col, other_col in ("user_a", "user_b"), ("user_b", "user_a"):
        pairs = lookup_join(
            pairs,
            visit_counts.toDF(user_col, f"{user_col}_visits"),
            [user_col],
            spread=[other_col],
            lookup_rows=row_count,
        )
    probes = pairs.selectExpr(
        "user_a",
        "user_b",
        "IF(user_a_visits <= user_b_visits, user_a, user_b) AS seeker",
        "IF(user_a_visits <= user_b_visits, user_b, user_a) AS sought",
    )

    def alias_visits(user_col: str, alias: str) -> DataFrame:
        return deferred.select(
            F.col("user_id").alias(user_col),
            *frame_keys,
            F.struct("late", "first").alias(alias),
        )

    probe_visits = lookup_join(
        probes,
        alias_visits("seeker", "a"),
        ["seeker"],
        spread=["sought"],
        lookup_rows=row_count,
    )
    visit_pairs = lookup_join(
        probe_visits,
        alias_visits("sought", "b"),
        ["sought", *frame_keys],
        spread=["seeker"],
        lookup_rows=row_count,
    )
    return visit_pairs.where(
        f"NOT (a.late AND b.late) AND abs(a.first - b.first) <= {max_gap}"
    ).selectExpr(
        "user_a",
        "user_b",
        "1L AS match_count",
        "least(a.first, b.first) AS first_micros",
        "greatest(a.first, b.first) AS last_micros",
    )


def _match_adjacent_cells(
    visit_pairs: DataFrame, instants: DataFrame, frame_keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Count matches between visits in adjacent cells, using one probe row per instant of the smaller visit.

    The larger visit's instants are ordered by `depth`, which increases away from the cell boundary. Each probe is
    inserted into that order at the greatest depth it can match, where the running sum counts its matching rows.
    """
    visit_keys = [*frame_keys, "late", "user_id"]
    smaller_visits = visit_pairs.selectExpr(
        *frame_keys,
        "user_a",
        "user_b",
        "IF(a.n <= b.n, a, b).late AS late",
        "IF(a.n <= b.n, a, b).user_id AS user_id",
    )
    probes = salted_join(
        instants, smaller_visits, visit_keys, spread=["micros"]
    ).selectExpr(
        *frame_keys,
        "NOT late AS late",
        "IF(user_id = user_a, user_b, user_a) AS user_id",
        f"IF(late, -micros, micros) + {max_gap} AS depth",
        "struct(user_a, user_b, micros, weight) AS reader",
    )
    targets = instants.selectExpr(
        *visit_keys, "IF(late, micros, -micros) AS depth", "weight"
    )
    timeline = targets.unionByName(materialize(probes), allowMissingColumns=True)
    cumulative = OrderedGroups.of(
        timeline, visit_keys, ["depth"], spread="reader"
    ).running(
        reached=through("sum", "weight"),
        deepest=through("max", F.expr("IF(reader IS NULL, depth, NULL)")),
    )
    farthest_micros = "IF(late, deepest, -deepest)"
    return cumulative.rows.where("reader IS NOT NULL AND reached > 0").selectExpr(
        "reader.user_a",
        "reader.user_b",
        "reader.weight * reached AS match_count",
        f"least(reader.micros, {farthest_micros}) AS first_micros",
        f"greatest(reader.micros, {farthest_micros}) AS last_micros",
    )
