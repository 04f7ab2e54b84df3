"""Mix sources to target weights by pivotal sampling (dependent rounding), using only DataFrame functions.

Every document in a source has the same expected number of copies, such as 1.4. It gets the integer part, and the
fractional part is its probability of one extra copy. Each step randomly shifts expected word counts between two
undecided documents so that one is decided (Deville and Tillé, 1998). This preserves each probability and the source's
total. The steps run as a tree reduction: each node holds a few dozen entries and passes its one undecided document to
its parent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import unique_column_name
from tillroll.operators.joins import fits_large_broadcast, lookup_join
from tillroll.workspace import materialize

MAX_COPIES = 3
FAN_IN = 32
_PLAN_ROW_BYTES = 256


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `(doc_id, source, size)`, where `size` counts words split on ASCII whitespace (0 for a null text).

    Rows with the same id and source, including nulls, are treated as one document and their sizes are summed.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    )
    return materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return `(source, documents, source_size, target)`, allocating `budget` times the total word count by weight.

    Each target is capped at `max_copies` times its source size, and the excess is redistributed until none exceeds its
    cap. `weights` has `(source, weight)` rows, which are summed per source; null is a valid source. A source without a
    positive weight gets a target of 0.
    """
    source_weights = weights.selectExpr("source", "double(weight) AS weight")
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("size").alias("documents"),
            F.sum("size").alias("source_size"),
            F.sum("weight").alias("weight"),
        )
        .where("documents > 0")
        .withColumn("weight", F.expr("greatest(nanvl(weight, 0), 0)"))
    )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `(doc_id, size, source_size, target, taken, source, copies)` for each row of `compute_document_sizes`.

    `taken` is `copies * size`. The document left undecided at a source's root is rounded to the nearest copy count, so
    the source misses its target by at most half that document's size. Documents without words get no copies. Random
    draws are hashes of the seed and the ids, so reruns and task retries are deterministic regardless of partitioning.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = compute_source_targets(sizes, weights, budget, max_copies)
    num_sources, max_source_docs = targets.agg(F.count("*"), F.max("documents")).first()
    # Wrap the join key in an array to make the join null-safe.
    join_inputs = [
        df.withColumn("source", F.array("source")) for df in (sizes, targets)
    ]
    expected_copies = F.least(
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0),
        F.lit(max_copies),
    )
    entry = F.struct(
        F.xxhash64(F.lit(seed), "doc_id", "source").alias("draw"),
        "doc_id",
        "size",
        F.floor(expected_copies).alias("whole"),
        ((expected_copies - F.floor(expected_copies)) * F.col("size")).alias("mass"),
    )
    entries = lookup_join(
        *join_inputs, ["source"], spread=["doc_id"], lookup_rows=num_sources
    ).select(
        F.struct(F.col("source")[0].alias("source"), "source_size", "target").alias(
            "tree"
        ),
        F.pmod(
            F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / fan_in)
        ).alias("node"),
        entry.alias("entry"),
    )

    decided_by_level, level = [], 0
    while not decided_by_level or fan_in**level < (max_source_docs or 0):
        nodes = entries.groupBy("tree", "node").agg(
            F.sort_array(F.collect_list("entry")).alias("entries")
        )
        nodes = materialize(
            nodes.withColumn("outcome", _pivotal_sample(F.col("entries"), level))
        )
        decided_by_level.append(
            nodes.selectExpr("tree", "outcome", "posexplode(entries) AS (place, entry)")
            .where("place != outcome.pivot")
            .selectExpr(
                "tree", "entry", "array_contains(outcome.winners, place) AS extra"
            )
        )
        pivot_entry = F.expr("entries[outcome.pivot]").withField(
            "mass", F.col("outcome.mass")
        )
        entries = nodes.select(
            "tree", F.expr(f"node DIV {fan_in} AS node"), pivot_entry.alias("entry")
        )
        level += 1
    roots = entries.selectExpr("tree", "entry", "2 * entry.mass > entry.size AS extra")
    copies_expr = "(entry.whole + int(extra))"
    return reduce(DataFrame.union, decided_by_level, roots).selectExpr(
        "entry.doc_id",
        "entry.size",
        "tree.source_size",
        "tree.target",
        f"{copies_expr} * entry.size AS taken",
        "tree.source",
        f"{copies_expr} AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by its document's `copies` in the plan, keeping exactly the input columns.

    If the plan's measured size fits a broadcast, no text is shuffled; otherwise all texts are shuffled once.
    """
    plan_col = unique_column_name(docs)
    selected = materialize(
        plan.where("copies > 0").select(
            F.struct("doc_id", "source", "copies").alias(plan_col)
        )
    )
    (plan_bytes,) = selected.selectExpr(
        f"nvl(sum({_PLAN_ROW_BYTES} + 2 * nvl(octet_length({plan_col}.source), 0)), 0)"
    ).first()
    if fits_large_broadcast(docs.sparkSession, plan_bytes):
        selected = F.broadcast(selected)
    joined = docs.join(
        selected,
        F.expr(f"doc_id <=> {plan_col}.doc_id AND source <=> {plan_col}.source"),
    )
    return joined.withColumn(
        plan_col, F.explode(F.sequence(F.lit(1), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _pivotal_sample(entries: Column, level: int) -> Column:
    """Reduce a node's entries to the selected indices (`winners`), and the index and `mass` of the undecided `pivot`.

    An entry's mass is its inclusion probability times its size. Each step moves the pivot's mass to the maximum or
    minimum that the two sizes allow, with probabilities that preserve its expected value. Either way, one of the two
    entries ends up with probability 0 or 1.
    """

    def make_state(pivot: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            pivot.alias("pivot"), mass.alias("mass"), selected.alias("winners")
        )

    def round_pair(state: Column, index: Column) -> Column:
        pivot = state["pivot"]
        selected = state["winners"]
        candidate = F.get(entries, index)
        total = state["mass"] + candidate["mass"]
        pivot_size = F.get(entries, pivot)["size"]
        max_mass = F.least(total, pivot_size)
        min_mass = F.greatest(total - candidate["size"], F.lit(0))
        uniform = F.shiftrightunsigned(
            F.xxhash64(candidate["draw"], F.lit(level)), 11
        ) / float(2**53)
        pivot_gains = uniform * (max_mass - min_mass) < state["mass"] - min_mass
        return (
            F.when(index == 0, state)
            .when(
                pivot_gains & (total > pivot_size),
                make_state(index, total - pivot_size, add_selected(selected, pivot)),
            )
            .when(pivot_gains, make_state(pivot, total, selected))
            .when(
                total > candidate["size"],
                make_state(
                    pivot, total - candidate["size"], add_selected(selected, index)
                ),
            )
            .otherwise(make_state(index, total, selected))
        )

    def add_selected(selected: Column, index: Column) -> Column:
        return F.when(
            F.get(entries, index)["size"] > 0, F.concat(selected, F.array(index))
        ).otherwise(selected)

    initial_state = make_state(
        F.lit(0), entries[0]["mass"], F.array().cast("array<int>")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(entries) - 1), initial_state, round_pair
    )
