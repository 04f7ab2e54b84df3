"""Chat formatting with prefix-target expansion: each assistant turn becomes a separate training example.

An example contains the conversation up to and including that reply, and loss is computed on the reply only. Each turn
is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Roles and text are escaped by inserting a backslash before every
backslash, inside every `<|` and before newlines in a role. This prevents marker injection and makes the format lossless.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import sanitize_text
from tillroll.operators.joins import salted_join
from tillroll.operators.ordered import OrderedGroups, overall, through
from tillroll.session import parallelism
from tillroll.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_target_text() -> Column:
    """Return the unescaped text covered by the loss mask of a row from `build_prefix_examples`."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted chat text into an array of unescaped `(role, text)` structs."""
    turn_pattern = rf"(?s)\Q{TURN_START}\E((?:[^\\\n]++|\\.)*+)\n(.*?)\Q{TURN_END}\E\n"
    roles, texts = (
        F.regexp_extract_all(formatted_text, F.lit(turn_pattern), group)
        for group in (1, 2)
    )
    return F.arrays_zip(
        F.transform(roles, unescape).alias("role"),
        F.transform(texts, unescape).alias("text"),
    )


def build_prefix_examples(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand `(conv_id, turn, role, text)` rows into `(conv_id, n_turns, part, text, loss_start, loss_end, is_last)`.

    Each example is keyed by `(conv_id, n_turns)`. The loss mask is the zero-based code point range
    `[loss_start, loss_end)` of `text`, which covers the reply without its markers. `is_last` flags an example that
    contains the full conversation. With `keep_unanswered`, conversations that do not end in a reply also produce
    such an example, with an empty mask.

    Examples of up to `turns_per_part` turns fit in one row. Longer examples span multiple rows, to be concatenated in
    ascending `part` order, with the mask in the last. This avoids collecting a long conversation in a single task.

    Null roles and text are treated as empty, and null IDs form one conversation. Null turn numbers sort last, and ties
    are broken by role, text prefix and text hash. Duplicate rows are preserved. Other columns are ignored.
    """
    parts_df = materialize(
        _format_parts(_number_turns(turns_df), target_role, turns_per_part)
    )
    is_example_end = F.col("span.trained") | (
        F.col("span.is_last") & F.lit(keep_unanswered)
    )
    example_ends_df = parts_df.select(
        "conv_id", "part", "text", F.explode("spans").alias("span")
    ).where(is_example_end)
    final_parts_df = example_ends_df.selectExpr(
        "conv_id",
        "span.n_turns",
        "part",
        "substring(text, 1, span.stop) AS text",
        f"IF(span.trained, span.stop - {len(TURN_END) + 1} - span.chars, 0) AS loss_start",
        f"IF(span.trained, span.stop - {len(TURN_END) + 1}, 0) AS loss_end",
        "span.is_last",
    )
    if parts_df.where("part > 0").isEmpty():
        return final_parts_df
    prefix_keys_df = example_ends_df.where("part > 0").selectExpr(
        "conv_id",
        "span.n_turns",
        "span.is_last",
        "explode(sequence(0L, part - 1)) AS part",
    )
    full_parts_df = parts_df.where(F.size("spans") == turns_per_part).select(
        "conv_id", "part", "text"
    )
    # Wrap the ID in an array to make the join key null-safe.
    join_inputs = [
        df.withColumn("conv_id", F.array("conv_id"))
        for df in (prefix_keys_df, full_parts_df)
    ]
    prefix_parts_df = salted_join(
        *join_inputs, ["conv_id", "part"], spread=["n_turns"], bulky=True
    )
    prefix_cols = {
        "conv_id": F.col("conv_id")[0],
        "loss_start": F.lit(0),
        "loss_end": F.lit(0),
    }
    return final_parts_df.unionByName(prefix_parts_df.withColumns(prefix_cols))


def _number_turns(turns_df: DataFrame) -> DataFrame:
    """Return `(conv_id, role, text, n_turns, is_last)`, where `n_turns` is the 1-based position in the conversation."""
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    distinct_df = sanitized_df.groupBy(*sanitized_df.columns).agg(
        F.count("*").alias("copies")
    )
    keyed_df = distinct_df.selectExpr(
        "*",
        "turn IS NULL AS unplaced",
        "left(text, 32) AS head",
        "xxhash64(text) AS digest",
    )
    groups = OrderedGroups.of(
        materialize(keyed_df),
        ["conv_id"],
        ["unplaced", "turn", "role", "head", "digest"],
    )
    counts_df = groups.running(
        reached=through("sum", "copies"), total=overall("sum", "copies")
    ).rows
    numbered_df = counts_df.withColumn(
        "n_turns", F.expr("explode(sequence(reached - copies + 1, reached))")
    )
    return numbered_df.selectExpr(
        "conv_id", "role", "text", "n_turns", "n_turns = total AS is_last"
    )


def _format_parts(
    numbered_df: DataFrame, target_role: str, turns_per_part: int
) -> DataFrame:
    """Concatenate consecutive turns into `(conv_id, part, text, spans)`, with each turn's end offset in `spans`."""
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    text = escape(F.col("text"))
    turn = F.struct(
        "n_turns",
        "is_last",
        (F.col("role") == target_role).alias("trained"),
        F.length(text).alias("chars"),
        F.concat(
            F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        ).alias("formatted"),
    )
    parts_df = (
        numbered_df.select(
            "conv_id",
            F.expr(f"(n_turns - 1) DIV {turns_per_part} AS part"),
            turn.alias("turn"),
        )
        .repartition(parallelism(numbered_df.sparkSession), "conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    end_offsets = """aggregate(
        turns, array(0), (stops, turn) -> concat(stops, array(element_at(stops, -1) + length(turn.formatted))),
        stops -> slice(stops, 2, size(turns))
    )"""
    span = "struct(turn.n_turns, turn.is_last, turn.trained, turn.chars, stop)"
    spans = f"zip_with(turns, {end_offsets}, (turn, stop) -> {span})"
    return parts_df.selectExpr(
        "conv_id",
        "part",
        "array_join(turns.formatted, '') AS text",
        f"{spans} AS spans",
    )
