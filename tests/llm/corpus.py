"""Small test corpora and pure-Python helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "Ünïcödé ÀÉ 漢字 🙂 a b   c\u0085d\x1ce\x00f",
    "it's they're we'll I'd 'quoted' 12,345.60 <|endoftext|> tail  ",
    "a\n\n\nb \n c   d\t\te\r\n",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], fields: dict[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame, padding rows shorter than `fields` with trailing nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, rows, DOCUMENT_FIELDS)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    default_names = "id", "tile", "bucket", "count", "label", "component_id", "_held"
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in (*default_names, *extra_names))
    )


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in node_ids}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if component == high else component
                for node, component in components.items()
            }
    return components
