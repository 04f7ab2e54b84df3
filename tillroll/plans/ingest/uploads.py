"""Validation of uploads stored as two tables: `files` holds the headers and `lines` holds the data lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import is_blank
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered import OrderedGroups, through
from tillroll.plans.ingest import parsing
from tillroll.schema import TEXT_COLUMNS
from tillroll.workspace import materialize

DIGESTS_PER_NODE = 4096


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's name and header, reporting missing and extra columns and the non-blank line count."""
    line_counts = lines.where(~is_blank("line_text")).groupBy("file_id").count()
    return (
        _with_file_validation(files)
        .join(line_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "has_csv_suffix",
            "missing_columns",
            "extra_columns",
            "coalesce(count, 0) AS data_lines",
            "has_csv_suffix AND has_layout AS admitted",
        )
    )


def extract_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Extract the five raw fields from non-blank lines by header position, skipping files with an invalid header."""
    return _split_lines_by_header(
        _with_file_validation(files), lines, files.count()
    ).select("line_id", "file_id", "malformed", *TEXT_COLUMNS)


def summarize_file_errors(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count invalid lines per admitted file and error type, with the line number and text of the first occurrence.

    Line numbers are computed by counting lines up to each first error, which avoids sorting the files.
    """
    file_count = files.count()
    raw_fields = _split_lines_by_header(
        _with_file_validation(files).where("has_csv_suffix"), lines, file_count
    )
    errors = materialize(
        parsing.with_payment_columns(raw_fields)
        .select(
            "file_id",
            "line_id",
            "line_text",
            F.explode_outer(parsing.fault_names()).alias("fault"),
        )
        .where("fault IS NOT NULL")
        .groupBy("file_id", "fault")
        .agg(
            F.count("*").alias("bad_lines"),
            F.min("line_id").alias("first_line_id"),
            F.min_by("line_text", "line_id").alias("first_line"),
        )
    )
    first_errors = errors.select("file_id", "fault", "first_line_id")
    line_numbers = (
        lookup_join(
            lines.select("file_id", "line_id"),
            first_errors,
            ["file_id"],
            spread=["line_id"],
        )
        .where("line_id <= first_line_id")
        .groupBy("file_id", "fault")
        .agg(F.expr("count(*) + 1 AS first_line_no"))
    )
    return errors.join(line_numbers, ["file_id", "fault"]).select(
        "file_id", "fault", "bad_lines", "first_line_no", "first_line"
    )


def find_duplicate_files(
    files: DataFrame, lines: DataFrame, digests_per_node: int = DIGESTS_PER_NODE
) -> DataFrame:
    """Return uploads with the same header and lines as an earlier upload, with the earliest as `original_file_id`."""
    file_hashes = materialize(
        files.join(
            _compute_body_digests(lines, digests_per_node), "file_id", "left"
        ).selectExpr(
            "file_id",
            "received_at",
            "coalesce(line_count, 0) AS line_count",
            "unhex(sha2(coalesce(sha2(header_line, 256), '') || '/' || coalesce(hex(digest), ''), 256)) AS content",
        )
    )
    originals = (
        file_hashes.groupBy("content")
        .agg(
            F.expr("min(struct(received_at, file_id)).file_id AS original_file_id"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        lookup_join(
            file_hashes,
            originals,
            ["content"],
            spread=["file_id"],
            lookup_rows=file_hashes.count() // 2,
        )
        .where("file_id != original_file_id")
        .select("file_id", "original_file_id", "line_count")
    )


def _compute_body_digests(lines: DataFrame, digests_per_node: int) -> DataFrame:
    """Compute the SHA-256 Merkle root of each file's lines. Only digests are shuffled, with bounded fan-in per node."""
    line_count = lines.count()
    leaves = lines.selectExpr(
        "file_id",
        "line_id",
        "unhex(sha2(line_text, 256)) AS digest",
        "1L AS line_count",
    )
    ordered_leaves = OrderedGroups.of(
        leaves, ["file_id"], ["line_id"], row_count=line_count
    )
    nodes = ordered_leaves.running(place=through("sum", F.lit(1))).rows
    max_position = line_count
    while max_position:
        nodes = nodes.groupBy(
            "file_id", F.expr(f"place DIV {digests_per_node}").alias("parent")
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(place, hex(digest) AS text))).text AS children"
            ),
            F.sum("line_count").alias("line_count"),
        )
        nodes = nodes.selectExpr(
            "file_id",
            "parent AS place",
            "unhex(sha2(array_join(children, ''), 256)) AS digest",
            "line_count",
        )
        max_position //= digests_per_node
    return nodes.select("file_id", "digest", "line_count")


def _with_file_validation(files: DataFrame) -> DataFrame:
    headers = files.selectExpr(
        "file_id",
        "endswith(file_name, '.csv') AS has_csv_suffix",
        r"regexp_replace(header_line, r'\A\ufeff', '') AS header",
    )
    return parsing.with_header_layout(headers, "header")


def _split_lines_by_header(
    validated_files: DataFrame, lines: DataFrame, file_count: int
) -> DataFrame:
    layouts = validated_files.where("has_layout").select(
        "file_id", *parsing.POSITION_COLUMNS
    )
    lines_with_layout = lookup_join(
        lines, layouts, ["file_id"], spread=["line_id"], lookup_rows=file_count
    )
    return parsing.split_csv_fields(lines_with_layout)
