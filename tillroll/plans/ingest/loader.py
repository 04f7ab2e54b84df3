"""Load CSV files from a landing directory into the payment table.

Each file loads atomically: a single error rejects that file without affecting the others. New rows and a
per-file load report are published in one commit. The report also serves as a checkpoint: files it lists are
skipped unless they have been modified, so loads are idempotent and can be resumed at any time.

The loader never deletes files. Callers can clean up loaded files in the `after_commit` hook.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import fits_large_broadcast, salted_join
from tillroll.plans.ingest import parsing
from tillroll.retry import with_retries
from tillroll.schema import CSV_NAMES, PAYMENT_COLUMNS, TEXT_COLUMNS
from tillroll.session import parallelism
from tillroll.sources.landing import SMALL_FILE_BYTES, LandingFolder
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.store import Commit, Dataset
from tillroll.workspace import materialize

UPLOAD = "upload"

LOAD_REPORT = Dataset(
    "load_report",
    "file_id bigint, file_name string, status string, rows_read bigint, rows_inserted bigint, rows_skipped bigint, "
    "error string, load_no bigint, upload string, files array<struct<path: string, modified: bigint, size: bigint>>",
    order=("load_no",),
)

# Large files are scanned from an explicit path list, so bigger backlogs are split across commits in arrival order.
UPLOADS_PER_COMMIT = 100_000

# Estimated size of a file metadata row, excluding its path.
_FILE_ROW_BYTES = 80
_UPLOAD_ORDER = ("received", "arrival", "upload")
_LINE_ORDER = ("upload_no", "piece", "block", "position")

ReportHook = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Loader:
    """Loads the CSV files in a landing `folder` into `table`.

    `before_commit` receives the report for the new files and can abort the load by raising. `after_commit` receives
    the `path`, `file_id` and `file_name` of loaded files still in the folder. It runs even when there are no new
    files, so a failed cleanup can be completed later. `infer_times` accepts timestamps outside the predefined formats.
    A failed load is retried up to `retries` times, each time starting from the state on disk.
    """

    folder: str
    table: PaymentTable
    infer_times: bool = False
    before_commit: ReportHook | None = None
    after_commit: ReportHook | None = None
    retries: int = 3
    retry_delay_seconds: float = 10

    def run(self) -> DataFrame:
        """Load all new files in the folder and return the table's full load report."""
        landing = LandingFolder(self.table.spark, self.folder)
        with_retries(
            lambda: self._attempt(landing), self.retries, self.retry_delay_seconds
        )
        return self.report()

    def report(self) -> DataFrame:
        """Return one row per processed upload, with its original `file_name`, `status`, and row counts or `error`."""
        return self.table.store.read(LOAD_REPORT)

    def _attempt(self, landing: LandingFolder) -> None:
        while self._commit_next(landing) == UPLOADS_PER_COMMIT:
            pass
        if self.after_commit:
            loaded = _filter_files_by_report(
                landing.files(), self.report().where("status = 'loaded'"), "left_semi"
            )
            self.after_commit(loaded.select("path", "file_id", "file_name"))

    def _commit_next(self, landing: LandingFolder) -> int:
        """Load the oldest uploads not yet in the report and return how many were processed."""
        with self.table.store.commit(UPLOAD) as commit:
            uploads = _validate_upload_headers(
                landing,
                _filter_files_by_report(landing.files(), self.report(), "left_anti"),
            )
            upload_count = uploads.count()
            if upload_count:
                lines = _read_accepted_lines(landing, uploads)
                report = self._stage(
                    commit, uploads, lines, upload_count * _FILE_ROW_BYTES
                )
                if self.before_commit:
                    self.before_commit(report)
        return upload_count

    def _stage(
        self, commit: Commit, uploads: DataFrame, lines: DataFrame, metadata_bytes: int
    ) -> DataFrame:
        parsed = materialize(_parse_lines(lines, self.infer_times))
        statuses = materialize(_compute_upload_statuses(uploads, parsed))
        (rows_read,) = statuses.selectExpr("sum(rows_read)").first()

        valid_uploads = statuses.where("status = 'loaded'").select(
            "upload_no", "file_id"
        )
        data_rows = parsed.where("NOT is_header").drop("faults", "is_header")
        candidates = _join_file_metadata(
            data_rows, valid_uploads, "upload_no", "position", metadata_bytes
        )
        inserted = self.table.stage(
            commit, candidates, _LINE_ORDER, UPLOAD, "file_id", rows_read
        )

        inserted_counts = inserted.groupBy(F.col("source_id").alias("file_id")).count()
        report = statuses.join(inserted_counts, "file_id", "left").selectExpr(
            "file_id",
            "file_name",
            "status",
            "rows_read",
            "coalesce(count, 0) AS rows_inserted",
            "rows_read - rows_inserted AS rows_skipped",
            "error",
            f"{commit.number}L AS load_no",
            "upload",
            "files",
        )
        return commit.append(LOAD_REPORT, report)


def _filter_files_by_report(files: DataFrame, report: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `files` against the load report. A file modified since it was reported is treated as new."""
    reported = report.selectExpr(
        "inline(files) AS (known_path, known_time, known_size)"
    )
    return files.join(
        reported,
        F.expr("path = known_path AND modified <=> known_time AND size <=> known_size"),
        how,
    )


def _validate_upload_headers(landing: LandingFolder, files: DataFrame) -> DataFrame:
    """Validate the headers of the oldest uploads and materialize one row per upload, numbered by `upload_no`."""
    uploads = (
        files.groupBy(*_UPLOAD_ORDER, "file_id", "file_name", "unfinished")
        .agg(
            F.collect_list(F.struct("path", "modified", "size", "piece")).alias("files")
        )
        .orderBy(*_UPLOAD_ORDER)
        .limit(UPLOADS_PER_COMMIT)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS upload_no",
            "endswith(file_name, '.csv') AS has_suffix",
        )
        .repartition(parallelism(files.sparkSession), "upload_no")
        .withColumn(
            "header",
            landing.first_line(
                F.expr("IF(has_suffix AND NOT unfinished, files[0].path, NULL)")
            ),
        )
    )
    return materialize(parsing.with_header_layout(uploads, "header").drop("header"))


def _read_accepted_lines(landing: LandingFolder, uploads: DataFrame) -> DataFrame:
    """Read the lines of uploads with a valid header, each with its `upload_no`, `piece` and field positions."""
    layouts = uploads.where("has_layout").selectExpr(
        "upload_no", "inline(files)", *parsing.POSITION_COLUMNS
    )
    is_small = F.col("size") <= SMALL_FILE_BYTES
    small_files, large_files = (
        layouts.where(cond).drop("modified", "size") for cond in (is_small, ~is_small)
    )
    lines = landing.small_file_lines(small_files)
    paths = [path for (path,) in large_files.select("path").collect()]
    if not paths:
        return lines
    metadata_bytes = sum(len(path.encode()) + _FILE_ROW_BYTES for path in paths)
    return lines.unionByName(
        _join_file_metadata(
            landing.lines(paths), large_files, "path", "block", metadata_bytes
        ).drop("path")
    )


def _parse_lines(lines: DataFrame, infer_times: bool) -> DataFrame:
    """Parse each line once into typed payment columns. Header lines are kept and flagged with `is_header`."""
    parsed = parsing.with_payment_columns(parsing.split_csv_fields(lines), infer_times)
    is_header = " AND ".join(
        f"{text_col} <=> '{name}'" for text_col, name in zip(TEXT_COLUMNS, CSV_NAMES)
    )
    return parsed.selectExpr(
        *_LINE_ORDER, *PAYMENT_COLUMNS, "faults", f"{is_header} AS is_header"
    )


def _join_file_metadata(
    lines: DataFrame, files: DataFrame, key: str, spread: str, metadata_bytes: int
) -> DataFrame:
    """Join file metadata onto the lines. Up to about a million files, it is broadcast to avoid shuffling the lines."""
    if fits_large_broadcast(lines.sparkSession, metadata_bytes):
        return lines.join(F.broadcast(files), key)
    return salted_join(lines, files, [key], spread=[spread])


def _compute_upload_statuses(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each upload's `status`, `error` and `rows_read`. A header repeated in the data is an invalid line."""
    line_stats = rows.groupBy("upload_no").agg(
        F.expr("count_if(NOT is_header) AS data_lines"),
        F.expr("count_if(is_header) AS header_lines"),
        F.expr("count_if(faults != 0) AS faulty_or_header_lines"),
        F.expr("bit_or(IF(is_header, 0, faults)) AS data_faults"),
        F.expr("bit_or(faults) AS all_faults"),
    )
    status_sql = """CASE
        WHEN unfinished THEN 'waiting'
        WHEN NOT has_suffix THEN 'wrong_suffix'
        WHEN size(missing_columns) > 0 THEN 'missing_columns'
        WHEN size(extra_columns) > 0 THEN 'extra_columns'
        WHEN nvl(header_lines, 0) < size(files) THEN raise_error(upload || ' changed while it was being read')
        WHEN bad_lines > 0 THEN 'invalid_rows'
        ELSE 'loaded'
        END"""
    error_sql = """CASE status
        WHEN 'waiting' THEN 'a name that starts with _ or . marks an unfinished file; rename it or upload it'
        WHEN 'wrong_suffix' THEN 'the name does not end in .csv'
        WHEN 'missing_columns' THEN 'missing required columns: ' || array_join(missing_columns, ', ')
        WHEN 'extra_columns' THEN 'unexpected or repeated columns: ' || to_json(extra_columns)
        WHEN 'invalid_rows' THEN bad_lines || ' line(s) at fault: ' || array_join(fault_names, ', ')
        END"""
    return (
        uploads.join(line_stats, "upload_no", "left")
        .selectExpr(
            "*",
            "faulty_or_header_lines - size(files) AS bad_lines",
            "IF(header_lines > size(files), all_faults, data_faults) AS faults",
        )
        .withColumn("fault_names", parsing.fault_names())
        .selectExpr(
            "upload_no",
            "file_id",
            "file_name",
            "upload",
            "files",
            f"{status_sql} AS status",
            f"{error_sql} AS error",
            "IF(status = 'loaded', data_lines, 0) AS rows_read",
        )
    )
