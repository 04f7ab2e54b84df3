"""Per-user dashboards that plot daily spend as bars and the seven-day rolling mean as a line."""

import re
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.reports.trend import aggregate_daily_spend, build_trend_series
from tillroll.plans.selection import Users
from tillroll.sources.filesystem import HadoopPath
from tillroll.sources.named_files import write_lines

HEADING = "Daily spend"
USERS_PER_FOLDER = 10_000

# SQL for each {{placeholder}} in the template. Chart units are days (x) and currency (y); the y axis points down.
_TEMPLATE_FIELDS = {
    "title": "title",
    "first_day": "string(dates[0])",
    "last_day": "string(element_at(dates, -1))",
    "top": "format_number(top, 2)",
    "bottom": "format_number(bottom, 2)",
    "view_box": "concat_ws(' ', -0.5, -top, size(dates), top - bottom)",
    "day_count": "string(size(dates))",
    "bars": "array_join(transform(daily_totals, (y, x) -> IF(y = 0, NULL, 'M' || x || ' 0V' || -y)), '')",
    "line": "array_join(transform(means, (y, x) -> x || ',' || (0 - y)), ' ')",
    "data": "to_json(struct(dates[0] AS start, daily_totals AS totals, means))",
}


def build_chart_series(payments: DataFrame, users: Users = None) -> DataFrame:
    """Return one row per user with a `title` and equal-length arrays `dates`, `daily_totals` and `rolling_avgs`."""
    return build_trend_series(aggregate_daily_spend(payments, users)).selectExpr(
        "user_id",
        f"'{HEADING}: User ' || user_id AS title",
        "trend.spend_date AS dates",
        "trend.daily_total AS daily_totals",
        "trend.rolling_7d_avg AS rolling_avgs",
    )


def write_pages(payments: DataFrame, output_dir: str, users: Users = None) -> DataFrame:
    """Write a self-contained, interactive HTML page per user to a new directory.

    Returns each `user_id` with its `page` path relative to `output_dir` and the page's `size_bytes`.
    """
    if HadoopPath(payments.sparkSession, output_dir).exists():
        raise FileExistsError(output_dir)
    template = files(__package__).joinpath("dashboard.html").read_text(encoding="utf-8")
    tokens = re.split(r"\{\{(\w+)\}\}", template)
    html_parts = (
        F.expr(_TEMPLATE_FIELDS[token]) if i % 2 else F.lit(token)
        for i, token in enumerate(tokens)
    )
    charts = build_chart_series(payments, users).selectExpr(
        "*",
        "least(array_min(daily_totals), 0) AS bottom",
        "greatest(array_max(daily_totals), IF(bottom < 0, 0, 1)) AS top",
        "transform(rolling_avgs, mean -> rint(mean * 100) / 100) AS means",
    )
    page_path = F.expr(
        f"(user_id DIV {USERS_PER_FOLDER}) || '/user_' || user_id || '.html' AS name"
    )
    manifest = write_lines(
        charts.select(page_path, F.concat(*html_parts).alias("text")), output_dir
    )
    return manifest.selectExpr(
        "bigint(regexp_extract(name, '_(-?[0-9]+)')) AS user_id",
        "name AS page",
        "size_bytes",
    )
