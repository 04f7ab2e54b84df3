"""Upload source files into a payment table without modifying or moving the originals."""

import posixpath
import secrets
from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest.loader import Loader
from tillroll.sources.filesystem import HadoopPath
from tillroll.sources.landing_zone import LandingZone
from tillroll.sources.payment_table import PaymentTable

_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, source string"
)
_OUTCOME_SQL = "CASE status WHEN 'loaded' THEN 'loaded' WHEN 'wrong_suffix' THEN 'refused' ELSE 'rejected' END"


def upload(
    manifest: DataFrame,
    table: PaymentTable,
    landing_dir: str,
    infer_times: bool = False,
) -> DataFrame:
    """Copy files to a landing directory, load them and delete the loaded copies. Copies of rejected files are kept.

    `manifest` has a unique `file_id`, the original `file_name`, a `received_at` time and a qualified `source` path.
    Returns the load report rows for these files with an `outcome` column: `loaded`, `rejected`, or `refused` if the
    file name does not end in `.csv`.
    """
    zone = LandingZone(table.spark, landing_dir).copy_in(manifest)
    report = Loader(zone.path, table, infer_times, after_commit=zone.remove).run()
    upload_report = report.where(zone.delivered("upload"))
    zone.close()
    return upload_report.selectExpr("*", f"{_OUTCOME_SQL} AS outcome")


def build_upload_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build the manifest for `upload`, using the order of `paths` as the arrival order."""
    sources = [HadoopPath(spark, path) for path in paths]
    if missing := [source.uri for source in sources if not source.exists()]:
        raise FileNotFoundError(f"there is no file {', '.join(missing)}")
    first_id = secrets.randbits(62)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    columns = {
        "file_id": range(first_id, first_id + len(sources)),
        "file_name": [posixpath.basename(source.uri) for source in sources],
        "received_at": [now] * len(sources),
        "source": [source.uri for source in sources],
    }
    return spark.createDataFrame(pa.table(columns), _FILE_SCHEMA)
