"""The `lake` catalog and shared data quality rules used by the meter jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stepgate.operators.changes import ChangeFeed
from stepgate.session import side_by_side
from stepgate.sources.files import table_path
from stepgate.sources.warehouse import Warehouse

CONFIG_TABLE = "lake.bronze.job_configs"
METER_READS = "lake.bronze.meter_reads"
MANUAL_READS = "lake.bronze.manual_reads"
METERS = "lake.bronze.meters"

READ_KEY = ["meter_id", "read_at"]
# The latest version of a read is the one that sorts last by these columns.
READ_ORDER_COLUMNS = ["received_at", "read_id"]
METER_CHANGES = ChangeFeed(key="meter_id", time="changed_at", change_id="change_id")
METER_ATTRIBUTES = ["district", "tariff", "max_wh"]

HAS_ID = "read_id IS NOT NULL"
HAS_METER = "meter_id IS NOT NULL"
HAS_TIME = "read_at IS NOT NULL"
NOT_FUTURE_DATED = "read_at <= received_at"
USAGE_NOT_NEGATIVE = "usage_wh >= 0"
VOLTAGE_IN_BAND = "voltage BETWEEN 207 AND 253"
BILLABLE_STATUS = "status IN ('ok', 'estimated')"
MAX_READ_GAP = timedelta(hours=72)

# Boundary between load batches, also used as the training data cutoff.
CUTOVER = "2025-02-01"


def before_cutover(time_col: str = "received_at") -> Column:
    return F.col(time_col) < F.lit(CUTOVER).cast("timestamp_ntz")


def open_lake(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a sandbox warehouse with each of `tables` attached as `lake.bronze.<table>`. No data is copied."""
    lake = Warehouse.sandbox(spark, "lake")
    side_by_side(
        spark,
        lambda table: lake.attach(f"lake.bronze.{table}", table_path(data_dir, table)),
        tables,
    )
    return lake
