"""Import of the delivered CSV files into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voucherlake.schemas import INPUT_SCHEMAS
from voucherlake.sources.delivered_csv import import_csv

DELIVERED = ("dpi_events", "subscribers", "domain_catalog")


def import_deliveries(spark: SparkSession, files: str, warehouse: str) -> dict[str, DataFrame]:
    """Import ``<files>/<table>.csv`` for events, subscribers and domains; the typed tables by name.

    Tables are written to ``<warehouse>/<table>.parquet``, where the other jobs
    read them, and unreadable records to ``<warehouse>/rejected/<table>``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return {name: import_csv(spark, os.path.join(files, f"{name}.csv"), INPUT_SCHEMAS[name],
                             os.path.join(warehouse, f"{name}.parquet"), os.path.join(warehouse, "rejected", name))
            for name in DELIVERED}
