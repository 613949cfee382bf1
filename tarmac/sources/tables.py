"""Parquet tables of flight records, airports, carriers and scoring requests."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps the scan columnar: later projections and filters are
    pushed into the reader, so only the needed columns are decoded.
    """
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


@dataclass
class FlightTables:
    """The tables of one data folder, read lazily on first use."""

    spark: SparkSession
    root: str

    def ontime(self) -> DataFrame:
        """Historical flight records: ``row_id`` plus the 29 export text columns."""
        return read_table(self.spark, self.root, "ontime")

    def ontime_lines(self) -> DataFrame:
        """Raw lines of received monthly CSV files."""
        return read_table(self.spark, self.root, "ontime_lines")

    def schedules(self) -> DataFrame:
        """Departures to score, one row per request."""
        return read_table(self.spark, self.root, "schedules")

    def airports(self) -> DataFrame:
        """Airport list keyed by code."""
        return read_table(self.spark, self.root, "airports")

    def carriers(self) -> DataFrame:
        """Carrier list keyed by code."""
        return read_table(self.spark, self.root, "carriers")
