"""A stream of calendar months, to work off an archive in month order.

The stream holds only the names of the months. Its offset is the last month that was handled, so a
job that was stopped goes on with the next one, and months added to the archive later follow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class MonthSource(DataSource):
    """Gives ``perTrigger`` of the ``months`` (a JSON list of ``yyyy-MM`` texts) to each micro-batch, the earliest first."""

    @classmethod
    def name(cls) -> str:
        return "months"

    def schema(self) -> str:
        return "month string"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _MonthReader(sorted(json.loads(self.options["months"])), int(self.options["perTrigger"]))


class _MonthReader(SimpleDataSourceStreamReader):
    def __init__(self, months: list[str], per_trigger: int):
        self.months, self.per_trigger = months, per_trigger

    def initialOffset(self) -> dict:
        return {"month": ""}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        new = [m for m in self.months if m > start["month"]][: self.per_trigger]
        return iter([(m,) for m in new]), {"month": new[-1]} if new else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(m,) for m in self.months if start["month"] < m <= end["month"]])


def stream_months(spark: SparkSession, months: list[str], per_trigger: int = 1) -> DataFrame:
    """The distinct ``months`` as a stream with the column ``month``."""
    spark.dataSource.register(MonthSource)
    reader = spark.readStream.format("months").option("months", json.dumps(sorted(set(months))))
    return reader.option("perTrigger", per_trigger).load()
