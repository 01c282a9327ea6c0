from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter


class WriteStats(NamedTuple):
    columns: list[str]
    plan: str
    rows: int


@pytest.fixture
def writes(monkeypatch):
    """Record stats for each Parquet write in the test, including intermediate results."""
    write_stats = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        df = writer._df
        original_parquet(writer, path)
        plan = df._jdf.queryExecution().executedPlan().toString()
        written_df = df.sparkSession.read.schema(df.schema).parquet(path)
        write_stats.append(WriteStats(df.columns, plan, written_df.count()))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return write_stats
