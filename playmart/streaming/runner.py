"""Start, stop and backfill the streaming jobs.

Records can arrive days or months late and none may be dropped, so no job sets a watermark. To
avoid unbounded state store growth, jobs keep their history in warehouse tables and read only the
week partitions affected by a batch. Spark replays the last batch after a failure, so every job's
batch writes are idempotent.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.schema import Table
from playmart.sources import storage
from playmart.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for streaming jobs that update warehouse ``tables`` from the ``reads`` columns."""

    name: str
    reads: tuple[str, ...] = ("*",)
    tables: tuple[Table, ...]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        warehouse.create(*self.tables)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, which Spark pushes down to the source."""
        return stream

    def begin(self) -> None:
        """Initialize the job before its very first batch, or the first batch after a reset."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger at an ``interval`` such as '5 minutes', or by default process available input."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint_folder())
            .foreachBatch(self.write)
            .trigger(**trigger)
            .start()
        )

    def load_name(self, batch_no: int) -> str:
        return f"{self.name}-{batch_no}"

    def _checkpoint_folder(self) -> str:
        """Return the checkpoint path, recorded in the first table so a reset starts a new one."""
        spark = self.warehouse.spark
        journal = self.warehouse.journal_folder(self.tables[0])
        if not storage.exists(spark, pointer_path := f"{journal}/_stream.{self.name}"):
            self.begin()
            storage.write_text(spark, pointer_path, f"{self.name}-{uuid.uuid4().hex}")
        return f"{self.warehouse.location}/_streams/{storage.read_text(spark, pointer_path)}"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read Parquet files as a stream from a folder and its subfolders."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_in_deliveries(
    df: DataFrame,
    split_col: Column,
    columns: Sequence[str] = ("*",),
    num_deliveries: int = 3,
) -> Iterator[DataFrame]:
    """Replay a stored table in deliveries of roughly equal size, yielding a stream after each.

    Deliveries are split on quantiles of the numeric ``split_col``. Any column gives the same
    result, but one correlated with time lets each delivery touch fewer partitions.
    """
    spark = df.sparkSession
    quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
    bounds = df.select(split_col.alias("position")).approxQuantile(
        "position", quantiles, 0.01
    )
    bounds = bounds or [0] * len(quantiles)
    with storage.ScratchSpace(spark) as scratch:
        for low, high in zip([None, *bounds], [*bounds, None]):
            cond = F.lit(True) if high is None else split_col < int(high)
            cond = (
                cond | split_col.isNull()
                if low is None
                else cond & (split_col >= int(low))
            )
            delivery_df = scratch.keep(df.filter(cond).select(*columns))
            yield read_parquet_stream(spark, scratch.folder, delivery_df.schema)


def backfill(
    job: StreamJob, df: DataFrame, split_col: Column, num_deliveries: int = 3
) -> None:
    """Replay a stored table through a job, stopping and restarting it between deliveries."""
    for stream in replay_in_deliveries(df, split_col, job.reads, num_deliveries):
        job.start(stream).awaitTermination()


def delivery_day() -> Column:
    return F.unix_date(F.to_date("delivered_at"))
