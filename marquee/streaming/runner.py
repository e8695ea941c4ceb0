"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.schema import Table
from marquee.sources.filesystem import StoragePath
from marquee.sources.scratch import Scratch
from marquee.sources.warehouse import Warehouse

StreamJob = Callable[[Warehouse, DataFrame], DataStreamWriter]


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    `every` is the trigger interval, such as "10 minutes". If omitted, the query processes all
    available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def replay(
    stream_job: StreamJob, warehouse: Warehouse, table: Table, num_batches: int = 3
) -> None:
    """Replay all rows of a warehouse table through a streaming job.

    The rows arrive out of order, in several batches. The query stops after each batch and restarts
    from its checkpoint, as it would under a scheduler.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        staging_dir, input_dir, checkpoint = (scratch.new_folder() for _ in range(3))
        batch_col = F.pmod(F.xxhash64(*table.key), num_batches)
        df = warehouse.read(table).withColumn("delivery", batch_col)
        df.write.parquet(staging_dir, partitionBy="delivery")

        StoragePath(spark, input_dir).make_folder()
        reader = spark.readStream.schema(table.ddl)
        writer = stream_job(
            warehouse, reader.parquet(input_dir, recursiveFileLookup=True)
        )
        for batch_index in range(num_batches):
            batch_path = StoragePath(spark, f"{staging_dir}/delivery={batch_index}")
            if batch_path.exists():
                batch_path.move_to(StoragePath(spark, f"{input_dir}/{batch_index}"))
                start(writer, checkpoint).awaitTermination()
