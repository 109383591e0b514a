"""Base class and helpers for streaming jobs that accept out-of-order rows.

Security logs arrive days out of order, and late rows must not be dropped. A watermark would drop them, and without
one Spark's state store grows unbounded. These jobs therefore keep their state in tables, and each micro-batch reads
only the part it needs. Each micro-batch is pre-aggregated, which also reduces skew from hot keys.
"""

import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from itertools import chain, cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstsight.clock import TICK, Period
from firstsight.folders import child_path
from firstsight.functions.frames import collect_bounded
from firstsight.functions.times import EPOCH, MINUTE, to_interval_string
from firstsight.scratch import scratch_scope
from firstsight.sources.schemas import EVENT_SCHEMAS
from firstsight.sources.stores import EventStore, read_table

FILES_PER_BATCH = 1000


class StreamStore(EventStore):
    """Read a folder's tables as file streams, using the declared schema or inferring it from existing files."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        files_per_batch: int | None = FILES_PER_BATCH,
    ):
        super().__init__(spark)
        self.data_dir = data_dir
        self.options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def table(self, table: str, database: str | None = None) -> DataFrame:
        # Use a glob pattern so the path can be either a single file or a folder.
        pattern = f"{self.data_dir.rstrip('/')}/{{{table}.parquet}}"
        schema = (
            EVENT_SCHEMAS.get(table)
            or read_table(self.spark, self.data_dir, table).schema
        )
        reader = self.spark.readStream.schema(schema).options(**self.options)
        return reader.parquet(pattern, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables under ``folder``, which also holds the checkpoints.

    Spark commits a batch after it is applied and replays it if the job stops in between. ``extra_streams`` are streams
    added since the job's first run. Each has its own checkpoint, and batches are applied one at a time across streams.
    """

    def __init__(self, events: DataFrame, folder: str, *extra_streams: DataFrame):
        self.spark = events.sparkSession
        self.events = events
        self.folder = folder
        self._streams = {"position": events} | {
            f"position-{n}": df for n, df in enumerate(extra_streams, start=1)
        }
        self._applying = threading.Lock()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def compact(self) -> None:
        """Compact the job's tables after each batch. Does nothing by default."""

    def path(self, name: str) -> str:
        return child_path(self.folder, name)

    def catch_up(self) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the result."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return self.result()

    @contextmanager
    def running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        """Start the job's streaming queries with the given trigger and stop them when the context exits."""
        with ExitStack() as stack:
            queries = []
            for checkpoint_name, events in self._streams.items():
                if events.isStreaming:
                    writer = events.writeStream.foreachBatch(self._on_batch).trigger(
                        **trigger
                    )
                    queries.append(
                        writer.option(
                            "checkpointLocation", self.path(checkpoint_name)
                        ).start()
                    )
                    stack.callback(queries[-1].stop)
            yield queries

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._applying, scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
            self.compact()


def run_streams_for(
    jobs: Sequence[StreamJob], duration: timedelta, every: timedelta
) -> None:
    """Run the jobs for ``duration`` with ``every`` as the trigger interval. If one job fails, all are stopped.

    An interrupted batch is replayed on restart.
    """
    deadline = time.monotonic() + duration.total_seconds()
    with ExitStack() as stack:
        queries_per_job = [
            stack.enter_context(job.running(processingTime=to_interval_string(every)))
            for job in jobs
        ]
        for query in cycle(chain(*queries_per_job)):
            timeout = min(deadline - time.monotonic(), every.total_seconds())
            if timeout <= 0 or query.awaitTermination(math.ceil(timeout)):
                break


def get_lookup_periods(
    batch_df: DataFrame, margin: timedelta = timedelta(0)
) -> list[Period]:
    """Return one period per day of a time-indexed batch, covering that day's rows plus ``margin`` on each side.

    An in-order batch therefore reads only the latest files of its day, and a late row adds only its own day.
    """
    daily_bounds_df = batch_df.groupBy("event_day").agg(
        F.min("event_minute"), F.max("event_minute")
    )
    return [
        Period(
            EPOCH + min_minute * MINUTE - margin,
            EPOCH + (max_minute + 1) * MINUTE - TICK + margin,
        )
        for _, min_minute, max_minute in collect_bounded(daily_bounds_df, "days")
    ]
