"""Read tables as streams and run streaming queries, over what is there now or for good."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sources.tables import table_path

#: State that a job defines itself is kept in RocksDB.
KEYED_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def stream_table(spark: SparkSession, data_dir: str, name: str, columns=None, max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """The table as a file stream, with a fixed ``schema`` or that of its current files.

    The path is given as a glob matching exactly the table's file or folder,
    which the file source accepts for a single file as well as a folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return df.select(*columns) if columns else df


@contextmanager
def _settings(**conf: str) -> Iterator[None]:
    """Queries started inside keep these settings; the session gets its own back."""
    spark = SparkSession.active()
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_available_now(writer: DataStreamWriter, timeout_s: int | None = None, idle_batches: bool = True) -> None:
    """Start with an available-now trigger, wait for it (without a limit by default), and surface failures.

    Once the input is read, batches without data let timers of event time fire.  A query whose state follows the wall
    clock would go on with these for ever, so it asks for no ``idle_batches``.
    """
    with _settings(**KEYED_STATE, **{IDLE_BATCHES: str(idle_batches).lower()}):
        query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s)
        if timeout_s is not None and not finished:
            raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_s}s")
        if query.exception():
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()


def start_live(writer: DataStreamWriter, every: str = "5 seconds") -> StreamingQuery:
    """Start a query that goes on until it is stopped, with a micro-batch and a checkpoint ``every`` so often."""
    with _settings(**KEYED_STATE):
        return writer.trigger(processingTime=every).start()
