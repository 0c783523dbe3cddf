"""A replayable source of stored sensor readings, for batch and streaming reads.

It is a Python data source: Spark asks it for input partitions and reads each
on an executor.  A split is one Parquet row group, optionally cut further into
slices of ``rowsPerSplit`` rows, so the work spreads with the data.

As a stream it needs a ``log`` folder of its own in shared storage.  There it notes new files in numbered
entries, and the offset is the number of the last entry, however many files there are.  A micro-batch reads the files of
the entries that its end offset adds, each split in ``(arrival, seq)`` order.  A restart
thus resumes with the entries not yet committed, wherever file names sort, and a full run yields
every stored row exactly once.  Files must not change once they are listed.  The path may be local or
on any shared store that Arrow can open, such as ``hdfs://`` or ``s3://``.

    spark.dataSource.register(SensorReadingsSource)
    spark.read.format("sensor_readings_replay").load(path)
    spark.readStream.format("sensor_readings_replay").option("log", log).load(path)
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "id string, ts bigint, vc int, arrival timestamp, seq bigint"


@dataclass
class Split(InputPartition):
    path: str
    row_group: int
    start: int
    stop: int


def _open(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    return pq.ParquetFile(store.open_input_file(inner))


def list_files(path: str) -> list[str]:
    """The Parquet files at or below ``path``, without those that writers hide behind ``_`` or ``.``."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    if store.get_file_info(inner).type != fs.FileType.Directory:
        return [path]
    found = (info.path for info in store.get_file_info(fs.FileSelector(inner, recursive=True)) if info.is_file)
    below = (name.removeprefix(inner).strip("/") for name in found if name.endswith(".parquet"))
    return sorted(f"{path.rstrip('/')}/{name}" for name in below if not any(part[0] in "_." for part in name.split("/")))


def list_splits(files: list[str], rows_per_split: int) -> list[Split]:
    splits = []
    for f in files:
        meta = _open(f).metadata
        for rg in range(meta.num_row_groups):
            n = meta.row_group(rg).num_rows
            step = rows_per_split or n or 1
            for start in range(0, n, step):
                splits.append(Split(f, rg, start, min(start + step, n)))
    return splits


def read_split(split: Split, ordered: bool) -> Iterator:
    import pyarrow as pa

    table = _open(split.path).read_row_group(split.row_group, columns=["id", "ts", "vc", "arrival", "seq"])
    table = table.slice(split.start, split.stop - split.start)
    # Files may hold nanoseconds, which Spark's timestamps do not take.
    at = table.schema.get_field_index("arrival")
    table = table.set_column(at, "arrival", table["arrival"].cast(pa.timestamp("us", "UTC"), safe=False))
    if ordered:
        table = table.sort_by([("arrival", "ascending"), ("seq", "ascending")])
    yield from table.to_batches()


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, rows_per_split: int):
        self.path, self.rows_per_split = path, rows_per_split

    def partitions(self):
        return list_splits(list_files(self.path), self.rows_per_split)

    def read(self, partition: Split):
        yield from read_split(partition, ordered=False)


class FileLog:
    """Numbered entries, each with the files found since the one before it."""

    def __init__(self, folder: str):
        from pyarrow import fs

        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder)
        names = (info.base_name for info in self.store.get_file_info(fs.FileSelector(self.folder)))
        self.last = max((int(name) for name in names if name.isdigit()), default=0)
        self.known = {file for entry in range(1, self.last + 1) for file in self.files(entry)}

    def files(self, entry: int) -> list[str]:
        with self.store.open_input_stream(f"{self.folder}/{entry}") as stream:
            return json.loads(stream.read())

    def add(self, files: list[str]) -> int:
        """The last entry's number after noting the files that are not known yet."""
        new = [file for file in files if file not in self.known]
        if new:
            with self.store.open_output_stream(f"{self.folder}/.{self.last + 1}") as stream:
                stream.write(json.dumps(new).encode())
            self.store.move(f"{self.folder}/.{self.last + 1}", f"{self.folder}/{self.last + 1}")
            self.last += 1
            self.known.update(new)
        return self.last


class _StreamReader(DataSourceStreamReader):
    """Only the footers of files that a micro-batch adds are opened."""

    def __init__(self, path: str, rows_per_split: int, log: str | None):
        if not log:
            raise ValueError("a stream needs the option 'log', a shared folder of its own")
        self.path, self.rows_per_split, self.log = path, rows_per_split, FileLog(log)

    def initialOffset(self):
        return {"entry": 0}

    def latestOffset(self):
        return {"entry": self.log.add(list_files(self.path))}

    def partitions(self, start, end):
        return [split for entry in range(start["entry"], end["entry"]) for split in list_splits(self.log.files(entry + 1), self.rows_per_split)]

    def read(self, partition: Split):
        yield from read_split(partition, ordered=True)

    def commit(self, end):
        pass


class SensorReadingsSource(DataSource):
    @classmethod
    def name(cls):
        return "sensor_readings_replay"

    def schema(self):
        return SCHEMA

    def _path(self):
        return self.options.get("path")

    def reader(self, schema):
        return _BatchReader(self._path(), int(self.options.get("rowsPerSplit", 0)))

    def streamReader(self, schema):
        return _StreamReader(self._path(), int(self.options.get("rowsPerSplit", 0)), self.options.get("log"))
