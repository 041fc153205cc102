"""A Spark data source that reads directories of XLSX files in place, without loading whole files into memory."""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matchmart.operators.batching import SizedValues, bounded_batches
from matchmart.sinks.folders import qualify_path
from matchmart.sources.workbooks import SHEET_ROW, read_sheet

_SCHEMA = pa.schema({"file_path": pa.string(), **SHEET_ROW})
_BYTES_PER_TASK = 32 << 20


@dataclass
class _FilePartition(InputPartition):
    paths: list[str]


class _WorkbookReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._uri = quote(options["path"], safe="/:@")
        self._sheet = options.get("sheet")
        self._tasks = int(options.get("minPartitions", 1))

    def partitions(self) -> list[_FilePartition]:
        """Assign files to partitions round-robin, largest first, to roughly balance bytes per task."""
        fs, root = FileSystem.from_uri(self._uri)
        root_info = fs.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(FileSelector(root, recursive=True))
        )
        files = [
            entry
            for entry in entries
            if entry.is_file and entry.extension.lower() == "xlsx"
        ]
        paths = [
            file.path
            for file in sorted(files, key=lambda file: (-file.size, file.path))
        ]
        num_partitions = max(
            1,
            min(
                len(files),
                max(self._tasks, sum(file.size for file in files) // _BYTES_PER_TASK),
            ),
        )
        return [
            _FilePartition(paths[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        for rows in bounded_batches(self._rows(partition.paths)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), _SCHEMA.types)), schema=_SCHEMA
            )

    def _rows(self, paths: list[str]) -> SizedValues:
        fs, root = FileSystem.from_uri(self._uri)
        for path in paths:
            relative_path = (
                path.removeprefix(root).lstrip("/") or path.rpartition("/")[2]
            )
            with fs.open_input_file(path) as file:
                for row, size in read_sheet(file, self._sheet):
                    yield (relative_path, *row), size


class WorkbookSource(DataSource):
    """The `xlsx` data source. Outputs `file_path`, relative to the loaded directory, then the `sheet_rows` columns.

    The `sheet` option selects a sheet by name instead of the first; a file without that sheet is treated as corrupt.
    """

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(self.options)


def read_workbooks(
    spark: SparkSession, path: str, sheet: str | None = None
) -> DataFrame:
    """Register `WorkbookSource` and load a file or directory from any file system that PyArrow supports."""
    spark.dataSource.register(WorkbookSource)
    reader = spark.read.format(WorkbookSource.name()).option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    return (reader if sheet is None else reader.option("sheet", sheet)).load(
        qualify_path(spark, path)
    )
