"""Run the library's Python functions on executors, over Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from splicemill.storage.filesystem import write_bytes
from splicemill.storage.scratch import create_process_folder

PACKAGE_DIR = Path(__file__).parents[1]
ROWS_PER_SLICE = 256

_ship_lock = Lock()
_shipped_to: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of each output batch."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` consumes and yields row tuples."""
    return map_batches(
        df, lambda batches: to_column_batches(func(iter_tuples(batches))), schema
    )


def to_column_batches(
    rows: Iterable[tuple], batch_size: int = 4096
) -> Iterator[Iterable]:
    """Group row tuples into batches and yield the columns of each batch."""
    rows = iter(rows)
    while batch := list(islice(rows, batch_size)):
        yield zip(*batch)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting ``ROWS_PER_SLICE`` rows at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, ROWS_PER_SLICE):
            columns = batch.slice(offset, ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors so they can import it without having it installed.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_to or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_process_folder(spark)}/{PACKAGE_DIR.name}-{app_id}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(app_id)
