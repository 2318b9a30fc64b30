"""Read and write the junction-by-tissue matrix for tools that need a dense format."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.operators.expression import build_tissue_peak_matrix
from splicemill.schemas import JUNCTION_KEY_FIELDS
from splicemill.storage import parquet
from splicemill.storage.scratch import scratch_scope

_MATRIX_SCHEMA = f"{JUNCTION_KEY_FIELDS}, peaks array<bigint>, n_tissues bigint"
_TISSUES_SCHEMA = "place int, tissue string"


def write_peak_matrix(peaks_by_tissue: DataFrame, output: str) -> None:
    """Write the rows to ``<output>/matrix`` and the column names to ``<output>/tissues``."""
    with scratch_scope(peaks_by_tissue.sparkSession):
        matrix, tissues = build_tissue_peak_matrix(peaks_by_tissue)
        matrix.write.parquet(f"{output}/matrix")
        tissues.write.parquet(f"{output}/tissues")


def read_peak_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a stored matrix and the table mapping each array index (``place``) to its ``tissue``."""
    matrix = parquet.load(spark, _MATRIX_SCHEMA, f"{path}/matrix")
    return matrix, parquet.load(spark, _TISSUES_SCHEMA, f"{path}/tissues")
