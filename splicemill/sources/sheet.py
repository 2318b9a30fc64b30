"""Reader for the SDRF sample sheet, which maps each sequencing run to its source name."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.errors import MissingInputError
from splicemill.schemas import SAMPLE_SHEET
from splicemill.sources.text import is_landing_table, require_path
from splicemill.storage import parquet

# Maps each output column to the SDRF header it is read from.
HEADERS = {"source_name": "Source Name", "ena_run": "Comment[ENA_RUN]"}


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_id``, ``source_name`` and ``ena_run`` from one sheet file or a landing table.

    The file is tab-separated. Extra columns are ignored, even if they have duplicate headers.
    """
    require_path(spark, path, "sample sheet")
    if is_landing_table(path):
        return parquet.load(spark, SAMPLE_SHEET, path).drop("listed_at")
    # multiLine keeps the file in a single split, so the generated IDs follow file order.
    sheet = spark.read.csv(path, sep="\t", header=True, escape='"', multiLine=True)
    missing = [header for header in HEADERS.values() if header not in sheet.columns]
    if missing:
        raise MissingInputError(f"The sample sheet {path} lacks the columns {missing}")
    return sheet.selectExpr(
        "monotonically_increasing_id() + 1 AS row_id",
        *(f"`{header}` AS {name}" for name, header in HEADERS.items()),
    )
