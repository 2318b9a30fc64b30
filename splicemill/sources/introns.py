"""Reader for intron TSV files written by this library or by legacy tools."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.errors import MalformedLinesError, MissingInputError
from splicemill.schemas import INTRONS, TRANSCRIPT_COLUMNS, column_types
from splicemill.sources.tsv import read_tsv
from splicemill.storage.parquet import materialize_with_metrics

# Maps legacy header names to schema column names.
HEADER_ALIASES = {"type": "feature_type", "start": "start_pos", "end": "end_pos"}


def read_intron_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzip intron table by header name and materialize it in scratch space.

    Integers may end in ``.0``, and ``-`` marks a missing integer. Empty fields become null,
    except in the transcript key columns, where they become empty strings. Raises an error for a
    missing file, column or position, and for any other number format.
    """
    raw_df = read_tsv(spark, path).withColumnsRenamed(HEADER_ALIASES)
    types = column_types(INTRONS)
    if missing := [name for name in types if name not in raw_df.columns]:
        raise MissingInputError(f"{path} has no column {', '.join(missing)}")

    column_exprs, error_exprs = [], []
    for name, sql_type in types.items():
        value_expr = f"ifnull({name}, '')" if name in TRANSCRIPT_COLUMNS else name
        if sql_type != "string":
            value_expr = (
                rf"try_cast(regexp_replace({name}, r'\.0\z', '') AS {sql_type})"
            )
            is_required = "true" if name.endswith("_pos") else f"{name} <> '-'"
            error_exprs.append(
                f"IF({value_expr} IS NULL AND {is_required}, concat_ws(' ', '{name}', {name}), NULL)"
            )
        column_exprs.append(f"{value_expr} AS {name}")
    introns, metrics = materialize_with_metrics(
        raw_df.selectExpr(
            *column_exprs, f"coalesce({', '.join(error_exprs)}) AS fault"
        ),
        fault="min(fault)",
    )
    if metrics["fault"]:
        raise MalformedLinesError(f"{path} has an invalid {metrics['fault']}")
    return introns.drop("fault")
