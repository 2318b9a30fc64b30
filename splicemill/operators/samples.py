"""Label junction rows with tissues and aggregate them to one count per sample and junction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import broadcast_if_small, materialize_lookup, partition_by
from splicemill.plans.windows import first_per_group
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.sources.star import parse_star_lines
from splicemill.storage.parquet import materialize

# A sample's directory name is its sequencing run ID followed by this suffix.
RUN_SUFFIX = ".1"

# Formats a junction as a single string, such as ``chr1:200-299``, for use as a matrix feature.
JUNCTION_LABEL = "concat(seqname, ':', start_pos, '-', end_pos)"


def parse_sheet_entries(sheet: DataFrame, run_suffix: str = RUN_SUFFIX) -> DataFrame:
    """Filter the sample sheet to rows with a run ID, and add ``sample_id`` and ``tissue``.

    The tissue is the source name up to its first underscore. Nothing is trimmed or case-folded.
    """
    return sheet.filter("ena_run IS NOT NULL").withColumns(
        {
            "sample_id": F.concat("ena_run", F.lit(run_suffix)),
            "tissue": F.substring_index("source_name", "_", 1),
        }
    )


def get_sample_tissues(sheet: DataFrame, run_suffix: str = RUN_SUFFIX) -> DataFrame:
    """Return each sample's source name and tissue, keeping the first sheet row per run."""
    entries = first_per_group(
        parse_sheet_entries(sheet, run_suffix), ["ena_run"], "row_id"
    )
    return entries.select("sample_id", "source_name", "tissue")


def with_tissue(df: DataFrame, tissues: DataFrame) -> DataFrame:
    """Add a ``tissue`` column, which is null for samples not listed in the sample sheet."""
    return df.join(
        broadcast_if_small(tissues.select("sample_id", "tissue")), "sample_id", "left"
    )


def filter_listed_samples(df: DataFrame, tissues: DataFrame) -> DataFrame:
    """Keep rows whose sample has a tissue in the sample sheet, and add the ``tissue`` column."""
    return with_tissue(df, tissues).filter("tissue IS NOT NULL")


def filter_unlisted_samples(df: DataFrame, tissues: DataFrame) -> DataFrame:
    """Keep rows whose sample has no tissue in the sample sheet."""
    return with_tissue(df, tissues).filter("tissue IS NULL").drop("tissue")


def observations(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Return the rows used for scoring: annotated junctions from listed samples."""
    return filter_listed_samples(junctions.filter("annotated = 1"), tissues)


def validate_sample_lines(lines: DataFrame, tissues: DataFrame) -> DataFrame:
    """Parse raw junction lines and add tissues, flagging valid lines without one as 'unlisted'."""
    problem = F.expr("ifnull(problem, IF(tissue IS NULL, 'unlisted', NULL))")
    return with_tissue(parse_star_lines(lines), tissues).withColumn("problem", problem)


def filter_valid_observations(validated_lines: DataFrame) -> DataFrame:
    """Keep the lines used for scoring: annotated junctions that passed validation."""
    return validated_lines.filter("problem IS NULL AND annotated = 1")


def aggregate_sample_counts(junctions: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the maximum read count per sample and junction, across duplicates and alignments.

    The result has at most one row per sample and junction, even if data was ingested repeatedly.
    It is partitioned by junction, so grouping or joining by junction needs no further shuffle.
    For large cohorts, use ``materialize_with_small_splits`` to also bound the scan tasks' size.
    ``extra_aggs`` maps output column names to additional SQL aggregates over the duplicates.
    """
    extra_columns = (F.expr(sql).alias(name) for name, sql in extra_aggs.items())
    return (
        partition_by(junctions, JUNCTION_COLUMNS)
        .groupBy("sample_id", *JUNCTION_COLUMNS)
        .agg(F.expr("max(unique_reads) AS unique_reads"), *extra_columns)
    )


def aggregate_positive_counts(
    junctions: DataFrame, keep_annotated: bool = False
) -> DataFrame:
    """Like ``aggregate_sample_counts``, but drop the junctions at which a sample has no reads.

    With ``keep_annotated``, add an ``is_annotated`` column that is true if any input row in the
    group is annotated. Annotated groups without reads are then kept with a count of 0.
    """
    if not keep_annotated:
        return aggregate_sample_counts(junctions.filter("unique_reads >= 1"))
    filtered = junctions.filter("unique_reads >= 1 OR annotated = 1")
    counts = aggregate_sample_counts(filtered, is_annotated="bool_or(annotated = 1)")
    return counts.withColumn("unique_reads", F.expr("greatest(unique_reads, 0)"))


def compute_sample_depths(counts: DataFrame) -> DataFrame:
    """Compute each sample's ``depth`` as the sum of its read counts."""
    return counts.groupBy("sample_id").agg(F.expr("sum(unique_reads) AS depth"))


def with_reads_per_million(counts: DataFrame) -> DataFrame:
    """Add ``per_million``: each positive count normalized by sample depth, in reads per million.

    Depths are aggregated and joined back, because the data may be heavily skewed by sample.
    """
    materialized = materialize(materialize_with_small_splits(counts))
    return materialized.join(
        materialize_lookup(compute_sample_depths(materialized)), "sample_id"
    ).selectExpr(*counts.columns, "unique_reads * 1e6 / depth AS per_million")


def to_matrix_cells(
    counts: DataFrame, value_expr: str, samples: DataFrame | None
) -> DataFrame:
    """Convert counts to the ``feature`` and ``value`` cells of a sample-by-junction matrix.

    If ``samples`` is given, add a zero-valued placeholder cell so that each sample has a row.
    """
    cells = counts.selectExpr(
        "sample_id", f"{JUNCTION_LABEL} AS feature", f"{value_expr} AS value"
    )
    if samples is None:
        return cells
    return cells.union(samples.selectExpr("sample_id", "''", "0D").distinct())
