"""Build and store the exon and intron tables used for scoring from a GFF3 annotation."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from splicemill.errors import EmptyAnnotationError
from splicemill.operators import annotation
from splicemill.operators.features import extract_release_features
from splicemill.operators.validation import find_gff3_errors
from splicemill.plans.concurrency import run_concurrently
from splicemill.plans.sizing import spread
from splicemill.schemas import EXONS, INTRONS, column_names
from splicemill.sources.gff3 import malformed_lines, parse_records, read_gff3_lines
from splicemill.storage import exports, parquet
from splicemill.storage.releases import ANNOTATION, GFF3, ReleaseStore, Run
from splicemill.storage.scratch import scratch_scope

_CLASSES_BY_FEATURE = {"exon": ("full", "partial", "none"), "intron": ("full", "none")}


def annotate_release(
    spark: SparkSession, path: str, version: str, output: str, single_file: bool = False
) -> Run:
    """Annotate the GFF3 at ``path`` and store it under ``output`` as that version's current run.

    Versions starting with r are parsed as RefSeq, all others as GENCODE. The run contains the tables
    ``complete`` and ``introns``; the TSV exports ``complete``, ``introns`` and ``exons_cds``; the
    annotation with introns added, as ``gff3``; the ``malformed`` lines; and a report of counts.
    Input with no records raises ``EmptyAnnotationError`` and leaves existing output unchanged.
    """
    with scratch_scope(spark):
        lines = read_annotation(spark, path, version)
        with ReleaseStore(spark, output).new_run(
            version, ANNOTATION, single_file
        ) as run:
            counts, malformed_counts, _ = run_concurrently(
                spark,
                lambda: _write_tables(run, _parse_features(lines, version)),
                lambda: run.save("malformed", malformed_lines(lines)),
                lambda: _export_gff3(run, lines),
            )
            run.save_report({"malformed_lines": malformed_counts["n_rows"], **counts})
    return run


def export_gff3_with_introns(
    spark: SparkSession, path: str, version: str, output: str
) -> str:
    """Write only the annotation with introns added; return the folder of its gzip GFF3 files."""
    with scratch_scope(spark):
        lines = read_gff3_lines(spark, path, version)
        with ReleaseStore(spark, output).new_run(version, GFF3) as run:
            _export_gff3(run, lines)
    return run.export_path(GFF3)


def release_exons(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Read a GFF3 annotation and return its classified exons, parsing the text only once."""
    return derive_exons_from_lines(read_gff3_lines(spark, path, version), version)


def derive_exons_from_lines(lines: DataFrame, version: str) -> DataFrame:
    """Like ``release_exons``, but for GFF3 lines that are already loaded."""
    # Partition by feature type so that each side of the exon-CDS join scans only its own rows.
    features = parquet.materialize_partitioned(
        _parse_features(lines, version), "feature_type"
    )
    return annotation.build_exon_table(features)


def read_annotation(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Read a version's GFF3 lines, raising ``EmptyAnnotationError`` if there are no records."""
    lines = read_gff3_lines(spark, path, version)
    if parse_records(lines).isEmpty():
        raise EmptyAnnotationError(
            f"{path} holds no GFF3 record of version {version!r}"
        )
    return lines


def write_gff3_errors(lines: DataFrame, output: str) -> DataFrame:
    """Write every invalid GFF3 line with its path, text and problem, and return that table."""
    raw_lines = lines.select("line_id", "file_path", "line_text")
    return parquet.save(
        raw_lines.join(parquet.materialize(find_gff3_errors(lines)), "line_id"), output
    )


def _parse_features(lines: DataFrame, version: str) -> DataFrame:
    return extract_release_features(parse_records(spread(lines)), version)


def _write_tables(run: Run, features: DataFrame) -> dict[str, Any]:
    features, n_features = parquet.materialize_with_count(features)
    metrics = {}
    for feature_type, coverage_classes in _CLASSES_BY_FEATURE.items():
        metrics[f"{feature_type}s"] = f"count_if(feature_type = '{feature_type}')"
        for coverage in coverage_classes:
            metrics[f"{feature_type}s_{coverage}"] = (
                f"count_if(feature_type = '{feature_type}' AND cds_coverage = '{coverage}')"
            )
    counts = run.save(
        "complete",
        annotation.exons_and_introns(annotation.build_exon_table(features)),
        **metrics,
    )

    complete_df = run.table("complete")
    introns = complete_df.filter("feature_type = 'intron'").selectExpr(
        *column_names(INTRONS)
    )
    exons = complete_df.filter("feature_type = 'exon'").selectExpr(*column_names(EXONS))
    export_dfs = {"complete": complete_df, "introns": introns, "exons_cds": exons}
    sort_order = annotation.annotation_sort_order()
    run_concurrently(
        run.spark,
        partial(run.save, "introns", introns),
        *(partial(run.export, name, df, sort_order) for name, df in export_dfs.items()),
    )
    return {"features": n_features, **{name: counts[name] for name in metrics}}


def _export_gff3(run: Run, lines: DataFrame) -> None:
    lines_with_introns = parquet.materialize(
        annotation.add_introns_to_gff3(parse_records(lines))
    )
    sort_order = ["line_id", "is_intron", "line_text"]
    exports.write_gff3(
        lines_with_introns, run.export_path(GFF3), sort_order, run.single_file
    )
