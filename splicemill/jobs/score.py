"""Score one annotation version's transcripts from a cohort's junction counts."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import MalformedLinesError, UnlistedSamplesError
from splicemill.operators import peaks, scoring
from splicemill.operators.samples import observations, get_sample_tissues, with_tissue
from splicemill.plans.concurrency import run_concurrently
from splicemill.schemas import (
    JUNCTION_PEAKS,
    TRANSCRIPT_COLUMNS,
    TRANSCRIPT_SCORES,
    column_names,
)
from splicemill.sources.introns import read_intron_file
from splicemill.sources.labelled import (
    parse_labelled_lines,
    read_labelled_lines,
    rejected_lines,
)
from splicemill.sources.sheet import read_sample_sheet
from splicemill.sources.star import (
    list_sample_ids,
    naming_invalid_lines,
    read_star_junctions,
)
from splicemill.sources.text import is_landing_table
from splicemill.storage import exports, parquet
from splicemill.storage.releases import (
    ANNOTATION,
    LEGACY_SCORES,
    SCORES,
    ReleaseStore,
    Run,
)
from splicemill.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

# Maximum number of unlisted samples shown in messages and reports; the full list is in a table.
MAX_REPORTED_NAMES = 20


@dataclass(frozen=True)
class Cohort:
    """A cohort's raw rows, observations, samples missing from the sheet, and summary counts."""

    rows: DataFrame
    observations: DataFrame
    unlisted: DataFrame
    report: dict[str, Any]


def read_cohort(
    spark: SparkSession, samples: str, sheet: str, strict: bool = True
) -> Cohort:
    """Read a cohort and validate it against its sample sheet.

    ``samples`` is a directory of ``<sample>/SJ.out.tab`` files or a landing table. In strict mode,
    an unlisted sample raises an error before any file is read, and an invalid line raises one as
    soon as it is read. Otherwise both are excluded from the observations.
    """
    junctions_df = read_star_junctions(spark, samples, strict)
    tissues_df = get_sample_tissues(read_sample_sheet(spark, sheet))
    samples_df, counts = parquet.materialize_with_metrics(
        with_tissue(list_sample_ids(spark, samples), tissues_df),
        samples="count(*)",
        unlisted="count_if(tissue IS NULL)",
    )
    unlisted_df = samples_df.filter("tissue IS NULL").select("sample_id")
    reported_ids = []
    if counts["unlisted"]:
        reported_ids = [
            sample_id
            for (sample_id,) in unlisted_df.orderBy("sample_id").take(
                MAX_REPORTED_NAMES
            )
        ]
        message = f"{counts['unlisted']} samples are missing from {sheet}, first {', '.join(reported_ids)}"
        _raise_or_warn(UnlistedSamplesError(message), strict)
    return Cohort(
        junctions_df,
        observations(junctions_df, tissues_df),
        unlisted_df,
        counts | {"unlisted_samples": reported_ids},
    )


def score_cohort(
    spark: SparkSession,
    version: str,
    samples: str,
    sheet: str,
    output: str,
    strict: bool = True,
    single_file: bool = False,
    intron_file: str | None = None,
    key_on_seqname: bool = True,
) -> Run:
    """Score the introns stored under ``output`` for ``version`` against a cohort of samples.

    The run contains ``tissue_peaks``, ``junction_peaks``, ``junction_scores`` and
    ``transcript_scores``, each as a table and a TSV export, and a report of counts and mean peaks.
    In non-strict mode it also lists ``unlisted_samples`` and quarantines bad lines in ``rejected``.

    ``intron_file`` overrides the stored introns. If ``key_on_seqname`` is false, peaks are keyed by
    coordinates only, as in legacy runs, and the scores are stored in a separate stage.
    """
    store = ReleaseStore(spark, output)
    with scratch_scope(spark), naming_invalid_lines():
        introns, report = _introns(store, version, intron_file)
        cohort = read_cohort(spark, samples, sheet, strict)
        with store.new_run(
            version, _get_stage_name(key_on_seqname), single_file
        ) as run:
            if not strict and not is_landing_table(samples):
                rejected_df = cohort.rows.filter("problem IS NOT NULL")
                report |= _quarantine_rejected_lines(
                    run, rejected_df.select("file_path", "line_text", "problem")
                )
            counts, _ = run_concurrently(
                spark,
                partial(
                    store_scores, run, introns, cohort.observations, key_on_seqname
                ),
                partial(run.save, "unlisted_samples", cohort.unlisted),
            )
            run.save_report(report | cohort.report | counts)
    return run


def score_labelled_file(
    spark: SparkSession,
    version: str,
    path: str,
    output: str,
    strict: bool = True,
    single_file: bool = False,
    intron_file: str | None = None,
    key_on_seqname: bool = True,
) -> Run:
    """Score like ``score_cohort``, but from a single six-column file that includes the tissue.

    All valid lines are used: there is no annotated flag, and tissue names are not normalized.
    """
    store = ReleaseStore(spark, output)
    with scratch_scope(spark):
        introns, report = _introns(store, version, intron_file)
        parsed_df = parse_labelled_lines(read_labelled_lines(spark, path))
        with store.new_run(
            version, _get_stage_name(key_on_seqname), single_file
        ) as run:
            report |= _quarantine_rejected_lines(run, rejected_lines(parsed_df), strict)
            valid_df = parsed_df.filter("problem IS NULL")
            run.save_report(
                report | store_scores(run, introns, valid_df, key_on_seqname)
            )
    return run


def build_labelled_file(
    spark: SparkSession,
    samples: str,
    sheet: str,
    output: str,
    strict: bool = True,
    single_file: bool = False,
) -> list[str]:
    """Write a cohort's annotated junctions in the format that ``score_labelled_file`` reads.

    ``output`` must be a new directory. The format does not support names with a tab or line break,
    so such rows raise an error in strict mode and are otherwise dropped with a warning. Returns the
    first few unlisted sample IDs; the full list is written to ``<output>/_unlisted_samples``.
    """
    with scratch_scope(spark), naming_invalid_lines():
        cohort = read_cohort(spark, samples, sheet, strict)
        df, invalid_name_metrics = (
            cohort.observations.fillna(0, ["nstrand"]),
            Observation(),
        )
        invalid_name_expr = f"IF({exports.HAS_INVALID_NAME_EXPR}, to_json(struct(seqname, tissue)), NULL)"
        df = df.observe(
            invalid_name_metrics,
            F.expr(f"count({invalid_name_expr}) AS n"),
            F.expr(f"min({invalid_name_expr}) AS first"),
        )
        output_df = df if strict else df.filter(f"NOT {exports.HAS_INVALID_NAME_EXPR}")
        exports.write_labelled_junctions(output_df, output, single_file)
        if cohort.report["unlisted"]:
            cohort.unlisted.write.parquet(f"{output}/_unlisted_samples")
    if invalid_name_metrics.get["n"]:
        log.warning(
            "%(n)d rows have a tab or line break in a name, first %(first)s",
            invalid_name_metrics.get,
        )
    return cohort.report["unlisted_samples"]


def store_scores(
    run: Run,
    introns: DataFrame,
    observed: DataFrame,
    key_on_seqname: bool = True,
    best: DataFrame | None = None,
) -> dict[str, Any]:
    """Save and export the four peak and score tables, and return their summary metrics.

    Each table is built from the previously saved one. To reuse precomputed peaks, pass the tissue
    peaks as ``observed`` and the junction peaks as ``best``.
    """

    def apply_key_mode(df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            df
            if key_on_seqname
            else peaks.select_best_across_sequences(df, *extra_keys)
        )

    save_peaks = partial(run.save, mean=peaks.MEAN_PEAK)
    if best is None:
        tissue_peak_metrics = save_peaks(
            "tissue_peaks", apply_key_mode(peaks.tissue_peaks(observed), "tissue")
        )
        junction_peaks_df = apply_key_mode(
            peaks.junction_peaks(run.table("tissue_peaks"))
        )
        junction_peak_metrics = save_peaks("junction_peaks", junction_peaks_df)
        best = run.table("junction_peaks")
    else:
        tissue_peak_metrics = save_peaks("tissue_peaks", observed)
        junction_peak_metrics = save_peaks("junction_peaks", best)
    junction_score_metrics = run.save(
        "junction_scores", scoring.score_junctions(introns, best)
    )
    transcript_score_metrics = run.save(
        "transcript_scores",
        scoring.score_transcripts(run.table("junction_scores"), keep_junction=True),
    )

    export_specs = {
        "tissue_peaks": (column_names(JUNCTION_PEAKS), peaks.peak_sort_order()),
        "junction_peaks": (column_names(JUNCTION_PEAKS), peaks.peak_sort_order()),
        "junction_scores": (["*"], [*TRANSCRIPT_COLUMNS, "start_pos", "end_pos"]),
        "transcript_scores": (column_names(TRANSCRIPT_SCORES), TRANSCRIPT_COLUMNS),
    }
    run_concurrently(
        run.spark,
        *(
            partial(run.export, name, run.table(name).selectExpr(*columns), sort_order)
            for name, (columns, sort_order) in export_specs.items()
        ),
    )
    return {
        "key_on_seqname": key_on_seqname,
        "tissue_peaks": tissue_peak_metrics["n_rows"],
        "junction_peaks": junction_peak_metrics["n_rows"],
        "mean_tissue_peak": tissue_peak_metrics["mean"],
        "mean_junction_peak": junction_peak_metrics["mean"],
        "junctions": junction_score_metrics["n_rows"],
        "transcripts": transcript_score_metrics["n_rows"],
    }


def _get_stage_name(key_on_seqname: bool) -> str:
    return SCORES if key_on_seqname else LEGACY_SCORES


def _introns(
    store: ReleaseStore, version: str, intron_file: str | None
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the introns to score and an initial report that records their source."""
    if intron_file:
        return read_intron_file(store.spark, intron_file), {"intron_file": intron_file}
    annotation_run = store.current(version, ANNOTATION)
    return annotation_run.table("introns"), {"annotation_run": annotation_run.name}


def _quarantine_rejected_lines(
    run: Run, rejected_df: DataFrame, strict: bool = False
) -> dict[str, int]:
    rejected_df, n_rejected = parquet.materialize_with_count(rejected_df)
    if n_rejected:
        example = rejected_df.orderBy(*rejected_df.columns).first().asDict()
        _raise_or_warn(
            MalformedLinesError(f"{n_rejected} invalid lines, such as {example}"),
            strict,
        )
        run.export("rejected", rejected_df, rejected_df.columns)
    return {"rejected_lines": n_rejected}


def _raise_or_warn(error: Exception, strict: bool) -> None:
    if strict:
        raise error
    log.warning("%s; set aside", error)
