"""Tests for incremental and streaming jobs under failures, retries and out-of-order batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from splicemill.jobs.withdrawal import StoredCohort, withdraw_samples
from splicemill.operators.peaks import junction_peaks, tissue_peaks
from splicemill.operators.samples import (
    validate_sample_lines,
    filter_valid_observations,
)
from splicemill.operators.scoring import score_junctions, score_transcripts
from splicemill.queries.study import Study
from splicemill.schemas import INTRONS, STAR_JUNCTIONS, STAR_LINES, TISSUE_PEAKS
from splicemill.sources.star import select_sample_files
from splicemill.storage import filesystem
from splicemill.storage.commits import COMMIT_MARKER
from tests.comparing import assert_same_table, collect_tuples
from tests.made_up import make_df


@pytest.fixture(scope="module", autouse=True)
def stop_each_second_commit_once():
    """Inject one failure per table, after its second batch is written but before it commits."""
    original_write_text = filesystem.write_text
    failed_tables = set()

    def write_or_fail(spark, path, text):
        table, folder, name = path.rsplit("/", 2)
        if (
            name == COMMIT_MARKER
            and folder.startswith("00000002.")
            and table not in failed_tables
        ):
            failed_tables.add(table)
            raise InterruptedError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_text", write_or_fail)
        yield


@pytest.fixture(scope="module")
def study(spark, awkward_study):
    return Study(spark, awkward_study)


def run_with_restarts(action) -> int:
    """Retry an action on injected failures until it succeeds, and return the restart count."""
    restart_count = 0
    while True:
        try:
            action()
        except (InterruptedError, StreamingQueryException) as error:
            if "stopped by the test" not in str(error):
                raise
            restart_count += 1
        else:
            return restart_count


def make_shuffled_batches(study):
    """Hash-partition junctions into three batches that mix samples, alignments and arrival times."""
    return [
        study.junctions.filter(f"pmod(hash(*), 3) = {bucket}") for bucket in range(3)
    ]


def test_interrupted_withdrawal_is_atomic_and_idempotent(spark, study, tmp_path):
    def assert_matches_full_recompute_without(*samples):
        peaks_df = tissue_peaks(
            study.observations.filter(~F.col("sample_id").isin(list(samples)))
        )
        scores_df = score_transcripts(
            score_junctions(study.introns, junction_peaks(peaks_df))
        )
        assert_same_table(cohort.tissue_peaks(), peaks_df)
        assert_same_table(cohort.junction_peaks(), junction_peaks(peaks_df))
        assert_same_table(cohort.scores().select(*scores_df.columns), scores_df)
        assert collect_tuples(cohort.withdrawn()) == [
            (sample,) for sample in sorted(samples)
        ]

    cohort = StoredCohort(spark, str(tmp_path))
    cohort.create(study.introns, study.observations)
    first_batch = [f"R{number:02d}.1" for number in range(12)]
    for _ in range(3):
        with pytest.raises(InterruptedError):
            withdraw_samples(spark, cohort.root, first_batch)
    assert_matches_full_recompute_without()

    assert (
        run_with_restarts(
            lambda: withdraw_samples(spark, cohort.root, ["R15.1", "R03.1"])
        )
        == 1
    )
    assert_matches_full_recompute_without(*first_batch, "R15.1")
    scores_before = cohort.scores().toArrow()
    assert_same_table(
        withdraw_samples(spark, cohort.root, ["R15.1", *first_batch]).scores(),
        scores_before,
    )


def test_withdrawal_handles_edge_cases_and_preserves_null_key_junctions(
    cluster_spark, tmp_path
):
    # Synthetic counts with duplicates, a tie, and nulls in a junction key, a sample ID and a count.
    rows = [("A", "1", 5, 9, "liver", 7)] * 2 + [
        ("B", "1", 5, 9, "liver", 3),
        ("C", "1", 5, 9, "lung", 3),
        ("A", "1", 5, 20, "liver", None),
        ("A", "1", 5, 30, "liver", 4),
        ("B", "1", 5, 30, "liver", None),
        ("A", "1", 5, 40, "liver", 2),
        (None, "1", 5, 40, "liver", 2),
        ("A", None, 5, 9, "liver", 8),
    ]
    observations_df = make_df(cluster_spark, rows, f"sample_id string, {TISSUE_PEAKS}")
    cohort = StoredCohort(cluster_spark, str(tmp_path))
    cohort.create(make_df(cluster_spark, [], INTRONS), observations_df)
    for samples in (["A", "A", None], ["unknown"]):
        run_with_restarts(
            partial(withdraw_samples, cluster_spark, cohort.root, samples)
        )
    expected_peaks = [
        ("1", 5, 9, "liver", 3),
        ("1", 5, 30, "liver", None),
        ("1", 5, 40, "liver", 2),
        (None, 5, 9, "liver", 8),
    ]
    assert collect_tuples(cohort.tissue_peaks()) == [
        expected_peaks[0],
        ("1", 5, 9, "lung", 3),
        *expected_peaks[1:],
    ]
    assert (
        collect_tuples(cohort.junction_peaks(), *cohort.tissue_peaks().columns)
        == expected_peaks
    )
