"""Tests that sketches and random sampling stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from splicemill.functions.numeric import binomial_draw
from splicemill.operators import support
from splicemill.operators.annotation import derive_introns, build_exon_table
from splicemill.operators.expression import downsample_reads
from splicemill.queries import quality, transcripts
from splicemill.queries.study import Study
from splicemill.schemas import FEATURES, JUNCTION_COLUMNS
from tests.comparing import assert_same_table, collect_tuples
from tests.made_up import (
    make_df,
    make_junction_row,
    make_sheet_rows,
    make_transcript_rows,
    write_study,
)

TISSUES = {"deep": "a", "twin": "a", "half": "b", "tiny": "b", "silent": "c"}


@pytest.fixture(scope="module")
def cohort(tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Write samples whose junction counts far exceed sketch capacity, plus edge-case samples."""
    rng = np.random.default_rng(5)
    spans = {"deep": range(30_000), "half": range(20_000, 35_000), "tiny": range(3)}
    spans["unlisted"] = range(50_000, 52_000)
    rows = [
        make_junction_row(
            run, ("1", n + 1, n + 90), int(reads), annotated=[0, 1, None][n % 3]
        )
        for run, span in spans.items()
        for n, reads in zip(span, rng.pareto(0.9, len(span)) + (run == "tiny"))
    ]
    rows += [row | {"sample_id": "twin.1"} for row in rows[:30_000]] + rows[:500]
    rows.append(make_junction_row("silent", ("1", 1, 90), 0))
    study_dir = tmp_path_factory.mktemp("cohort")
    write_study(study_dir, star_junctions=rows, sample_sheet=make_sheet_rows(TISSUES))
    pdf = pd.DataFrame(rows)
    return str(study_dir), pdf.assign(tissue=pdf["sample_id"].str[:-2].map(TISSUES))


def test_distinct_counts_are_within_five_percent(spark, cohort):
    study_dir, pdf = cohort
    detected_pdf = pdf[(pdf["unique_reads"] >= 1) & pdf["tissue"].notna()].assign(
        cohort="all"
    )
    expected = [
        (
            kind,
            name,
            group.sample_id.nunique(),
            pytest.approx(group.start_pos.nunique(), 0.05),
        )
        for kind, column in {
            "cohort": "cohort",
            "sample": "sample_id",
            "tissue": "tissue",
        }.items()
        for name, group in detected_pdf.groupby(column)
    ]
    assert (
        collect_tuples(quality.approx_distinct_junctions(spark, study_dir)) == expected
    )


def test_approx_quantiles_are_within_rank_error(spark, cohort):
    study_dir, pdf = cohort
    groups = dict(
        list(pdf.groupby(["sample_id", pdf["annotated"] == 1])["unique_reads"])
    )
    actual = collect_tuples(quality.approx_read_quantiles(spark, study_dir))
    assert len(actual) == 5 * len(groups)
    for sample, is_annotated, percentile, n_rows, reads in actual:
        values = groups[sample, is_annotated].to_numpy()
        assert n_rows == len(values) and reads in values
        assert 100 * np.mean(values < reads) <= percentile + 0.5
        assert 100 * np.mean(values <= reads) >= percentile - 0.5


def test_heavy_hitter_junctions_have_exact_read_counts(spark, cohort):
    study_dir, pdf = cohort
    counts = (
        pdf.groupby(["tissue", *JUNCTION_COLUMNS])["unique_reads"].sum().reset_index()
    )
    counts["total"] = counts.groupby("tissue")["unique_reads"].transform("sum")
    heavy_hitters = counts[
        (1000 * counts["unique_reads"] >= counts["total"]) & (counts["total"] > 0)
    ]
    assert collect_tuples(quality.approx_heavy_junctions(spark, study_dir)) == list(
        map(tuple, heavy_hitters.values)
    )


def test_jaccard_estimates_are_close_and_identical_samples_score_one(spark, cohort):
    study_dir, pdf = cohort
    junction_sets = (
        pdf[pdf["unique_reads"] >= 1].groupby("sample_id")["start_pos"].agg(set)
    )
    expected = {
        (a, b): len(junction_sets[a] & junction_sets[b])
        / len(junction_sets[a] | junction_sets[b])
        for a, b in combinations(junction_sets.index, 2)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(quality.approx_sample_overlap(spark, study_dir))
    }
    assert actual == pytest.approx(expected, abs=0.05)
    assert actual["deep.1", "twin.1"] == 1


def test_downsampling_reaches_median_depth_regardless_of_row_order(spark, cohort):
    junctions = Study(spark, cohort[0]).junctions
    downsampled = downsample_reads(junctions).toArrow()
    assert_same_table(
        downsample_reads(junctions.union(junctions).repartition(5)), downsampled
    )

    pdf = downsampled.to_pandas()
    depths = pdf.groupby("sample_id")["unique_reads"].sum()
    target_depth = sorted(depths)[(len(depths) - 1) // 2]
    assert np.allclose(
        pdf["keep_rate"], np.minimum(1, target_depth / pdf["sample_id"].map(depths))
    )
    assert pdf["kept_reads"].between(0, pdf["unique_reads"]).all()
    pdf["error"] = pdf["kept_reads"] - pdf["unique_reads"] * pdf["keep_rate"]
    pdf["variance"] = pdf["unique_reads"] * pdf["keep_rate"] * (1 - pdf["keep_rate"])
    totals = pdf.groupby(["sample_id", pdf["unique_reads"] == 1])[
        ["error", "variance"]
    ].sum()
    for stats in (pdf, totals):
        assert (stats["error"].abs() <= 10 + 6 * np.sqrt(stats["variance"])).all()


@pytest.mark.parametrize(
    ("trials", "chance"),
    [(1, 0.3), (256, 0.5), (257, 0.999), (512, 0.002), (5 * 10**9, 0.25)],
)
def test_binomial_draws_have_expected_mean_and_variance(spark, trials, chance):
    draw_expr = binomial_draw(f"{trials}L", f"{chance}D", "id")
    draws = (
        spark.range(2000)
        .selectExpr(f"{draw_expr} AS kept")
        .toArrow()["kept"]
        .to_numpy()
    )
    variance = trials * chance * (1 - chance)
    assert draws.mean() == pytest.approx(
        trials * chance, abs=4 * math.sqrt(variance / 2000)
    )
    assert draws.var() == pytest.approx(variance, rel=0.2)


def test_bootstrap_approximates_exhaustive_resampling(spark, tmp_path):
    reads = {
        "robust": [(10, 10, 9, 8), (50, 0, 40, 40)],
        "hangs_on_one": [(10, 7, 0, 0), (90, 90, 90, 90)],
        "needs_three": [(5, 0, 0, 0), (0, 5, 0, 0), (0, 0, 0, 5)],
        "unread": [(5, 5, 5, 5), (0, 0, 0, 0)],
    }
    features = []
    junctions = []
    expected = defaultdict(float)
    for name, introns in reads.items():
        exons = [(200 * n + 1, 200 * n + 100) for n in range(len(introns) + 1)]
        features += make_transcript_rows(name, "G", "T", exons, exons)
        for (_, end), counts in zip(exons, introns):
            junction = name, end + 1, end + 100
            junctions += [
                make_junction_row(f"R{n}", junction, count)
                for n, count in enumerate(counts)
            ]
        for resample in product(range(4), repeat=4):
            score = min(
                max(counts[sample] for sample in resample) for counts in introns
            )
            expected[name] += (score >= 0.8 * min(map(max, introns))) / 4**4
    junctions.append(make_junction_row("unlisted", ("unread", 301, 400), 9))
    sheet = make_sheet_rows({f"R{n}": "liver" for n in range(6)})
    write_study(
        tmp_path,
        gene_features=features,
        star_junctions=junctions * 2,
        sample_sheet=sheet,
    )

    result_df = transcripts.bootstrap_transcript_support(spark, str(tmp_path))
    actual = dict(collect_tuples(result_df, "seqname", "stability"))
    assert actual == pytest.approx(dict(expected), abs=0.07)
    assert actual["unread"] == 1


def test_bootstrap_handles_very_large_cohort(spark):
    exons = [(1, 100), (201, 300)]
    features = make_df(
        spark, make_transcript_rows("1", "G", "T", exons, exons), FEATURES
    )
    observations = spark.range(12_000).selectExpr(
        "string(id) AS sample_id",
        "'1' AS seqname",
        "101L AS start_pos",
        "200L AS end_pos",
        "IF(id < 2, 10L, 1L) AS unique_reads",
    )
    actual = support.estimate_bootstrap_support(
        derive_introns(build_exon_table(features)), observations
    ).first()
    assert actual.stability == pytest.approx(1 - (1 - 2 / 12_000) ** 12_000, abs=0.05)
