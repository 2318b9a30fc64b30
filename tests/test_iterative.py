"""Tests comparing iterative and statistical queries with Python reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from splicemill.functions.student import with_p_values
from splicemill.operators.abundance import estimate_isoform_abundance
from splicemill.operators.differential import with_q_values
from splicemill.operators.paths import find_strongest_splice_paths
from splicemill.queries import expression, transcripts
from tests.comparing import evaluate_sql_definition, collect_tuples
from tests.made_up import make_df, make_junction_row, make_sheet_rows, write_study


def reference_abundance(introns: list[dict], iterations: int) -> dict[tuple, float]:
    transcripts_by_junction = defaultdict(list)
    reads = {}
    for row in introns:
        junction = row["seqname"], row["gene_id"], row["start_pos"], row["end_pos"]
        transcripts_by_junction[junction].append(
            (row["seqname"], row["gene_id"], row["transcript_id"])
        )
        reads[junction] = row["unique_reads"]
    intron_counts = Counter(
        transcript for group in transcripts_by_junction.values() for transcript in group
    )
    abundance = dict.fromkeys(intron_counts, 1.0)
    for _ in range(iterations):
        assigned_reads = Counter()
        for junction, group in transcripts_by_junction.items():
            total = sum(abundance[transcript] for transcript in group)
            for transcript in group if total else []:
                assigned_reads[transcript] += (
                    reads[junction] * abundance[transcript] / total
                )
        abundance = {
            transcript: assigned_reads[transcript] / n_introns
            for transcript, n_introns in intron_counts.items()
        }
    return abundance


def two_sided_tail(t_value: float, degrees: float) -> float:
    """Compute the two-sided p-value by numerically integrating Student's t density in sine-power form."""
    nodes, weights = np.polynomial.legendre.leggauss(80)
    max_angle = math.atan2(math.sqrt(degrees), abs(t_value))
    unit_nodes = (nodes + 1) / 2
    integral = max_angle * np.sum(
        weights * unit_nodes * np.sin(max_angle * unit_nodes**2) ** (degrees - 1)
    )
    log_gamma_ratio = math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    return 2 * integral * math.exp(log_gamma_ratio) / math.sqrt(math.pi)


def test_abundances_match_reference_after_fifty_iterations(spark, awkward_study):
    expected = reference_abundance(
        evaluate_sql_definition(awkward_study, "intron_reads").to_pylist(), 50
    )
    rows = collect_tuples(transcripts.isoform_abundance(spark, awkward_study))
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, abs=1e-9)
    for *transcript, abundance, fraction in rows:
        gene_total = sum(
            value for key, value in expected.items() if list(key[:2]) == transcript[:2]
        )
        assert fraction == (
            pytest.approx(abundance / gene_total) if gene_total else None
        )


def test_join_fallback_for_oversized_genes_matches_reference_abundances(
    cluster_spark, awkward_study
):
    introns = evaluate_sql_definition(awkward_study, "intron_reads")
    rows = collect_tuples(
        estimate_isoform_abundance(cluster_spark.createDataFrame(introns), iterations=4)
    )
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        reference_abundance(introns.to_pylist(), 4)
    )


@pytest.mark.parametrize("study", ["awkward_study", "medium_study", "empty_study"])
def test_sample_panel_matches_greedy_set_cover(request, spark, study):
    study_dir = request.getfixturevalue(study)

    def get_junction_key(row):
        return row["seqname"], row["start_pos"], row["end_pos"]

    introns = evaluate_sql_definition(study_dir, "intron_table").to_pylist()
    targets = {
        get_junction_key(row) for row in introns if row["cds_coverage"] == "full"
    }
    junctions_by_sample = defaultdict(set)
    for row in evaluate_sql_definition(study_dir, "observed_counts").to_pylist():
        if row["reads"] >= 3 and get_junction_key(row) in targets:
            junctions_by_sample[row["sample_id"]].add(get_junction_key(row))
    expected, covered = [], set()
    while len(expected) < 10 and any(
        junctions - covered for junctions in junctions_by_sample.values()
    ):
        neg_gain, sample = min(
            (-len(junctions - covered), name)
            for name, junctions in junctions_by_sample.items()
        )
        covered |= junctions_by_sample[sample]
        coverage = len(covered) / len(targets)
        expected.append((len(expected) + 1, sample, -neg_gain, len(covered), coverage))
    assert (
        collect_tuples(transcripts.minimal_sample_panel(spark, study_dir)) == expected
    )


def test_student_t_p_values_are_accurate_from_centre_to_tails(spark):
    cases = [
        (t, degrees)
        for t in (0, 1e-7, -0.5, 1, 2.228, -40)
        for degrees in (2, 3.7, 10, 118)
    ]
    df = make_df(spark, [*cases, (None, None)], "t double, degrees double")
    *actual, null_row = collect_tuples(with_p_values(df, "t", "degrees"))
    assert null_row == (None, None, None)
    for t_value, degrees, p_value in actual:
        assert p_value == pytest.approx(
            two_sided_tail(t_value, degrees), rel=1e-10, abs=0
        )


def test_differential_junctions_match_dense_reference(cluster_spark, awkward_study):
    counts = (
        evaluate_sql_definition(awkward_study, "sample_junction_counts")
        .to_pandas()
        .dropna()
    )
    cpm = counts.pivot(
        index=["seqname", "start_pos", "end_pos"], columns=["tissue", "sample_id"]
    )["per_million"]
    log_cpm = np.log2(1 + cpm[cpm.count(axis=1) >= 10].fillna(0))
    expected = {}
    for tissue in set(counts["tissue"]):
        in_group = log_cpm[[tissue]]
        out_group = log_cpm.drop(columns=tissue, level=0)
        n_in = in_group.shape[1]
        n_out = out_group.shape[1]
        if min(n_in, n_out) < 3:
            continue
        means = in_group.mean(axis=1), out_group.mean(axis=1)
        se2_in = in_group.var(axis=1) / n_in
        se2_out = out_group.var(axis=1) / n_out
        t_values = (means[0] - means[1]) / np.sqrt(se2_in + se2_out)
        degrees = (se2_in + se2_out) ** 2 / (
            se2_in**2 / (n_in - 1) + se2_out**2 / (n_out - 1)
        )
        p_values = list(map(two_sided_tail, t_values, degrees))
        adjustments = [
            (p, p * len(p_values) / rank) for rank, p in enumerate(sorted(p_values), 1)
        ]
        q_values = [
            min(adjusted for p, adjusted in adjustments if p >= p_value)
            for p_value in p_values
        ]
        for junction, *values in zip(
            log_cpm.index, *means, t_values, p_values, q_values
        ):
            expected[*junction, tissue] = pytest.approx(values, rel=1e-8, abs=1e-12)

    rows = collect_tuples(
        expression.differential_junctions(cluster_spark, awkward_study)
    )
    assert len(rows) > 100
    assert {row[:4]: list(row[4:]) for row in rows} == expected


def test_zero_variance_groups_have_null_statistics(spark, tmp_path):
    tissue_by_run = {
        f"R{n}": tissue for n, tissue in enumerate(["a"] * 3 + ["b"] * 3 + ["c"] * 7)
    }
    rows = [
        make_junction_row(run, ("1", start, 99), reads)
        for run, tissue in tissue_by_run.items()
        for start, reads in {
            1: 7,
            2: 1 + (tissue == "a"),
            3: 3 - (tissue == "a"),
        }.items()
    ]
    study_dir = write_study(
        tmp_path, star_junctions=rows, sample_sheet=make_sheet_rows(tissue_by_run)
    )
    actual = collect_tuples(expression.differential_junctions(spark, study_dir))
    untested = [(row[1], row[3]) for row in actual if row[-3:] == (None, None, None)]
    assert len(actual) == 9
    assert untested == [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "a")]


def test_q_values_handle_ties_ones_and_nulls(spark):
    rows = [("a", p) for p in (0.0, 0.02, 0.02, 0.5, 0.5001, 1.0, None)] + [("b", 0.3)]
    actual = collect_tuples(
        with_q_values(make_df(spark, rows, "family string, p_value double"), "family")
    )
    assert [row[2] for row in actual] == pytest.approx(
        [0, 0.04, 0.04, 0.60012, 0.60012, 1, None, 0.3]
    )


def test_strongest_paths_in_long_chain_with_skip_edge_from_every_exon(spark):
    n, rng = 3000, np.random.default_rng(1)
    chain_reads = rng.integers(20, 200, n).tolist()
    skip_reads = rng.integers(0, 100, n - 1).tolist()
    reads = {(i, i + 1): chain_reads[i] for i in range(n)} | {
        (i, n): skip_reads[i] for i in range(n - 1)
    }
    interval_schema = "seqname string, gene_id string, transcript_id string, start_pos bigint, end_pos bigint"
    exons = [
        ("1", "G", str(edge), 10 * i + 1, 10 * i + 5) for edge in reads for i in edge
    ]
    introns = [
        ("1", "G", str((src, dst)), 10 * src + 6, 10 * dst, count)
        for (src, dst), count in reads.items()
    ]
    result_df = find_strongest_splice_paths(
        make_df(spark, exons, interval_schema),
        make_df(spark, introns, f"{interval_schema}, unique_reads bigint"),
    )

    expected = {str(edge): (count, 1) for edge, count in reads.items()}
    final_edge_reads = np.array([*skip_reads, chain_reads[-1]])
    for start in range(n - 1):
        bottlenecks = np.minimum(
            np.minimum.accumulate([999, *chain_reads[start:-1]]),
            final_edge_reads[start:],
        )
        expected[str((start, n))] = bottlenecks.max(), bottlenecks.argmax() + 1
    assert {row[2]: row[4:] for row in collect_tuples(result_df)} == expected
