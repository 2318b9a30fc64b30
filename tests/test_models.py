"""Tests for held-out model accuracy and parity with dense NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from splicemill.learning import outliers
from splicemill.learning.crossfit import with_out_of_fold_probability
from splicemill.learning.profiles import cluster_tissue_profiles
from splicemill.learning.samples import compute_tissue_similarity
from splicemill.queries import models
from splicemill.queries.catalog import QUERIES
from splicemill.queries.study import Study
from splicemill.schemas import JUNCTION_COLUMNS, PATIENT_JUNCTIONS, TISSUE_PEAKS
from splicemill.storage.parquet import materialize
from tests.comparing import assert_same_table, evaluate_sql_definition, collect_tuples
from tests.made_up import make_df, make_junction_row, make_sheet_rows, write_study


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    labelled_pdf = pdf.dropna(subset=label_col)
    is_positive = labelled_pdf[label_col].astype(bool)
    ranks = labelled_pdf[score_col].rank()[is_positive]
    return (ranks.mean() - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_held_out_tissue_prediction_meets_accuracy_threshold(spark, small_study):
    samples_pdf = to_pandas(models.predict_sample_tissue(spark, small_study))
    common_tissue_pdf = samples_pdf[
        samples_pdf.groupby("listed_tissue")["sample_id"].transform("size") >= 5
    ]
    assert (
        common_tissue_pdf["predicted_tissue"] == common_tissue_pdf["listed_tissue"]
    ).mean() >= 0.85
    assert samples_pdf["confidence"].between(0, 1).all()


def test_tissue_prediction_has_no_label_leakage(spark, tmp_path):
    true_tissues = {
        f"{tissue}{n}": tissue for tissue in ("liver", "skin") for n in range(5)
    }
    rows = [
        make_junction_row(
            run, ("1" if run == "skin1" else "chr1", start, 99), reads + int(run[-1])
        )
        for run, tissue in true_tissues.items()
        for start, reads in {1: 90 if tissue == "liver" else 3, 2: 30}.items()
    ]
    rows.append(make_junction_row("silent", ("chr1", 1, 99), 0))
    listed_tissues = {
        run: tissue for run, tissue in true_tissues.items() if run != "skin0"
    } | {"liver0": "wrong"}
    study_dir = write_study(
        tmp_path, star_junctions=rows * 2, sample_sheet=make_sheet_rows(listed_tissues)
    )
    predictions_df = models.predict_sample_tissue(spark, study_dir)
    predicted_tissues = dict(
        collect_tuples(predictions_df, "sample_id", "predicted_tissue")
    )
    assert predicted_tissues.pop("silent.1") in listed_tissues.values()
    assert predicted_tissues == {
        f"{run}.1": tissue for run, tissue in true_tissues.items()
    }


def test_single_labelled_sample_has_null_prediction(spark, tmp_path):
    rows = [make_junction_row(run, ("1", 5, 9), 4) for run in "AB"]
    study_dir = write_study(
        tmp_path, star_junctions=rows, sample_sheet=make_sheet_rows({"A": "liver"})
    )
    assert collect_tuples(models.predict_sample_tissue(spark, study_dir)) == [
        ("A.1", "liver", None, None),
        ("B.1", None, "liver", 1.0),
    ]


def test_tissue_similarity_matches_dense_leave_one_out_cosine(cluster_spark):
    labels = np.array(["liver"] * 4 + ["skin"] * 3 + ["fat", None, None])
    values = np.random.default_rng(3).normal(size=(len(labels), 30)).clip(0)
    values[0] = values[:, 0] = 0
    entries = [
        (str(n), labels[n], str(feature), float(value))
        for (n, feature), value in np.ndenumerate(values)
        if value or feature == 0
    ]
    centred = values - values.mean(axis=0)
    expected = []
    for n, sample_vector in enumerate(centred):
        for tissue in ("fat", "liver", "skin"):
            if len(
                other_vectors := centred[
                    (labels == tissue) & (np.arange(len(labels)) != n)
                ]
            ):
                tissue_vector = other_vectors.sum(axis=0)
                cosine = (
                    sample_vector
                    @ tissue_vector
                    / np.linalg.norm(sample_vector)
                    / np.linalg.norm(tissue_vector)
                )
                expected.append(
                    (str(n), tissue, len(other_vectors), pytest.approx(cosine))
                )

    sample_schema = "sample_id string, tissue string"
    similarity_df = compute_tissue_similarity(
        materialize(
            make_df(
                cluster_spark, entries, f"{sample_schema}, feature string, value double"
            )
        ),
        make_df(
            cluster_spark,
            [(str(n), label) for n, label in enumerate(labels)],
            sample_schema,
        ),
    )
    assert collect_tuples(similarity_df) == expected


def test_pca_matches_dense_svd(spark, awkward_study):
    counts_pdf = evaluate_sql_definition(
        awkward_study, "sample_junction_counts"
    ).to_pandas()
    cpm_pdf = counts_pdf.pivot(
        index="sample_id", columns=JUNCTION_COLUMNS, values="per_million"
    )
    log_cpm_pdf = np.log2(1 + cpm_pdf.loc[:, cpm_pdf.count() >= 10].fillna(0))
    left_vectors, singular_values, _ = np.linalg.svd(
        log_cpm_pdf - log_cpm_pdf.mean(), full_matrices=False
    )

    pca_pdf = to_pandas(models.sample_principal_components(spark, awkward_study))
    scores = pca_pdf.pivot(
        index="sample_id", columns="component", values="score"
    ).to_numpy()
    expected = (left_vectors * singular_values)[:, :3]
    assert np.allclose(scores * np.sign((scores * expected).sum(axis=0)), expected)
    variance_ratios = pca_pdf.groupby("component")["variance_share"].max()
    assert np.allclose(
        variance_ratios, singular_values[:3] ** 2 / np.sum(singular_values**2)
    )


@pytest.mark.parametrize(("kinds", "components"), [(1, []), (2, [(1,)])])
def test_pca_drops_zero_variance_components(spark, tmp_path, kinds, components):
    rows = [
        make_junction_row(f"R{n}", ("1", start, 99), start + n % kinds)
        for n in range(12)
        for start in range(1, 9)
    ]
    pca_df = models.sample_principal_components(
        spark, write_study(tmp_path, star_junctions=rows)
    )
    assert collect_tuples(pca_df.select("component").distinct()) == components


def test_out_of_fold_probability_has_no_label_leakage(spark):
    def score_first_fold(fold_labels):
        rows = [(0, x, label) for x, label in enumerate(fold_labels)]
        rows += [(1, x, int(x > 1)) for x in range(4)] + [(0, None, None)]
        df = make_df(spark, rows, "fold int, x int, label int")
        scored_df = with_out_of_fold_probability(df, {"x": "x"}, folds=2, penalty=0.1)
        return collect_tuples(scored_df.where("fold = 0"), "x", "probability")

    probabilities = score_first_fold([1, 1, 1, 1])
    assert probabilities == score_first_fold([1, 1, 0, 0])
    assert probabilities[0][1] < 0.2 and probabilities[3][1] > 0.8


def test_credibility_separates_annotated_junctions(spark, small_study):
    junctions_pdf = to_pandas(models.junction_credibility(spark, small_study))
    assert (
        len(junctions_pdf)
        == evaluate_sql_definition(small_study, "unfiltered_peaks").num_rows
    )
    assert junctions_pdf["credibility"].between(0, 1).all()
    assert area_under_curve(junctions_pdf, "is_annotated", "credibility") >= 0.9


def test_unannotated_junctions_are_scored_by_their_features(spark, tmp_path):
    junction_specs = {
        "known": ("ABC", 40, {"annotated": 1, "intron_motif": 1, "overhang": 45}),
        "noise": ("A", 1, {"annotated": 0, "intron_motif": 0, "overhang": 8}),
        "unflagged": (
            "ABC",
            40,
            {"annotated": None, "intron_motif": 1, "overhang": 45},
        ),
        "bare": ("B", 0, {"annotated": None}),
    }
    rows = [
        make_junction_row(run, (category, start, 2**33), reads, **columns)
        for category, (runs, reads, columns) in junction_specs.items()
        for run in runs
        for start in range(1, 21)
    ]
    study_dir = write_study(tmp_path, star_junctions=rows + rows[60:80] * 9)
    by_category = to_pandas(models.junction_credibility(spark, study_dir)).groupby(
        "seqname"
    )
    assert by_category["credibility"].min()[["known", "unflagged"]].min() > 0.9
    assert by_category["credibility"].max()[["noise", "bare"]].max() < 0.1
    assert by_category["is_annotated"].count()[["unflagged", "bare"]].sum() == 0


def test_functional_isoform_prediction_meets_auc_threshold(spark, medium_study):
    isoforms_pdf = to_pandas(models.predict_functional_isoforms(spark, medium_study))
    assert isoforms_pdf["probability"].between(0, 1).all()
    assert area_under_curve(isoforms_pdf, "functional", "probability") >= 0.68


def test_isoform_prediction_uses_latest_valid_label(spark, awkward_study):
    labels_pdf = pd.read_parquet(f"{awkward_study}/isoform_labels.parquet")
    valid_pdf = labels_pdf[labels_pdf["functional"].isin([0, 1])].sort_values(
        ["labelled_at", "label_id"]
    )
    latest_labels = dict(zip(valid_pdf["transcript_id"], valid_pdf["functional"]))
    rows = collect_tuples(models.predict_functional_isoforms(spark, awkward_study))
    assert (
        len(rows)
        == evaluate_sql_definition(awkward_study, "transcript_scores").num_rows
    )
    assert all(
        label == latest_labels.get(transcript_id) and 0 <= p <= 1
        for _, _, transcript_id, label, p in rows
    )


def test_profile_clusters_are_compact_converged_and_deterministic(spark, small_study):
    peaks_df = Study(spark, small_study).tissue_peaks
    clusters_table = cluster_tissue_profiles(peaks_df).toArrow()
    assert_same_table(cluster_tissue_profiles(peaks_df.repartition(7)), clusters_table)

    reads_pdf = to_pandas(peaks_df).pivot(
        index=JUNCTION_COLUMNS, columns="tissue", values="unique_reads"
    )
    reads_pdf = reads_pdf[reads_pdf.sum(axis=1) >= 20].fillna(0).sort_index()
    profiles_pdf = reads_pdf.div(reads_pdf.sum(axis=1), axis=0)
    clusters_pdf = clusters_table.to_pandas().set_index(JUNCTION_COLUMNS).sort_index()
    assert clusters_pdf["total_reads"].equals(reads_pdf.sum(axis=1).astype(int))
    assert clusters_pdf["cluster_no"].between(0, 11).all()

    by_cluster = profiles_pdf.groupby(clusters_pdf["cluster_no"])
    distances = ((profiles_pdf - by_cluster.transform("mean")) ** 2).sum(axis=1)
    all_centroid_distances = (
        (profiles_pdf.to_numpy()[:, None] - by_cluster.mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert np.allclose(clusters_pdf["squared_distance"], distances)
    assert np.mean(all_centroid_distances.min(axis=1) >= distances - 1e-12) >= 0.95
    assert (
        distances.sum() <= ((profiles_pdf - profiles_pdf.mean()) ** 2).sum().sum() / 2
    )


def test_profile_clustering_is_invariant_to_read_depth(spark):
    profiles = {
        "even": {"": 10, "œs": 10},
        "single": {"": 20, "œs": 0},
        "too weak": {"œs": 6},
    }
    rows = [
        (profile_name, depth, 99, tissue, depth * reads)
        for profile_name, profile in profiles.items()
        for tissue, reads in profile.items()
        for depth in (1, 2, 3)
    ]
    actual = collect_tuples(cluster_tissue_profiles(make_df(spark, rows, TISSUE_PEAKS)))
    assert [row[0] for row in actual] == ["even"] * 3 + ["single"] * 3
    assert [row[4] for row in actual] in ([0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0])
    assert [row[5] for row in actual] == [0] * 6


def test_junction_usage_counts_reads_at_either_splice_site_once(spark, awkward_study):
    counts_pdf = evaluate_sql_definition(
        awkward_study, "sample_junction_counts"
    ).to_pandas()
    expected = []
    for seqname, start, end in counts_pdf.groupby(JUNCTION_COLUMNS).groups:
        contig_pdf = counts_pdf[counts_pdf["seqname"] == seqname]
        shares_start, shares_end = (
            contig_pdf["start_pos"] == start,
            contig_pdf["end_pos"] == end,
        )
        junction_reads, site_reads = (
            contig_pdf[mask].groupby("sample_id")["unique_reads"].sum()
            for mask in (shares_start & shares_end, shares_start | shares_end)
        )
        if (
            len(junction_reads) < 10
            and not (junction_reads / site_reads[site_reads >= 10] >= 0.1).any()
        ):
            continue
        for sample_id, reads in site_reads[site_reads >= 10].items():
            expected.append(
                (
                    sample_id,
                    seqname,
                    start,
                    end,
                    junction_reads.get(sample_id, 0),
                    reads,
                )
            )
    usage_df = outliers.compute_junction_usage(Study(spark, awkward_study).junctions)
    assert collect_tuples(usage_df) == sorted(expected)


@pytest.mark.parametrize(("n_samples", "batch_every"), [(40, 5), (15, 3)])
def test_injected_outliers_are_detected_despite_tissue_and_batch_effects(
    spark, tmp_path, n_samples, batch_every
):
    rng = np.random.default_rng(6)
    n_liver_samples, n_genes = n_samples // 2, 60
    usage = np.full((n_samples, n_genes), 0.6)
    usage[n_liver_samples:, :20] = 0.2
    usage[::batch_every, 20:50] += rng.choice([-0.22, 0.22], 30)
    usage[7, 52:] = 0.02
    depth = rng.integers(300, 900, usage.shape)
    # Overexpression alone does not change splicing, so these genes must not be flagged.
    depth[9, :10] *= 50
    inclusion_reads = rng.binomial(depth, usage)
    rows = [
        make_junction_row(
            f"R{sample}", ("1", 1000 * gene + 1, 1000 * gene + end), int(reads)
        )
        for (sample, gene), total in np.ndenumerate(depth)
        for end, reads in {
            100: inclusion_reads[sample, gene],
            300: total - inclusion_reads[sample, gene],
        }.items()
    ]
    sheet = make_sheet_rows(
        {f"R{n}": "liver" if n < n_liver_samples else "skin" for n in range(n_samples)}
    )
    study = Study(
        spark,
        write_study(tmp_path, star_junctions=rows + rows[:99], sample_sheet=sheet),
    )

    usage_tests_df = materialize(
        outliers.run_usage_tests(study.junctions, study.tissues)
    )
    flagged_df = (
        usage_tests_df.where("is_outlier")
        .selectExpr("sample_id", "start_pos div 1000")
        .distinct()
    )
    assert collect_tuples(flagged_df) == [("R7.1", gene) for gene in range(52, 60)]
    abnormal_df = outliers.flag_outlier_samples(usage_tests_df).where("is_abnormal")
    assert collect_tuples(abnormal_df, "sample_id", "n_outliers") == [("R7.1", 16)]


@pytest.mark.parametrize(
    "name", [n for n, q in QUERIES.items() if q.__module__ == models.__name__]
)
def test_model_queries_return_no_rows_for_empty_study(spark, empty_study, name):
    assert QUERIES[name](spark, empty_study).isEmpty()


def test_patient_screening_handles_inconsistent_naming_and_duplicates(spark):
    rng = np.random.default_rng(7)
    usage = np.full((24, 30), 0.6)
    usage[12:, :10], usage[3, 20] = 0.2, 0.05
    rows = [
        (
            f"P{n}",
            "liver" if n < 12 else "Skin" if n == 12 else "skin",
            "1" if n == 3 else "chr1",
        )
        + (1000 * gene + 1, 1000 * gene + end, int(reads))
        for (n, gene), inclusion_reads in np.ndenumerate(rng.binomial(500, usage))
        for end, reads in {100: inclusion_reads, 300: 500 - inclusion_reads}.items()
    ]
    outliers_df = outliers.screen_patients(
        make_df(spark, rows + rows[:50], PATIENT_JUNCTIONS)
    )
    assert collect_tuples(outliers_df, "sample_id", "seqname", "end_pos") == [
        ("P3", "chr1", 20100),
        ("P3", "chr1", 20300),
    ]


def make_patients_with_private_junction(spark, n_patients: int):
    rng = np.random.default_rng(8)
    rows = [
        (f"P{n}", "liver", "chr1", 1000 * gene + 1, 1000 * gene + end, int(reads))
        for (n, gene), inclusion_reads in np.ndenumerate(
            rng.binomial(500, 0.6, (n_patients, 30))
        )
        for end, reads in [(100, inclusion_reads), (300, 500 - inclusion_reads)]
    ]
    return make_df(
        spark, [*rows, ("P3", "liver", "chr1", 1, 700, 2000)], PATIENT_JUNCTIONS
    )


def test_patient_screening_reports_private_junction(spark):
    outliers_df = outliers.screen_patients(
        make_patients_with_private_junction(spark, 24)
    )
    assert collect_tuples(outliers_df, "sample_id", "end_pos") == [
        ("P3", 100),
        ("P3", 300),
        ("P3", 700),
    ]


def test_private_junction_has_zero_expected_usage(spark):
    outliers_df = outliers.screen_patients(
        make_patients_with_private_junction(spark, 24)
    )
    assert collect_tuples(outliers_df.where("end_pos = 700"), "expected_usage") == [
        (0.0,)
    ]


def test_samples_are_marked_untested_when_cohort_is_too_small(spark, caplog):
    junctions_df = make_patients_with_private_junction(spark, 9)
    assert outliers.screen_patients(junctions_df).isEmpty()
    assert "9 samples share too few splice sites" in caplog.text
    tissues_df = materialize(junctions_df.select("sample_id", "tissue").distinct())
    samples_df = outliers.flag_outlier_samples(
        outliers.run_usage_tests(junctions_df, tissues_df, 0), tissues_df
    )
    assert collect_tuples(samples_df, "n_tested", "is_abnormal") == [(0, None)] * 9


def test_latent_factor_removal_matches_exact_svd(spark):
    values = np.random.default_rng(0).normal(scale=0.1, size=(300, 150))
    rows = [
        (f"s{i:03}", "chr1", j, j + 99, float(x))
        for (i, j), x in np.ndenumerate(values)
    ]
    schema = "sample_id string, seqname string, start_pos bigint, end_pos bigint, deviation double"
    residuals = outliers._remove_latent_factors(
        make_df(spark, rows, schema), outliers.NUM_LATENT_FACTORS
    )
    residuals = to_pandas(residuals).pivot(
        index="sample_id", columns="start_pos", values="deviation"
    )

    clipped = values.clip(-outliers.FACTOR_CLIP, outliers.FACTOR_CLIP)
    left_vectors = np.linalg.svd(clipped)[0][:, : outliers.NUM_LATENT_FACTORS]
    leverage = (left_vectors**2).sum(axis=1, keepdims=True)
    explained = left_vectors @ left_vectors.T @ clipped - leverage * clipped
    expected = values - explained / (1 - np.minimum(leverage, outliers.MAX_LEVERAGE))
    assert np.abs(residuals.to_numpy() - expected).max() < 1e-5
