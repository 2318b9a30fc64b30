"""Scalability tests for whole-cohort and annotation steps: shuffles, materialization and task size."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from splicemill.jobs.annotate import derive_exons_from_lines
from splicemill.jobs.withdrawal import StoredCohort, withdraw_samples
from splicemill.learning import outliers
from splicemill.operators.assembly import assemble_novel_isoforms
from splicemill.operators.audits import find_unknown_sequence_names
from splicemill.operators.differential import with_q_values
from splicemill.operators.expression import (
    build_count_matrix,
    downsample_reads,
    estimate_gene_expression,
)
from splicemill.operators.features import refseq_features
from splicemill.operators.peaks import tissue_peaks
from splicemill.operators.pruning import assign_pruning_outcomes
from splicemill.operators.quality import (
    compute_sample_correlations,
    suspect_sample_labels,
)
from splicemill.operators.splicing import sum_reads_by_tissue
from splicemill.operators.support import (
    estimate_bootstrap_support,
    compute_full_chain_support,
    leave_one_sample_out,
)
from splicemill.plans.sizing import SMALL_INPUT_SETTING, estimate_input_bytes
from splicemill.queries.catalog import QUERIES
from splicemill.queries.study import Study
from splicemill.schemas import GFF_LINES, INTRONS, STAR_JUNCTIONS
from splicemill.sources.gff3 import parse_records
from splicemill.sources.tsv import read_tsv_records
from splicemill.storage import parquet
from splicemill.storage.exports import write_tsv
from tests.comparing import assert_same_table, sum_scan_metric, collect_tuples
from tests.made_up import make_df, make_junction_row, make_sheet_rows, write_study

N_SAMPLES, N_GENES = 24, 30
N_CELLS = N_SAMPLES * N_GENES * 2


@pytest.fixture
def session(spark):
    """Create a session with static plans that treats the cohort as large and the sample sheet as small."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "6000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def study(session, tmp_path) -> Study:
    """Build a synthetic cohort in which every sample has reads for two competing junctions per gene."""
    rng = np.random.default_rng(3)
    rows = [
        make_junction_row(
            f"R{n}", ("1", 1000 * gene + 101, 1000 * gene + end), int(reads)
        )
        for (n, gene), inclusion_reads in np.ndenumerate(
            rng.integers(1, 9000, (N_SAMPLES, N_GENES))
        )
        for end, reads in [(200, inclusion_reads), (400, 9000 - inclusion_reads)]
    ]
    sheet = make_sheet_rows({f"R{n}": f"tissue{n % 6}" for n in range(N_SAMPLES)})
    return Study(
        session, write_study(tmp_path, star_junctions=rows, sample_sheet=sheet)
    )


@pytest.fixture
def stored(monkeypatch) -> list[dict]:
    """Record plan metrics for every DataFrame written by `parquet.save` during a test."""
    plan_metrics, original_save = [], parquet.save

    def spy_save(df: DataFrame, path: str, **options: str) -> DataFrame:
        saved_df = original_save(df, path, **options)
        plan_metrics.extend(collect_plan_metrics(df))
        return saved_df

    monkeypatch.setattr(parquet, "save", spy_save)
    return plan_metrics


def collect_plan_metrics(df: DataFrame) -> list[dict]:
    """Execute the physical plan and return metrics for each shuffle, join and Python node."""

    def walk(node) -> Iterator[dict]:
        name, children = node.nodeName(), node.children()
        if name == "Exchange" or "Join" in name or "Python" in name:
            metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
            yield {
                "name": name,
                "columns": list(node.schema().fieldNames()),
                "rows": 0 if "Python" in name else node.metrics().apply(metric).value(),
                "tasks": node.outputPartitioning().numPartitions(),
                "senders": node.numMappers() if name == "Exchange" else 0,
            }
        for n in range(children.size()):
            yield from walk(children.apply(n))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk(execution.executedPlan()))


def filter_shuffles(plan_metrics: list[dict], least: int = N_CELLS) -> list[dict]:
    return [
        node
        for node in plan_metrics
        if node["name"] == "Exchange" and node["rows"] >= least
    ]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows on every read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_junction_usage_shuffles_full_counts_only_once(study, stored):
    usage = outliers.compute_junction_usage(study.junctions)
    assert len(filter_shuffles(collect_plan_metrics(usage) + stored)) == 1
    assert usage.count() == N_CELLS


def test_q_values_shuffle_only_candidate_p_values(session, stored):
    rng = np.random.default_rng(4)
    p_values = np.sort(np.append(np.sqrt(rng.random(3000)), rng.random(30) * 1e-6))
    p_values_df = make_df(
        session, [("a", float(p)) for p in p_values], "family string, p_value double"
    )
    session.conf.unset(SMALL_INPUT_SETTING)
    result_df = with_q_values(p_values_df, "family")
    assert not filter_shuffles(
        collect_plan_metrics(result_df) + stored, least=len(p_values) // 2
    )
    adjusted = p_values * len(p_values) / np.arange(1, len(p_values) + 1)
    expected = np.minimum.accumulate(adjusted[::-1])[::-1]
    assert [
        q for _, q in collect_tuples(result_df, "p_value", "q_value")
    ] == expected.tolist()


def test_screening_materializes_p_values_only_once(study, monkeypatch):
    saved_dfs, original_save = [], parquet.save
    monkeypatch.setattr(
        parquet,
        "save",
        lambda df, path: saved_dfs.append(df) or original_save(df, path),
    )
    outliers.screen_patients(study.observations)
    assert sum("p_value" in df.columns for df in saved_dfs) == 1


def test_pruning_shuffles_all_records_once_without_line_text(session, stored):
    # Synthetic records: ten transcripts with sixty exons each. The first transcript has no reads.
    attributes = [
        f"ID=e{t}.{n};Parent=t{t}" if n else f"ID=t{t};transcript_id=t{t}"
        for t in range(10)
        for n in range(61)
    ]
    lines = [
        (n, "g1", "f", f"1\t.\tx\t1\t9\t.\t+\t.\t{text}")
        for n, text in enumerate(attributes)
    ]
    scores = make_df(
        session,
        [("g1", "1", "g", f"t{t}", t, 1.0) for t in range(10)],
        "annotation_version string, seqname string, gene_id string, transcript_id string, "
        "unique_reads bigint, rna2sj_cds double",
    )
    session.conf.unset(SMALL_INPUT_SETTING)
    result_df = assign_pruning_outcomes(
        parse_records(make_df(session, lines, GFF_LINES)), scores
    )
    (full_shuffle,) = filter_shuffles(
        collect_plan_metrics(result_df) + stored, least=600
    )
    assert "line_text" not in full_shuffle["columns"]
    counts = collect_tuples(result_df.groupBy("outcome").count())
    assert counts == [("descendant", 60), ("kept", 549), ("unsupported", 1)]


def gff_lines(session, version: str, records: list[tuple[str, str]]) -> DataFrame:
    """Build synthetic GFF lines at a single locus from (feature type, attributes) pairs."""
    lines = [
        f"1\t.\t{feature_type}\t1\t9\t.\t+\t.\t{attributes}"
        for feature_type, attributes in records
    ]
    return make_df(
        session, [(n, version, "f", line) for n, line in enumerate(lines)], GFF_LINES
    )


def test_parent_lookup_includes_only_referenced_records(session, stored):
    records = [
        ("gene", "ID=g;gene=first"),
        ("gene", "ID=g;gene=repeated"),
        ("mRNA", "ID=t;Parent=g,other;transcript_id=T"),
        ("exon", "ID=e;Parent=t"),
        ("CDS", "Parent=e,e,nowhere"),
        ("exon", "."),
        *(("exon", f"ID=leaf{n};Parent=t") for n in range(100)),
    ]
    result_df = refseq_features(parse_records(gff_lines(session, "r1", records)))
    assert max(node["rows"] for node in stored if "Join" in node["name"]) == 3
    assert collect_tuples(
        result_df, "line_id", "parent_id", "gene_name", "transcript_id"
    ) == [
        (3, "t", "first", "T"),
        (4, "e", None, "T"),
        (4, "nowhere", None, None),
        *((n, "t", "first", "T") for n in range(6, 106)),
    ]


def test_exon_and_cds_matching_avoids_redundant_scans(session):
    session.conf.unset(SMALL_INPUT_SETTING)
    common_attrs = "gene_id=G;gene_type=protein_coding;exon_number=1"
    records = [
        ("exon", f"{common_attrs};transcript_id=T{n};exon_id=E") for n in range(50)
    ] * 2
    records += [
        ("CDS", f"{common_attrs};transcript_id=T{n};exon_id=E") for n in range(20)
    ]
    records += [("CDS", f"{common_attrs};transcript_id=T49"), ("exon", common_attrs)]
    exons = derive_exons_from_lines(gff_lines(session, "g1", records), "g1")
    assert sum_scan_metric(exons, "numOutputRows") <= 2 * len(records)
    assert collect_tuples(exons.groupBy("cds_coverage").count()) == [
        ("full", 21),
        ("none", 29),
    ]
    assert derive_exons_from_lines(
        gff_lines(session, "g1", [("gene", "ID=G")]), "g1"
    ).isEmpty()


def test_distinguishes_pruned_ids_from_unknown_ids_without_join(session, stored):
    attributes = ["ID=t;transcript_id=T"] * 2 + [
        "Parent=t,nowhere",
        "Parent=nowhere",
        ".",
    ]
    records = parse_records(
        gff_lines(session, "g1", [("x", text) for text in attributes])
    )
    scores = session.sql(
        """SELECT 'g1' AS annotation_version, '1' AS seqname, 'G' AS gene_id, 'T' AS transcript_id,
                  0L AS unique_reads, 0D AS rna2sj_cds"""
    )
    result_df = assign_pruning_outcomes(records, scores)
    assert not [node for node in stored if node["columns"][2:] == ["id", "fell"]]
    assert collect_tuples(result_df, "line_id", "outcome", "parents") == [
        (0, "unsupported", None),
        (1, "unsupported", None),
        (2, "descendant", None),
        (3, "kept", ["nowhere"]),
        (4, "kept", []),
    ]


def test_withdrawal_scans_only_counts_of_affected_tissues(
    session, tmp_path, monkeypatch
):
    # Synthetic counts, sized so that each of the six tissues spans several Parquet pages.
    observations = session.range(60_000).selectExpr(
        "concat('R', id % 12) AS sample_id",
        "'1' AS seqname",
        "id DIV 12 AS start_pos",
        "9000L AS end_pos",
        "concat('tissue', id % 6) AS tissue",
        "id % 7 AS unique_reads",
    )
    session.conf.set(SMALL_INPUT_SETTING, 2**20)
    cohort = StoredCohort(session, str(tmp_path))
    cohort.create(
        parquet.load(session, INTRONS), parquet.materialize(observations.coalesce(1))
    )
    scanned_row_counts = []

    def spy_tissue_peaks(counts: DataFrame) -> DataFrame:
        scanned_row_counts.append(sum_scan_metric(counts, "numOutputRows"))
        return tissue_peaks(counts)

    monkeypatch.setattr("splicemill.jobs.withdrawal.tissue_peaks", spy_tissue_peaks)
    withdraw_samples(session, cohort.root, ["R2"])
    assert 0 < sum(scanned_row_counts) < 30_000
    assert_same_table(
        cohort.tissue_peaks(), tissue_peaks(observations.filter("sample_id <> 'R2'"))
    )


def test_label_check_does_not_replicate_counts_per_tissue(study, stored):
    result_df = QUERIES["suspect_sample_labels"](study.spark, study.folder)
    assert (
        max(node["rows"] for node in collect_plan_metrics(result_df) + stored)
        < 2 * N_CELLS
    )
    assert (
        result_df.filter("own_mean IS NOT NULL AND other_mean IS NOT NULL").count()
        == N_SAMPLES
    )


def assert_tasks_scale_with_input(
    study: Study, query_name: str, stored: list[dict]
) -> None:
    """Assert that full-cohort shuffles use a task per 500 input bytes, not the session default of three."""
    study.spark.conf.set("spark.splicemill.taskInputBytes", "500")
    plan_metrics = (
        collect_plan_metrics(QUERIES[query_name](study.spark, study.folder)) + stored
    )
    full_shuffles = [
        node for node in filter_shuffles(plan_metrics) if "start_pos" in node["columns"]
    ]
    assert full_shuffles and all(
        node["tasks"] >= estimate_input_bytes(study.junctions) / 500
        for node in full_shuffles
    )


def test_novel_junction_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "unmodelled_junctions", stored)


def with_genes(study: Study) -> Study:
    """Add a three-exon gene at each locus, plus ten times as many genes with no reads."""
    study.features = parquet.materialize(
        study.spark.range(33 * N_GENES).selectExpr(
            "'1' AS seqname",
            "'exon' AS feature_type",
            "1000 * (id div 3) + 200 * (id % 3) + 1 AS start_pos",
            "1000 * (id div 3) + 200 * (id % 3) + 100 AS end_pos",
            "'+' AS strand",
            "concat('g', id div 3) AS gene_id",
            "'name' AS gene_name",
            "'protein_coding' AS gene_type",
            "concat('t', id div 3) AS transcript_id",
            "concat('e', id) AS exon_id",
            "int(id % 3 + 1) AS exon_number",
        )
    )
    return study


def test_exon_flanks_are_fully_shuffled_at_most_once(study, stored):
    models, _ = assemble_novel_isoforms(
        with_genes(study).exons, study.junctions, study.tissues
    )
    large_shuffles = filter_shuffles(stored, least=10 * N_GENES)
    assert (
        sum(bool({"flank", "other"} & set(node["columns"])) for node in large_shuffles)
        <= 1
    )
    assert collect_tuples(models, "event") == [("exon_skipping",)] * N_GENES


def test_gene_expression_packs_counts_before_shuffling_by_gene(study, stored):
    result_df = estimate_gene_expression(with_genes(study).introns, study.junctions)
    sample_shuffles = [
        node
        for node in filter_shuffles(stored, 3 * N_GENES)
        if "sample_id" in node["columns"]
    ]
    assert not [node for node in sample_shuffles if "gene_id" in node["columns"]]
    assert result_df.count() == N_SAMPLES * N_GENES


def test_chain_support_packs_counts_before_shuffling_by_transcript(study):
    result_df = compute_full_chain_support(
        with_genes(study).introns, study.observations
    )
    sample_shuffles = [
        node
        for node in filter_shuffles(collect_plan_metrics(result_df), 0)
        if "sample_id" in node["columns"]
    ]
    shuffled_row_counts = [
        node["rows"] for node in sample_shuffles if "transcript_id" in node["columns"]
    ]
    assert shuffled_row_counts == [study.introns.count()]


def test_sample_quality_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "sample_quality_metrics", stored)


def test_tissue_peak_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "tissue_peaks", stored)


def test_tsv_record_numbering_tasks_scale_with_input(study, tmp_path):
    study.spark.conf.set("spark.splicemill.taskInputBytes", "2000")
    write_tsv(study.junctions, str(tmp_path / "export"), ["sample_id", "end_pos"])
    records = read_tsv_records(study.spark, str(tmp_path / "export"))
    (full_shuffle,) = filter_shuffles(collect_plan_metrics(records))
    assert full_shuffle["tasks"] > int(
        study.spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_tuples(records, "row_no") == [(n + 1,) for n in range(N_CELLS)]


def test_downsampling_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "downsample_reads", stored)


@pytest.mark.parametrize("widest", [0, N_SAMPLES])
def test_principal_components_match_svd_with_and_without_condensing(
    study, monkeypatch, widest
):
    monkeypatch.setattr("splicemill.plans.axes.MAX_CONDENSED_SAMPLES", widest)
    result_df = QUERIES["sample_principal_components"](study.spark, study.folder)
    counts = collect_tuples(study.junctions, "sample_id", "end_pos", "unique_reads")
    reads = np.array([row[-1] for row in counts]).reshape(N_SAMPLES, -1)
    log_cpm = np.log2(1 + reads * 1e6 / reads.sum(axis=1, keepdims=True))
    left_vectors, singular_values, _ = np.linalg.svd(
        log_cpm - log_cpm.mean(axis=0), full_matrices=False
    )
    scores = [
        row[-1] for row in collect_tuples(result_df, "sample_id", "component", "score")
    ]
    assert np.allclose(
        np.abs(scores), np.abs(left_vectors * singular_values)[:, :3].ravel()
    )


def test_count_matrix_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "sample_junction_counts", stored)


def test_junction_credibility_tasks_scale_with_input(study, stored):
    assert_tasks_scale_with_input(study, "junction_credibility", stored)


READ_COUNT_QUERIES = {
    "thinning": lambda study: downsample_reads(study.junctions),
    "matrix": lambda study: build_count_matrix(study.junctions, study.tissues),
    "genes": lambda study: estimate_gene_expression(study.introns, study.junctions),
    "tissues": lambda study: sum_reads_by_tissue(study.junctions, study.tissues),
    "usage": lambda study: outliers.compute_junction_usage(study.junctions),
    "correlations": lambda study: compute_sample_correlations(study.junctions),
    "labels": lambda study: suspect_sample_labels(study.junctions, study.tissues),
    "withdrawal": lambda study: leave_one_sample_out(study.introns, study.junctions),
    "bootstrap": lambda study: estimate_bootstrap_support(
        study.introns, study.junctions
    ),
    "names": lambda study: find_unknown_sequence_names(
        study.junctions, study.features.limit(0)
    ),
}


@pytest.mark.parametrize("use", READ_COUNT_QUERIES)
def test_counts_use_small_input_splits_with_many_shuffle_partitions(study, stored, use):
    expected = READ_COUNT_QUERIES[use](with_genes(study)).toArrow()
    study.spark.conf.set(
        "spark.splicemill.taskInputBytes", estimate_input_bytes(study.junctions) // 201
    )
    result_df = READ_COUNT_QUERIES[use](study)
    shuffle = next(
        node
        for node in filter_shuffles(stored + collect_plan_metrics(result_df))
        if node["tasks"] > 200
    )
    assert shuffle["senders"] >= shuffle["tasks"] / 4
    assert_same_table(result_df, expected)


@pytest.mark.parametrize("chosen", [None, "64m"])
def test_downsampling_restores_max_partition_bytes_on_failure(
    study, monkeypatch, chosen
):
    def fail_on_save(df: DataFrame, path: str) -> DataFrame:
        raise OSError(f"splits of {conf.get(conf_key)} bytes")

    conf = study.spark.conf
    conf_key = "spark.sql.files.maxPartitionBytes"
    conf.set("spark.splicemill.taskInputBytes", "10")
    if chosen:
        conf.set(conf_key, chosen)
    monkeypatch.setattr(parquet, "save", fail_on_save)
    with pytest.raises(OSError, match="splits of 30 bytes"):
        downsample_reads(study.junctions)
    assert conf.get(conf_key, None) == chosen
