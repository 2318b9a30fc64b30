"""Additional transcript read support metrics: per tissue, depth-normalized and per sample."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.lists import fill_missing_indices
from splicemill.operators.samples import (
    aggregate_positive_counts,
    aggregate_sample_counts,
    with_reads_per_million,
)
from splicemill.operators.scoring import IS_CODING, filter_eligible_introns
from splicemill.plans.packing import pack, explode_packed_by
from splicemill.plans.salting import join_lookup
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import (
    materialize_lookup,
    index_distinct_values,
    partition_by,
)
from splicemill.plans.windows import (
    position_block_expr,
    top_per_group,
    with_group_totals,
)
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize, materialize_with_count

PANEL_SIZE = 10
PANEL_MIN_READS = 3

# Number of 64-bit words in the bootstrap bitmask, which has one bit per resampled cohort.
BOOTSTRAP_WORDS = 8
BOOTSTRAP_COHORTS = 64 * BOOTSTRAP_WORDS
BOOTSTRAP_SEED = 0


def score_transcripts_by_tissue(
    introns: DataFrame, peaks_by_tissue: DataFrame
) -> DataFrame:
    """Compute unrounded scores per transcript and tissue from the weakest eligible intron."""
    peaks_by_tissue = materialize(peaks_by_tissue)
    tissues, n_tissues = index_distinct_values(peaks_by_tissue, "tissue")
    sparse_profiles = (
        join_lookup(peaks_by_tissue, tissues, ["tissue"], JUNCTION_COLUMNS)
        .groupBy(*JUNCTION_COLUMNS)
        .agg(F.expr("collect_list(struct(place, unique_reads)) AS seen"))
    )
    dense_profile_expr = fill_missing_indices(
        "ifnull(seen, array())", n_tissues, unique_reads="0L"
    )
    transcript_aggs = {
        "reads": "sum(double(unique_reads))",
        "introns": "count(*)",
        "coding_reads": f"sum(IF({IS_CODING}, double(unique_reads), 0))",
        "coding_introns": f"count_if({IS_CODING})",
    }
    transcripts = (
        introns.join(sparse_profiles, JUNCTION_COLUMNS, "left")
        .selectExpr(*introns.columns, f"inline({dense_profile_expr})")
        .join(materialize_lookup(tissues), "place")
        .groupBy(*TRANSCRIPT_COLUMNS, "tissue")
        .agg(
            F.expr(
                f"min(struct(NOT {IS_CODING}, unique_reads, start_pos, end_pos)) AS weakest"
            ),
            *(F.expr(f"{sql} AS {name}") for name, sql in transcript_aggs.items()),
        )
    )
    gene_aggs = {f"gene_{name}": f"sum({name})" for name in transcript_aggs}
    with_gene_totals = with_group_totals(
        transcripts, [*GENE_COLUMNS, "tissue"], ["transcript_id"], **gene_aggs
    )
    return with_gene_totals.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "tissue",
        "weakest.start_pos",
        "weakest.end_pos",
        "weakest.unique_reads",
        "try_divide(weakest.unique_reads, gene_reads / gene_introns) AS rna2sj",
        "try_divide(weakest.unique_reads, try_divide(gene_coding_reads, gene_coding_introns)) "
        "AS rna2sj_cds",
    )


def compute_depth_normalized_scores(
    introns: DataFrame, observations: DataFrame
) -> DataFrame:
    """Score transcripts on reads per million, so that high-depth samples do not dominate peaks."""
    peaks = (
        with_reads_per_million(aggregate_positive_counts(observations))
        .groupBy(*JUNCTION_COLUMNS)
        .agg(F.expr("max(per_million) AS rate"))
    )
    transcripts = (
        introns.join(peaks, JUNCTION_COLUMNS, "left")
        .fillna(0, ["rate"])
        .groupBy(*TRANSCRIPT_COLUMNS)
        .agg(
            F.expr(
                f"coalesce(min(rate) FILTER (WHERE {IS_CODING}), min(rate)) AS weakest_rate"
            ),
            F.expr("sum(rate) AS rates"),
            F.expr("count(*) AS introns"),
        )
    )
    with_gene_totals = with_group_totals(
        transcripts,
        GENE_COLUMNS,
        ["transcript_id"],
        gene_rates="sum(rates)",
        gene_introns="sum(introns)",
    )
    return with_gene_totals.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "weakest_rate",
        "gene_rates / gene_introns AS gene_mean_rate",
    ).selectExpr("*", "try_divide(weakest_rate, gene_mean_rate) AS score")


def compute_full_chain_support(
    introns: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count samples with reads on all of a transcript's eligible introns, and find the best one."""
    counts = (
        partition_by(observations.filter("unique_reads >= 1"), JUNCTION_COLUMNS)
        .groupBy(*JUNCTION_COLUMNS, "sample_id", "tissue")
        .agg(F.expr("max(unique_reads) AS reads"))
    )
    chain_reads_expr = "IF(count(reads) = max(n_eligible), min(reads), NULL)"
    eligible_introns = filter_eligible_introns(introns).select(
        *TRANSCRIPT_COLUMNS, "start_pos", "end_pos", "n_eligible"
    )
    by_tissue = (
        explode_packed_by(
            eligible_introns.join(
                pack(counts, JUNCTION_COLUMNS), JUNCTION_COLUMNS, "left"
            ),
            GENE_COLUMNS,
        )
        .groupBy(*TRANSCRIPT_COLUMNS, "tissue", "sample_id")
        .agg(F.expr(f"{chain_reads_expr} AS chain_reads"))
        .groupBy(*TRANSCRIPT_COLUMNS, "tissue")
        .agg(
            F.expr("count(chain_reads) AS samples"),
            F.expr(
                "min(struct(-chain_reads AS negated, sample_id)) "
                "FILTER (WHERE chain_reads IS NOT NULL) AS best"
            ),
        )
    )
    return by_tissue.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("sum(samples) AS n_samples"),
        F.expr("count(best) AS n_tissues"),
        F.expr("ifnull(-min(best).negated, 0) AS best_reads"),
        F.expr("min(best).sample_id AS best_sample"),
    )


def leave_one_sample_out(introns: DataFrame, observations: DataFrame) -> DataFrame:
    """Find each transcript's worst-case reads with one sample removed, and the sample responsible.

    Removing a sample only affects junctions where it ranks first, which drop to the second-highest
    count. The top two counts per junction therefore cover every removal without rescoring.
    """
    top_two_counts = materialize_with_small_splits(
        top_per_group(
            aggregate_sample_counts(observations),
            JUNCTION_COLUMNS,
            "unique_reads DESC, sample_id",
            2,
        )
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr("max(IF(place = 1, sample_id, NULL)) AS leader"),
            F.expr("max(unique_reads) AS best"),
            F.expr("max(IF(place = 2, unique_reads, 0)) AS second"),
        )
    )
    by_top_sample = (
        filter_eligible_introns(introns)
        .join(top_two_counts, JUNCTION_COLUMNS, "left")
        .groupBy(*TRANSCRIPT_COLUMNS, "leader")
        .agg(
            F.expr("ifnull(min(best), 0) AS best"),
            F.expr("ifnull(min(second), 0) AS without"),
        )
    )
    scored = with_group_totals(
        by_top_sample, TRANSCRIPT_COLUMNS, ["leader"], unique_reads="min(best)"
    )
    critical_filter = "FILTER (WHERE without < unique_reads)"
    return scored.groupBy(*TRANSCRIPT_COLUMNS, "unique_reads").agg(
        F.expr("min(without) AS worst_reads"),
        F.expr(
            f"min_by(leader, struct(without, leader)) {critical_filter} AS critical_sample"
        ),
        F.expr(f"count(*) {critical_filter} AS n_critical"),
    )


def estimate_bootstrap_support(
    introns: DataFrame, observations: DataFrame
) -> DataFrame:
    """Estimate the probability that a transcript retains 80% of its reads in a resampled cohort.

    A cohort succeeds if, for every eligible intron, it includes a sample that meets this threshold.
    Each sample has a bitmask with one bit per cohort, so a bitwise OR over samples followed by a
    bitwise AND over introns evaluates all cohorts in one pass.
    """
    counts = materialize(
        materialize_with_small_splits(aggregate_sample_counts(observations))
    )
    peaks = counts.groupBy(*JUNCTION_COLUMNS).agg(F.expr("max(unique_reads) AS peak"))
    intron_thresholds = materialize(
        with_group_totals(
            filter_eligible_introns(introns).join(peaks, JUNCTION_COLUMNS, "left"),
            TRANSCRIPT_COLUMNS,
            salt_by=[position_block_expr("start_pos")],
            score="min(ifnull(peak, 0))",
        ).selectExpr(
            *TRANSCRIPT_COLUMNS,
            "start_pos",
            "end_pos",
            "score",
            "score - score div 5 AS needed",
        )
    )
    word_columns = [f"word_{i}" for i in range(BOOTSTRAP_WORDS)]
    threshold_key = [*JUNCTION_COLUMNS, "needed"]
    success_bitmasks = (
        intron_thresholds.filter("needed > 0")
        .selectExpr(*threshold_key)
        .distinct()
        .join(counts, JUNCTION_COLUMNS)
        .filter("unique_reads >= needed")
        .join(_build_cohort_bitmasks(counts, word_columns), "sample_id")
        .groupBy(*threshold_key)
        .agg(*(F.expr(f"bit_or({word}) AS {word}") for word in word_columns))
    )
    success_count = " + ".join(
        f"bit_count(bit_and(ifnull({word}, 0L)))" for word in word_columns
    )
    return (
        intron_thresholds.join(success_bitmasks, threshold_key, "left")
        .groupBy(*TRANSCRIPT_COLUMNS, "score")
        .agg(
            F.expr(
                f"IF(score = 0, 1, ({success_count}) / {BOOTSTRAP_COHORTS}) AS stability"
            )
        )
        .withColumnRenamed("score", "unique_reads")
    )


def select_minimal_sample_panel(
    introns: DataFrame, observations: DataFrame, max_samples: int = PANEL_SIZE
) -> DataFrame:
    """Greedily select up to ``max_samples`` samples that together cover the most coding introns.

    Each iteration runs one aggregation over the uncovered targets and collects a single row.
    """
    targets, n_targets = materialize_with_count(
        introns.filter(IS_CODING).selectExpr(*JUNCTION_COLUMNS).distinct()
    )
    # collect_set deduplicates samples, so each counts once per target even with duplicate rows.
    uncovered = materialize(
        observations.filter(f"unique_reads >= {PANEL_MIN_READS}")
        .join(targets, JUNCTION_COLUMNS, "left_semi")
        .groupBy(*JUNCTION_COLUMNS)
        .agg(F.expr("collect_set(sample_id) AS samples"))
        .select("samples")
    )
    panel_rows, n_covered = [], 0
    for rank in range(1, max_samples + 1):
        gains = (
            uncovered.selectExpr("explode(samples) AS sample_id")
            .groupBy("sample_id")
            .count()
        )
        best_row = gains.orderBy(F.desc("count"), "sample_id").first()
        if best_row is None:
            break
        sample_id, gain = best_row
        n_covered += gain
        panel_rows.append((rank, sample_id, gain, n_covered, n_covered / n_targets))
        uncovered = uncovered.filter(~F.array_contains("samples", sample_id))
    schema = pa.schema(
        {
            "pick_no": pa.int32(),
            "sample_id": pa.string(),
            "new_targets": pa.int64(),
            "covered_targets": pa.int64(),
            "covered_share": pa.float64(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in panel_rows], schema
    )
    return introns.sparkSession.createDataFrame(table)


def _build_cohort_bitmasks(counts: DataFrame, word_columns: list[str]) -> DataFrame:
    """Build a bitmask per sample, with a bit set for each resampled cohort that includes it.

    Each cohort draws ``n_samples`` times with replacement, hashing each draw to a sample index.
    """
    samples, n_samples = index_distinct_values(counts, "sample_id")
    sampled_index_expr = (
        f"int(pmod(xxhash64({BOOTSTRAP_SEED}, cohort, place), {n_samples})) AS place"
    )
    bitmask_aggs = [
        F.expr(
            f"bit_or(IF(cohort div 64 = {i}, shiftleft(1L, cohort % 64), 0)) AS {word}"
        )
        for i, word in enumerate(word_columns)
    ]
    bitmasks = (
        samples.selectExpr(
            "place", f"explode(sequence(0, {BOOTSTRAP_COHORTS - 1})) AS cohort"
        )
        .selectExpr("cohort", sampled_index_expr)
        .groupBy("place")
        .agg(*bitmask_aggs)
    )
    return materialize_lookup(samples.join(bitmasks, "place").drop("place"))
