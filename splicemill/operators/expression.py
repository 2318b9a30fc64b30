"""Junction and gene expression across samples and tissues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.lists import fill_missing_indices
from splicemill.functions.numeric import binomial_draw
from splicemill.operators.samples import (
    aggregate_positive_counts,
    compute_sample_depths,
    with_reads_per_million,
    with_tissue,
)
from splicemill.plans.packing import pack, explode_packed_by
from splicemill.plans.salting import join_lookup
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import materialize_lookup, index_distinct_values
from splicemill.plans.windows import top_per_group
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize

TOP_JUNCTIONS = 100

_SAMPLES_PER_JUNCTION = f"count(*) OVER (PARTITION BY {', '.join(JUNCTION_COLUMNS)})"


def build_count_matrix(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Return junction-by-sample counts in long format, with reads per million and ``n_samples``."""
    counts = aggregate_positive_counts(junctions).selectExpr(
        "*", f"{_SAMPLES_PER_JUNCTION} AS n_samples"
    )
    return with_tissue(with_reads_per_million(counts), tissues).select(
        "sample_id",
        *JUNCTION_COLUMNS,
        "tissue",
        "unique_reads",
        "per_million",
        "n_samples",
    )


def build_tissue_peak_matrix(peaks_by_tissue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each junction's tissue peaks as a zero-filled array, and each tissue's array index."""
    materialized_peaks = materialize(peaks_by_tissue)
    tissue_index, n_tissues = index_distinct_values(materialized_peaks, "tissue")
    dense_array = fill_missing_indices("seen", n_tissues, unique_reads="0L")
    matrix = (
        join_lookup(materialized_peaks, tissue_index, ["tissue"], JUNCTION_COLUMNS)
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr("collect_list(struct(place, unique_reads)) AS seen"),
            F.expr("count_if(unique_reads >= 1) AS n_tissues"),
        )
        .selectExpr(
            *JUNCTION_COLUMNS, f"{dense_array}.unique_reads AS peaks", "n_tissues"
        )
    )
    return matrix, tissue_index


def estimate_gene_expression(introns: DataFrame, junctions: DataFrame) -> DataFrame:
    """Estimate each gene's expression per sample as the mean reads on its distinct introns."""
    gene_junctions = materialize(
        introns.selectExpr(*GENE_COLUMNS, "start_pos", "end_pos").distinct()
    )
    junctions_per_gene = gene_junctions.groupBy(*GENE_COLUMNS).agg(
        F.expr("count(*) AS n_junctions")
    )
    packed_counts = pack(aggregate_positive_counts(junctions), JUNCTION_COLUMNS)
    gene_means = (
        explode_packed_by(
            packed_counts.join(gene_junctions, JUNCTION_COLUMNS), GENE_COLUMNS
        )
        .groupBy(*GENE_COLUMNS, "sample_id")
        .agg(F.expr("sum(unique_reads) AS total_reads"))
        .join(junctions_per_gene, GENE_COLUMNS)
        .selectExpr("* EXCEPT (n_junctions)", "total_reads / n_junctions AS mean_reads")
    )
    gene_means = materialize(materialize_with_small_splits(gene_means))
    sample_totals = materialize_lookup(
        gene_means.groupBy("sample_id").agg(F.expr("sum(mean_reads) AS all_genes"))
    )
    return gene_means.join(sample_totals, "sample_id").selectExpr(
        *gene_means.columns, "mean_reads * 1e6 / all_genes AS per_million"
    )


def compute_tissue_specificity(peaks_by_tissue: DataFrame) -> DataFrame:
    """Compute the tissue-specificity index tau for each junction with at least one read.

    Tau is 1 if all reads come from one tissue and 0 if all tissues have the same peak.
    """
    peaks_by_tissue = materialize(peaks_by_tissue)
    n_tissues = peaks_by_tissue.select("tissue").distinct().count()
    normalized_sum = "sum(log1p(unique_reads)) / max(log1p(unique_reads))"
    is_uniform = f"count(*) = {n_tissues} AND min(unique_reads) = max(unique_reads)"
    tau_numerator = f"IF({is_uniform}, 0, {n_tissues} - {normalized_sum})"
    return (
        peaks_by_tissue.filter("unique_reads >= 1")
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr(f"try_divide({tau_numerator}, {n_tissues - 1}) AS tau"),
            F.expr("min(struct(-unique_reads, tissue)).tissue AS top_tissue"),
            F.expr("max(unique_reads) AS top_reads"),
            F.expr("count(*) AS n_tissues"),
        )
    )


def rank_top_junctions(
    peaks_by_tissue: DataFrame, introns: DataFrame, top_n: int = TOP_JUNCTIONS
) -> DataFrame:
    """Rank each tissue's top junctions by read count, with the genes that have them as an intron."""
    order_by = f"unique_reads DESC, {', '.join(JUNCTION_COLUMNS)}"
    return (
        top_per_group(peaks_by_tissue, ["tissue"], order_by, top_n)
        .join(
            introns.selectExpr(*JUNCTION_COLUMNS, "gene_id").distinct(),
            JUNCTION_COLUMNS,
            "left",
        )
        .groupBy(
            "tissue",
            F.expr("place AS junction_rank"),
            *JUNCTION_COLUMNS,
            "unique_reads",
        )
        .agg(F.expr("sort_array(collect_list(gene_id)) AS gene_ids"))
    )


def downsample_reads(junctions: DataFrame, seed: int = 0) -> DataFrame:
    """Downsample each sample above the median depth to that depth using binomial thinning.

    Each draw depends only on the seed, sample and junction, so results are deterministic across
    reruns and task retries.
    """
    counts = materialize(
        materialize_with_small_splits(aggregate_positive_counts(junctions))
    )
    depths = materialize(compute_sample_depths(counts))
    median_depth = depths.selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY depth)"
    ).scalar()
    sampling_rates = materialize_lookup(
        depths.select(
            "sample_id",
            F.least(median_depth / F.col("depth"), F.lit(1)).alias("keep_rate"),
        )
    )
    return (
        counts.join(sampling_rates, "sample_id")
        .selectExpr(
            "*", f"xxhash64({seed:d}, sample_id, {', '.join(JUNCTION_COLUMNS)}) AS seed"
        )
        .selectExpr(
            "* EXCEPT (seed)",
            f"{binomial_draw('unique_reads', 'keep_rate', 'seed')} AS kept_reads",
        )
    )
