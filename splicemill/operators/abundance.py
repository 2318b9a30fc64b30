"""Estimate transcript abundance by allocating each junction's reads among its transcripts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.grouping import batch_groups
from splicemill.plans.windows import position_block_expr, with_group_totals
from splicemill.schemas import GENE_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize

EM_ITERATIONS = 50

_GENE_JUNCTION_KEY = [*GENE_COLUMNS, "start_pos", "end_pos"]
_ABUNDANCE_SCHEMA = (
    "seqname string, gene_id string, transcript_id string, abundance double"
)


def estimate_isoform_abundance(
    intron_reads: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Run expectation-maximisation (EM) per gene, starting from uniform abundances.

    Each iteration allocates a junction's reads in proportion to the current abundances, then sets
    each transcript's abundance to its mean allocated reads per intron. Most genes are batched and
    processed within a task; genes too large for one task run the same algorithm as Spark jobs.
    """
    batched_genes, oversized_genes = batch_groups(
        intron_reads.selectExpr(*_GENE_JUNCTION_KEY, "transcript_id", "unique_reads"),
        GENE_COLUMNS,
        ["transcript_id", position_block_expr("start_pos")],
    )
    abundances = _run_em_local(batched_genes, iterations)
    if oversized_genes is not None:
        abundances = abundances.union(_run_em_distributed(oversized_genes, iterations))
    with_gene_totals = with_group_totals(
        abundances, GENE_COLUMNS, ["transcript_id"], gene_total="sum(abundance)"
    )
    return with_gene_totals.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "abundance",
        "try_divide(abundance, gene_total) AS gene_share"
    )


def _run_em_local(batched_genes: DataFrame, iterations: int) -> DataFrame:
    def run_em(introns: pd.DataFrame) -> pd.DataFrame:
        transcript_idx = (
            introns.groupby(TRANSCRIPT_COLUMNS, sort=False).ngroup().to_numpy()
        )
        junction_idx = (
            introns.groupby(_GENE_JUNCTION_KEY, sort=False).ngroup().to_numpy()
        )
        reads = introns["unique_reads"].to_numpy(float)
        n_introns = np.bincount(transcript_idx)
        abundance = np.ones(len(n_introns))
        for _ in range(iterations):
            weights = abundance[transcript_idx]
            junction_totals = np.bincount(junction_idx, weights)[junction_idx]
            read_fractions = np.divide(
                weights,
                junction_totals,
                out=np.zeros_like(weights),
                where=junction_totals > 0,
            )
            abundance = np.bincount(transcript_idx, reads * read_fractions) / n_introns
        return introns[TRANSCRIPT_COLUMNS].drop_duplicates().assign(abundance=abundance)

    return batched_genes.groupBy("batch").applyInPandas(run_em, _ABUNDANCE_SCHEMA)


def _run_em_distributed(introns: DataFrame, iterations: int) -> DataFrame:
    estimates = introns.withColumn("abundance", F.lit(1.0))
    for _ in range(iterations):
        with_junction_totals = with_group_totals(
            estimates,
            _GENE_JUNCTION_KEY,
            ["transcript_id"],
            all_claims="sum(abundance)",
        )
        with_allocated_reads = with_group_totals(
            with_junction_totals,
            TRANSCRIPT_COLUMNS,
            [position_block_expr("start_pos")],
            received="sum(unique_reads * try_divide(abundance, all_claims))",
            n_introns="sum(1)",
        )
        estimates = materialize(
            with_allocated_reads.selectExpr(
                *introns.columns, "received / n_introns AS abundance"
            )
        )
    return estimates.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("max(abundance) AS abundance")
    )
