"""Cluster junctions and transcripts using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.peaks import unfiltered_peaks
from splicemill.plans.components import label_connected_components
from splicemill.plans.windows import position_block_expr, with_group_totals
from splicemill.schemas import JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize


def cluster_introns(junctions: DataFrame) -> DataFrame:
    """Cluster junctions with at least one unique read by shared start or end positions.

    Junctions with the same start always share a cluster, so the graph uses start positions as
    nodes and shared end positions as edges.
    """
    peaks = materialize(
        unfiltered_peaks(junctions.filter("unique_reads >= 1"))
    ).selectExpr("*", "struct(seqname, start_pos) AS node")
    labelled_peaks = peaks.join(
        label_connected_components(peaks, ["seqname", "end_pos"]), "node", "left"
    )
    clusters = with_group_totals(
        labelled_peaks.selectExpr(
            *JUNCTION_COLUMNS,
            "peak_reads",
            "ifnull(component.start_pos, start_pos) AS cluster_start",
        ),
        ["seqname", "cluster_start"],
        salt_by=[position_block_expr("start_pos"), position_block_expr("end_pos")],
        cluster_end="min(IF(start_pos = cluster_start, end_pos, NULL))",
        cluster_size="sum(1)",
        cluster_reads="sum(double(peak_reads))",
    )
    return clusters.selectExpr(
        *JUNCTION_COLUMNS,
        "cluster_start",
        "cluster_end",
        "cluster_size",
        "peak_reads",
        "peak_reads / cluster_reads AS read_share",
    )


def group_transcripts_into_loci(introns: DataFrame) -> DataFrame:
    """Group transcripts that share introns into loci, each labelled by its minimum transcript key."""
    transcript_introns = materialize(
        introns.selectExpr(
            *JUNCTION_COLUMNS, f"struct({', '.join(TRANSCRIPT_COLUMNS)}) AS node"
        )
    )
    transcripts = materialize(
        transcript_introns.select("node")
        .distinct()
        .join(
            label_connected_components(transcript_introns, JUNCTION_COLUMNS),
            "node",
            "left",
        )
        .selectExpr("node.*", "ifnull(component, node) AS locus")
    )
    locus_sizes = transcripts.groupBy("locus").agg(
        F.expr("count(*) AS n_transcripts"),
        F.expr("count(DISTINCT gene_id) AS n_genes"),
    )
    return transcripts.join(materialize(locus_sizes), "locus").selectExpr(
        *TRANSCRIPT_COLUMNS,
        "locus.gene_id AS locus_gene_id",
        "locus.transcript_id AS locus_transcript_id",
        "n_transcripts",
        "n_genes",
    )
