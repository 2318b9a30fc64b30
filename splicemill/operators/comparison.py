"""Compare annotation versions, and map transcripts between GENCODE and RefSeq."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.text import strip_id_version
from splicemill.operators.scoring import IS_CODING
from splicemill.plans.windows import (
    first_per_group,
    position_block_expr,
    with_group_totals,
    with_running_aggregates,
)
from splicemill.schemas import JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize

# Minimum Jaccard similarity of two transcripts' intron sets, as a percentage.
MIN_SIMILARITY_PERCENT = 60

_STABLE_ID_KEY = ["seqname", "stable_id"]
_DIALECTS = ("gencode", "refseq")
_TRANSCRIPT_PAIR_KEY = [
    "seqname",
    "gencode_gene_id",
    "gencode_transcript_id",
    "refseq_gene_id",
    "refseq_transcript_id",
]


def release_changes(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Return transcripts whose structure differs between two complete exon and intron tables.

    ``change_kind`` is 'added', 'removed', 'introns' or 'exons'. Transcripts are matched by
    unversioned ID, so changes to names, gene IDs or version suffixes are ignored.
    """
    structure_columns = [
        "feature_type",
        "start_pos",
        "end_pos",
        "start_cds",
        "end_cds",
        "exon_class",
    ]
    feature_presence = (
        old_features.selectExpr("*", "false AS is_new")
        .unionByName(new_features.selectExpr("*", "true AS is_new"))
        .selectExpr(
            "*",
            f"{strip_id_version('transcript_id')} AS stable_id",
            "IF(feature_type = 'exon', cds_coverage, NULL) AS exon_class",
        )
        .groupBy(*_STABLE_ID_KEY, *structure_columns)
        .agg(
            F.expr("bool_or(NOT is_new) AS in_old"), F.expr("bool_or(is_new) AS in_new")
        )
    )
    introns_gained = "count_if(feature_type = 'intron' AND NOT in_old)"
    introns_lost = "count_if(feature_type = 'intron' AND NOT in_new)"
    change_kind = f"""CASE WHEN NOT bool_or(in_old) THEN 'added'
                    WHEN NOT bool_or(in_new) THEN 'removed'
                    WHEN {introns_gained} + {introns_lost} > 0 THEN 'introns'
                    WHEN bool_or(in_old <> in_new) THEN 'exons' END"""
    return (
        feature_presence.groupBy(*_STABLE_ID_KEY)
        .agg(
            F.expr(f"{change_kind} AS change_kind"),
            F.expr(f"{introns_gained} AS introns_gained"),
            F.expr(f"{introns_lost} AS introns_lost"),
        )
        .filter("change_kind IS NOT NULL")
    )


def compute_score_drift(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return transcripts whose score differs between two annotation versions.

    ``cause`` is 'junction' if a different intron is now the weakest, otherwise 'gene_mean'.
    """

    def prepare_scores(scores: DataFrame, prefix: str) -> DataFrame:
        keyed_scores = scores.selectExpr(
            "*", f"{strip_id_version('transcript_id')} AS stable_id"
        )
        return first_per_group(
            keyed_scores, _STABLE_ID_KEY, "gene_id, transcript_id"
        ).selectExpr(
            *_STABLE_ID_KEY,
            f"unique_reads AS {prefix}_reads",
            f"rna2sj_cds AS {prefix}_rna2sj_cds",
            f"struct(start_pos, end_pos) AS {prefix}_intron",
        )

    return (
        prepare_scores(old_scores, "old")
        .join(prepare_scores(new_scores, "new"), _STABLE_ID_KEY)
        .filter(
            "old_reads <> new_reads OR old_rna2sj_cds IS DISTINCT FROM new_rna2sj_cds"
        )
        .selectExpr(
            *_STABLE_ID_KEY,
            "old_reads",
            "new_reads",
            "old_rna2sj_cds",
            "new_rna2sj_cds",
            "IF(old_intron = new_intron, 'gene_mean', 'junction') AS cause",
        )
    )


def match_transcripts(
    gencode_introns: DataFrame, refseq_introns: DataFrame
) -> DataFrame:
    """Match GENCODE and RefSeq transcripts with identical introns or identical coding introns."""

    def hash_intron_chains(introns: DataFrame, dialect: str) -> DataFrame:
        chains = introns.groupBy(*TRANSCRIPT_COLUMNS).agg(
            F.expr(f"{_intron_chain_hash_expr()} AS whole"),
            F.expr(f"{_intron_chain_hash_expr(IS_CODING)} AS coding"),
        )
        return chains.selectExpr(
            "seqname",
            f"gene_id AS {dialect}_gene_id",
            f"transcript_id AS {dialect}_transcript_id",
            f"whole AS {dialect}_whole",
            "stack(2, 'all_introns', whole, 'coding_introns', coding) AS (match_kind, chain)",
        ).filter("chain.size > 0")

    return (
        hash_intron_chains(gencode_introns, "gencode")
        .join(
            hash_intron_chains(refseq_introns, "refseq"),
            ["seqname", "match_kind", "chain"],
        )
        .filter("match_kind = 'all_introns' OR gencode_whole <> refseq_whole")
        .selectExpr(*_TRANSCRIPT_PAIR_KEY, "match_kind", "chain.size AS n_introns")
    )


def similar_transcripts(
    gencode_introns: DataFrame, refseq_introns: DataFrame
) -> DataFrame:
    """Find all GENCODE-RefSeq transcript pairs whose intron sets meet the Jaccard threshold.

    Transcripts are deduplicated by intron chain before comparison. Two similar chains must share
    one of their rarest introns (the prefix filter of Chaudhuri et al., 2006), which keeps very
    common introns from causing a join explosion without missing any pair.
    """
    introns = materialize(
        gencode_introns.selectExpr(
            "'gencode' AS dialect", *TRANSCRIPT_COLUMNS, "start_pos", "end_pos"
        ).union(
            refseq_introns.selectExpr(
                "'refseq'", *TRANSCRIPT_COLUMNS, "start_pos", "end_pos"
            )
        )
    )
    transcript_key = ["dialect", *TRANSCRIPT_COLUMNS]
    transcripts = materialize(
        introns.groupBy(*transcript_key).agg(
            F.expr(f"{_intron_chain_hash_expr()} AS chain")
        )
    )
    representatives = first_per_group(
        transcripts, ["dialect", "chain"], "gene_id, transcript_id"
    )
    chain_introns = materialize(
        _with_rare_flag(introns.join(representatives, transcript_key))
    )

    gencode, refseq = (
        chain_introns.filter(f"dialect = '{dialect}'").selectExpr(
            *JUNCTION_COLUMNS,
            f"chain AS {dialect}_chain",
            f"is_rare AS rare_in_{dialect}",
        )
        for dialect in _DIALECTS
    )
    chain_sizes = "gencode_chain.size, refseq_chain.size"
    candidates = (
        gencode.join(refseq, JUNCTION_COLUMNS)
        .filter("rare_in_gencode AND rare_in_refseq")
        .filter(
            f"100 * least({chain_sizes}) >= {MIN_SIMILARITY_PERCENT} * greatest({chain_sizes})"
        )
        .select("gencode_chain", "refseq_chain")
        .distinct()
    )
    pairs = (
        candidates.join(gencode, "gencode_chain")
        .join(refseq, ["refseq_chain", *JUNCTION_COLUMNS])
        .groupBy("gencode_chain", "refseq_chain")
        .agg(F.expr("count(*) AS n_shared"))
        .selectExpr("*", "gencode_chain.size + refseq_chain.size - n_shared AS n_union")
        .filter(f"100 * n_shared >= {MIN_SIMILARITY_PERCENT} * n_union")
    )
    for dialect in _DIALECTS:
        dialect_transcripts = transcripts.filter(f"dialect = '{dialect}'").selectExpr(
            *(f"{name} AS {dialect}_{name}" for name in ["chain", *TRANSCRIPT_COLUMNS])
        )
        pairs = pairs.join(dialect_transcripts, f"{dialect}_chain")
    return pairs.withColumnRenamed("gencode_seqname", "seqname").selectExpr(
        *_TRANSCRIPT_PAIR_KEY, "n_shared", "n_union"
    )


def _intron_chain_hash_expr(condition: str = "true") -> str:
    """Return a SQL aggregate giving an intron set's size and order-independent 128-bit hash."""
    filter_clause = f"FILTER (WHERE {condition})"
    high, low = (
        f"bit_xor(xxhash64({seed}, {', '.join(JUNCTION_COLUMNS)})) {filter_clause}"
        for seed in (1, 2)
    )
    return f"struct(count(*) {filter_clause} AS size, {high} AS high, {low} AS low)"


def _with_rare_flag(chain_introns: DataFrame) -> DataFrame:
    """Flag each chain's rarest introns for the prefix filter.

    The prefix length is one more than the number of introns a similar chain may be missing.
    """
    with_frequency = with_group_totals(
        chain_introns, JUNCTION_COLUMNS, ["chain"], users="sum(1)"
    )
    ranked = with_running_aggregates(
        with_frequency,
        ["dialect", "chain"],
        ["users", "start_pos", "end_pos"],
        f"struct(users, {position_block_expr('start_pos')} AS stretch)",
        before={"rarer": "sum(1)"},
    )
    max_missing = f"chain.size * {100 - MIN_SIMILARITY_PERCENT} div 100"
    return ranked.selectExpr(
        "dialect", "chain", *JUNCTION_COLUMNS, f"rarer <= {max_missing} AS is_rare"
    )


def reconcile_scores(legacy_scores: DataFrame, current_scores: DataFrame) -> DataFrame:
    """Join each transcript's current reads and ratios to its legacy scores.

    ``differs`` is true if any score column differs between the two.
    """
    row_struct = f"struct({', '.join(legacy_scores.columns)})"
    current_rows = current_scores.selectExpr(
        *TRANSCRIPT_COLUMNS, f"{row_struct} AS other"
    )
    return legacy_scores.join(current_rows, TRANSCRIPT_COLUMNS).selectExpr(
        *legacy_scores.columns,
        "other.unique_reads AS current_reads",
        "other.rna2sj AS current_rna2sj",
        "other.rna2sj_cds AS current_rna2sj_cds",
        f"{row_struct} <> other AS differs",
    )
