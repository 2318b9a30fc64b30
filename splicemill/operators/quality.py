"""Assess a cohort's samples: their depth and noise, their likeness, and what each one adds."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from splicemill.operators.samples import (
    filter_listed_samples,
    to_matrix_cells,
    aggregate_positive_counts,
    with_tissue,
)
from splicemill.plans.matrices import compute_sample_dot_products
from splicemill.plans.packing import (
    to_dense_matrix,
    pack,
    slice_batches,
    explode_packed,
)
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import broadcast_if_small, partition_by
from splicemill.plans.tasks import map_batches
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize, materialize_with_count

# The aligner's motif codes. Each pair of codes is one motif, read on either strand.
MOTIFS = {
    0: "non-canonical",
    1: "GT/AG",
    2: "GT/AG",
    3: "GC/AG",
    4: "GC/AG",
    5: "AT/AC",
    6: "AT/AC",
}
MANY_SAMPLES = 10
MIN_CORRELATIONS = 3


def sample_quality_metrics(junctions: DataFrame) -> DataFrame:
    """Profile each sample's depth, and its shares of annotated, odd and ambiguous junctions.

    The exact median comes from a histogram of each sample's counts. A sample of N reads has fewer
    than sqrt(2N) + 1 different counts, so the histogram stays small however deep the sample is.
    """
    measures = ["unique_reads", "multimapping_reads", "annotated", "intron_motif"]
    key = ["sample_id", *JUNCTION_COLUMNS]
    rows = partition_by(junctions, key)
    merged = rows.groupBy(*key).agg(
        F.expr("count(*) AS copies"),
        *(F.expr(f"max({name}) AS {name}") for name in measures),
    )
    histogram = merged.groupBy("sample_id", "unique_reads").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS junctions"),
        F.expr("count(annotated) AS with_flag"),
        F.expr("count_if(annotated = 1) AS annotated"),
        F.expr("count(intron_motif) AS with_motif"),
        F.expr("count_if(intron_motif = 0) AS noncanonical"),
        F.expr("sum(double(multimapping_reads)) AS ambiguous_reads"),
        F.expr("sum(double(multimapping_reads) + unique_reads) AS mapped_reads"),
    )
    ranked = histogram.selectExpr(
        "*",
        "sum(junctions) OVER (PARTITION BY sample_id ORDER BY unique_reads) AS up_to",
        "sum(junctions) OVER (PARTITION BY sample_id) AS total",
    )
    lower_middle = "min(unique_reads) FILTER (WHERE 2 * up_to >= total)"
    upper_middle = "min(unique_reads) FILTER (WHERE 2 * up_to > total)"
    return ranked.groupBy("sample_id").agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(junctions) AS n_junctions"),
        F.expr("sum(junctions * unique_reads) AS total_reads"),
        F.expr(f"{lower_middle} / 2 + {upper_middle} / 2 AS median_reads"),
        F.expr("try_divide(sum(annotated), sum(with_flag)) AS annotated_share"),
        F.expr("try_divide(sum(noncanonical), sum(with_motif)) AS noncanonical_share"),
        F.expr(
            "try_divide(sum(ambiguous_reads), sum(mapped_reads)) AS multimapping_share"
        ),
    )


def profile_splice_motifs(junctions: DataFrame) -> DataFrame:
    """Count distinct junctions by motif, annotation status and recurrence, with all subtotals."""
    merged = [
        F.expr("max(intron_motif) AS intron_motif"),
        F.expr("max(int(annotated = 1)) AS annotated"),
        F.expr("max(unique_reads) AS unique_reads"),
    ]
    motif_names = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in MOTIFS.items()
    )
    classes = ["motif", "status", "recurrence"]
    return (
        junctions.groupBy(*JUNCTION_COLUMNS, "sample_id")
        .agg(*merged)
        .groupBy(*JUNCTION_COLUMNS)
        .agg(*merged, F.expr("count(*) AS n_samples"))
        .selectExpr(
            "*",
            f"CASE intron_motif {motif_names} ELSE 'unknown' END AS motif",
            "IF(annotated = 1, 'annotated', 'unannotated') AS status",
            f"""CASE WHEN n_samples = 1 THEN 'single' WHEN n_samples < {MANY_SAMPLES} THEN 'few'
                     ELSE 'many' END AS recurrence""",
        )
        .cube(*classes)
        .agg(
            F.expr("count(*) AS n_junctions"),
            F.expr("avg(end_pos - start_pos + 1) AS mean_length"),
            F.expr("avg(unique_reads) AS mean_peak"),
        )
        .fillna("all", classes)
    )


def compute_sample_correlations(junctions: DataFrame) -> DataFrame:
    """Correlate the log counts of every ``sample_a`` and ``sample_b`` over annotated junctions.

    Pairs come in both orders, and each sample is also paired with itself. ``correlation`` is null
    if either sample has the same count everywhere; ``n_shared`` counts junctions that both read.
    """
    counts, size = _get_annotated_counts(junctions)
    cells = _with_seen_flag(
        materialize(
            materialize_with_small_splits(_to_log_count_cells(counts, junctions))
        )
    )
    moments = _compute_sample_moments(cells, size)
    pairs = compute_sample_dot_products(cells, ["value", "seen"])
    for side in "ab":
        named = moments.toDF(f"sample_{side}", f"total_{side}", f"spread_{side}")
        pairs = pairs.join(named, f"sample_{side}")
    covariation = f"value - try_divide(total_a * total_b, {size})"
    return pairs.selectExpr(
        "*", f"try_divide({covariation}, spread_a * spread_b) AS ratio"
    ).selectExpr(
        "sample_a",
        "sample_b",
        "bigint(seen) AS n_shared",
        "IF(abs(ratio) > 1, signum(ratio), ratio) AS correlation",
    )


def suspect_sample_labels(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Flag listed samples that correlate better with another tissue than with their own.

    A sample's ``sample_correlations`` with a tissue add up to its product with the sum of that
    tissue's standardised samples, so no pairs of samples are formed.
    """
    packed, size = _get_annotated_counts(junctions, packed=True)
    moments = _compute_sample_moments(
        _with_seen_flag(_to_log_count_cells(explode_packed(packed))), size
    )
    delivered = materialize(with_tissue(moments, tissues))
    samples = delivered.filter("tissue IS NOT NULL")
    partner = F.expr("tissue AS partner_tissue")
    groups = samples.groupBy(partner).agg(
        F.expr("sum(total / spread) AS totals"), F.expr("count(spread) AS members")
    )
    itself = "int(partner_tissue = tissue)"
    correlations = f"product - try_divide(total / spread * totals, {size}) - {itself}"
    # Rounding lets tissues that tie do so whatever the order of summing.
    mean = f"round(({correlations}) / (members - {itself}), 12)"
    means = (
        _compute_tissue_dot_products(packed, delivered)
        .join(groups, "partner_tissue")
        .join(samples, "sample_id", "right")
        .selectExpr(
            "*", f"IF(members - {itself} >= {MIN_CORRELATIONS}, {mean}, NULL) AS mean"
        )
    )
    judged = (
        means.groupBy("sample_id", "tissue")
        .agg(
            F.expr("max(mean) FILTER (WHERE partner_tissue = tissue) AS own_mean"),
            F.expr(
                "min(struct(-mean AS negated, partner_tissue)) "
                "FILTER (WHERE partner_tissue <> tissue AND mean IS NOT NULL) AS rival"
            ),
        )
        .selectExpr(
            "* EXCEPT (rival)",
            "rival.partner_tissue AS other_tissue",
            "-rival.negated AS other_mean",
            "ifnull(-rival.negated > own_mean, false) AS suspect",
        )
    )
    # A sample without counts is never suspect, so a filter on suspects spares this scan.
    uncounted = (
        filter_listed_samples(junctions.select("sample_id").distinct(), tissues)
        .join(samples, "sample_id", "left_anti")
        .distinct()
        .withColumn("suspect", F.lit(False))
    )
    return judged.unionByName(uncounted, allowMissingColumns=True)


def compute_discovery_curve(junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """Count the junctions and annotated introns that each sample adds, in order of arrival.

    The ranking and the running sums see one row per sample.
    """
    samples = materialize(
        junctions.groupBy("sample_id")
        .agg(F.expr("min(arrived_at) AS arrived_at"))
        .selectExpr(
            "sample_id",
            "bigint(row_number() OVER (ORDER BY arrived_at, sample_id)) AS sample_rank",
        )
    )
    added = (
        junctions.filter("unique_reads >= 1")
        .join(broadcast_if_small(samples), "sample_id")
        .groupBy(*JUNCTION_COLUMNS)
        .agg(F.expr("min(sample_rank) AS sample_rank"))
        .join(
            introns.selectExpr(*JUNCTION_COLUMNS, "true AS is_intron").distinct(),
            JUNCTION_COLUMNS,
            "left",
        )
        .groupBy("sample_rank")
        .agg(
            F.expr("count(*) AS new_junctions"),
            F.expr("count(is_intron) AS new_introns"),
        )
    )
    return (
        samples.join(added, "sample_rank", "left")
        .fillna(0)
        .selectExpr(
            "sample_id",
            "sample_rank",
            "new_junctions",
            "sum(new_junctions) OVER (ORDER BY sample_rank) AS total_junctions",
            "new_introns",
            "sum(new_introns) OVER (ORDER BY sample_rank) AS total_introns",
        )
    )


def _compute_tissue_dot_products(packed: DataFrame, samples: DataFrame) -> DataFrame:
    """Multiply each sample's log counts over their ``spread`` with each tissue's sum of those.

    Every task adds up the products of its own junctions, so no count is copied per tissue.
    """
    table = samples.toArrow()
    ids = table["sample_id"].combine_chunks()
    names = table["tissue"].unique().drop_null()
    scales = 1 / table["spread"].fill_null(np.inf).to_numpy()
    own_tissue = pc.index_in(table["tissue"], names).fill_null(-1).to_numpy()

    def multiply(batches):
        members = (own_tissue[:, None] == np.arange(len(names))).astype(float)
        products = np.zeros(members.shape)
        for batch in slice_batches(batches, ids):
            values = (
                np.log1p(
                    to_dense_matrix(batch["sample_id"], batch["unique_reads"], ids)
                )
                * scales
            )
            products += values.T @ (values @ members)
        rows, columns = (places.ravel() for places in np.indices(products.shape))
        yield ids.take(rows), names.take(columns), products.ravel()

    parts = map_batches(
        packed.select("sample_id", "unique_reads"),
        multiply,
        "sample_id string, partner_tissue string, product double",
    )
    return parts.groupBy("sample_id", "partner_tissue").agg(
        F.expr("sum(product) AS product")
    )


def _get_annotated_counts(
    junctions: DataFrame, packed: bool = False
) -> tuple[DataFrame, int]:
    """Give the counts at junctions that any row calls annotated, and those junctions' number.

    ``packed`` counts are stored. Such a row holds all of a junction's flags, so one scan is enough.
    A junction with a null in its key adds to the number, but has no counts.
    """
    if packed:
        flagged = pack(
            aggregate_positive_counts(junctions, keep_annotated=True), JUNCTION_COLUMNS
        )
        annotated = flagged.filter("array_contains(is_annotated, true)").drop(
            "is_annotated"
        )
        found = Observation()
        stored = materialize(
            materialize_with_small_splits(
                annotated.observe(found, F.expr("count(*) AS size"))
            )
        )
        return stored.dropna(subset=JUNCTION_COLUMNS), found.get["size"]
    panel, size = materialize_with_count(
        junctions.filter("annotated = 1").select(*JUNCTION_COLUMNS).distinct()
    )
    return aggregate_positive_counts(junctions).join(panel, JUNCTION_COLUMNS), size


def _to_log_count_cells(
    counts: DataFrame, samples: DataFrame | None = None
) -> DataFrame:
    return to_matrix_cells(counts, "log1p(unique_reads)", samples)


def _with_seen_flag(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", "double(value > 0) AS seen")


def _compute_sample_moments(cells: DataFrame, size: int) -> DataFrame:
    """Give each sample's ``total`` and ``spread`` over ``size`` junctions; a flat one has none."""
    is_flat = (
        f"sum(seen) = 0 OR (sum(seen) = {size} AND min(nullif(value, 0)) = max(value))"
    )
    scatter = f"sum(value * value) - try_divide(pow(sum(value), 2), {size})"
    return cells.groupBy("sample_id").agg(
        F.expr("sum(value) AS total"),
        F.expr(f"IF({is_flat}, NULL, sqrt({scatter})) AS spread"),
    )
