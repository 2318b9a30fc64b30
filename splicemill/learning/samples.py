"""Analyse relationships between samples with PCA and tissue prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.text import strip_chr_prefix
from splicemill.operators.expression import build_count_matrix
from splicemill.operators.samples import to_matrix_cells, with_tissue
from splicemill.plans.axes import NEGLIGIBLE_VARIANCE, compress_features, leading_axes
from splicemill.plans.packing import pack, collect_sample_ids
from splicemill.plans.sizing import estimate_task_count
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize

NUM_COMPONENTS = 3
MIN_SAMPLES_FOR_PCA = 10

MIN_SAMPLES_FOR_TISSUE = 3
MISLABELLED_FRACTION = 0.1
# Softmax temperature: a similarity this much higher makes a tissue e times as likely.
SIMILARITY_SCALE = 0.05


def compute_principal_components(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Compute each sample's PCA scores from log2(1 + reads per million) at common junctions."""
    common_counts = build_count_matrix(junctions, tissues).filter(
        f"n_samples >= {MIN_SAMPLES_FOR_PCA}"
    )
    log_counts = common_counts.selectExpr(
        *JUNCTION_COLUMNS, "sample_id", "log2(1 + per_million) AS value"
    )
    features = pack(
        log_counts.repartition(estimate_task_count(junctions), *JUNCTION_COLUMNS),
        JUNCTION_COLUMNS,
    )
    samples = materialize(
        junctions.filter("unique_reads >= 1").select("sample_id").distinct()
    )
    # Add a zero-valued cell per sample so that samples with no common junction still get a row.
    placeholder_cells = samples.selectExpr("sample_id", "-1L", "0D")
    cells = compress_features(features, collect_sample_ids(samples)).union(
        placeholder_cells
    )
    components = leading_axes(materialize(cells), NUM_COMPONENTS, centred=True)
    return with_tissue(components, tissues).selectExpr(
        "sample_id",
        "component",
        "tissue",
        "loading * sqrt(variance) AS score",
        "variance_share",
    )


def predict_tissues(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Predict each sample's tissue by leave-one-out nearest-centroid classification.

    The score is the cosine similarity of centred, variance-stabilised counts, discounted by the
    probability that all of a tissue's labels are wrong. ``confidence`` is the predicted tissue's
    softmax probability. The ``chr`` prefix is stripped from sequence names so that differences in
    naming convention are not mistaken for differences in tissue.
    """
    samples = materialize(
        with_tissue(junctions.select("sample_id").distinct(), tissues)
    )
    normalized = junctions.withColumn("seqname", F.expr(strip_chr_prefix("seqname")))
    common_counts = build_count_matrix(normalized, tissues).filter(
        f"n_samples >= {MIN_SAMPLES_FOR_TISSUE}"
    )
    cells = with_tissue(
        to_matrix_cells(common_counts, "pow(per_million, 0.25)", samples), samples
    )

    # Round so that ties between tissues do not depend on floating-point summation order.
    score_expr = f"round(likeness * (1 - pow({MISLABELLED_FRACTION}, n_others)), 9)"
    predictions = (
        compute_tissue_similarity(materialize(cells), samples)
        .selectExpr("*", f"exp({score_expr} / {SIMILARITY_SCALE}) AS weight")
        .groupBy("sample_id")
        .agg(
            F.expr("min(struct(-weight, candidate)).candidate AS predicted_tissue"),
            F.expr("round(max(weight) / sum(weight), 9) AS confidence"),
        )
    )
    labels = samples.withColumnRenamed("tissue", "listed_tissue")
    return labels.join(predictions, "sample_id", "left")


def compute_tissue_similarity(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each sample's similarity to the ``n_others`` samples of each ``candidate`` tissue.

    ``likeness`` is the cosine similarity between the sample and their sum, with every feature
    mean-centred. Both inputs must have a ``tissue`` column, and ``cells`` is the materialized
    output of ``to_matrix_cells``. Dot products are taken with one sum vector per tissue, which
    avoids a pairwise join of samples. Centring and leave-one-out are applied afterwards as
    corrections to those dot products.
    """
    candidate = F.col("tissue").alias("candidate")
    tissue_sums = cells.groupBy("feature", candidate).agg(
        F.expr("sum(value) AS summed")
    )
    tissue_sizes = samples.groupBy(F.col("tissue").alias("sized")).agg(
        F.expr("count(*) AS members")
    )
    squared_norms = cells.groupBy("sample_id", "tissue").agg(
        F.expr("sum(value * value) AS square")
    )
    dot_products = (
        cells.join(tissue_sums.hint("shuffle_hash"), "feature")
        .groupBy("sample_id", "candidate")
        .agg(F.expr("sum(value * summed) AS product"))
        .join(tissue_sizes, F.expr("candidate <=> sized"))
        .join(squared_norms, "sample_id")
    )

    sample_window = "OVER (PARTITION BY sample_id)"
    tissue_window = "OVER (PARTITION BY candidate)"
    derived_columns = {
        "own": "int(tissue <=> candidate)",
        "with_mean": f"sum(product) {sample_window} / sum(members) {sample_window}",
        "with_centred_sum": "product - members * with_mean",
        "centred": f"with_centred_sum - avg(with_centred_sum) {tissue_window}",
        "sample_square": f"square - 2 * with_mean + avg(with_mean) {tissue_window}",
        "others_square": f"sum(own * centred) {tissue_window} - own * (2 * centred - sample_square)",
    }
    for name, sql in derived_columns.items():
        dot_products = dot_products.withColumn(name, F.expr(sql))
    has_nonzero_norms = f"least(sample_square, others_square) > {NEGLIGIBLE_VARIANCE}"
    cosine_expr = (
        "(centred - own * sample_square) / sqrt(sample_square * others_square)"
    )
    return dot_products.filter("candidate IS NOT NULL AND members > own").selectExpr(
        "sample_id",
        "candidate",
        "members - own AS n_others",
        f"IF({has_nonzero_norms}, {cosine_expr}, 0) AS likeness",
    )
