"""Mix sources to target weights by Poisson sampling, using only DataFrame operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splicemill.llm.rows import wrap_in_struct, to_utf8_bytes, document_key, unboxed
from splicemill.plans.salting import join_lookup
from splicemill.storage.parquet import materialize, materialize_with_metrics

UNIFORM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target proportion and shuffle the result.

    ``weights`` gives relative weights, normalized over the sources that have data; unlisted sources
    are dropped. If omitted, each source is weighted by its size to the power of 1 /
    ``temperature``. Proportions are measured in ``size`` (bytes of text by default), and the
    expected output size is ``epochs`` times the corpus. This determines each source's sampling
    rate, or mean number of copies. A document's copy count is the Poisson quantile at a hash of its
    id, its text and ``seed``, so it is deterministic across partitionings and retries.

    Returns one row per copy, ordered by ``shuffle_key``. ``annotate`` adds that key, ``copy``
    (zero-based), ``target_weight`` and ``repetition_rate``, replacing any columns with those names.
    A null source is treated like any other, and null text has size 0; sources of size 0 are
    dropped. Duplicate rows get the same copy count. Empty input produces empty output.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative"
        )
    keyed_df = wrap_in_struct(
        docs,
        source=F.struct(F.col("source").cast("string").alias("name")),
        size=F.length(to_utf8_bytes()) if size is None else size,
        draw=F.xxhash64(F.lit(seed), document_key()),
    )
    source_cdfs = materialize(
        _with_poisson_cdf(
            _compute_sampling_rates(keyed_df, weights, temperature, epochs)
        )
    )
    uniform_expr = f"shiftrightunsigned(draw, {64 - UNIFORM_BITS}) / {2**UNIFORM_BITS}D"
    copy_count_expr = (
        f"fewest + size(filter(cumulative, share -> share <= {uniform_expr}))"
    )
    sampled_df = (
        join_lookup(keyed_df, source_cdfs, ["source"], ["draw"])
        .selectExpr(
            "*", f"posexplode(array_repeat(true, {copy_count_expr})) AS (copy, present)"
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    )
    annotation_cols = (
        ("copy", "shuffle_key", "target_weight", "repetition_rate") if annotate else ()
    )
    return unboxed(sampled_df.orderBy("shuffle_key"), *annotation_cols)


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return the normalized weight and sampling rate of each source with a positive weight."""
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    source_sizes = (
        df.groupBy("source")
        .agg(F.sum("size").cast("double").alias("size"))
        .filter("size > 0")
    )
    sources, totals = materialize_with_metrics(
        source_sizes.withColumn("weight", weight),
        size="sum(size)",
        weight="sum(weight)",
    )
    target_weight = F.col("weight") / F.lit(totals["weight"] or 1.0)
    return sources.filter("weight > 0").select(
        "source",
        target_weight.alias("target_weight"),
        (target_weight * epochs * (totals["size"] or 0.0) / F.col("size")).alias(
            "repetition_rate"
        ),
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    name = F.col("source.name")
    return F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
        weight_map[name]
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add each source's Poisson CDF as the ``cumulative`` array, starting at ``fewest`` copies.

    The truncated tails have less probability mass than the resolution of the uniform draw.
    Probabilities are computed from successive ratios in log space to avoid underflow at high rates.
    """
    half_width = "9 * sqrt(repetition_rate) + 20"
    support_expr = f"sequence(int(greatest(repetition_rate - ({half_width}), 0)), int(repetition_rate + {half_width}))"
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("n")
    log_ratio = F.expr("ln(repetition_rate / greatest(n, 1))")
    return (
        rates.filter("repetition_rate > 0")
        .withColumn("n", F.explode(F.expr(support_expr)))
        .withColumn("chance", F.exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("share", F.sum("chance").over(cumulative_window))
        .withColumn("share", F.col("share") / F.max("share").over(source_window))
        .groupBy(*rates.columns)
        .agg(
            F.min("n").alias("fewest"),
            F.sort_array(F.collect_list("share")).alias("cumulative"),
        )
    )
