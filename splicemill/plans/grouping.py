"""Split groups for iterative algorithms: small groups run within tasks, hot groups use joins."""

import math

from pyspark.sql import DataFrame

from splicemill.plans.sizing import MAX_GROUP_SETTING, setting
from splicemill.plans.windows import with_group_totals
from splicemill.storage.parquet import materialize_with_metrics

ROWS_PER_BATCH = 200_000


def split_hot_groups(
    df: DataFrame, keys: list[str], salt_by: list[str]
) -> tuple[DataFrame, int, DataFrame | None]:
    """Separate small groups, which fit in one task, from hot groups, which do not.

    Returns the rows of the small groups, the number of tasks to process them with, and the rows of
    the hot groups, or None if there are none.
    """
    is_hot = f"group_rows > {setting(df, MAX_GROUP_SETTING)}"
    counted_df, metrics = materialize_with_metrics(
        with_group_totals(df, keys, salt_by, group_rows="sum(1)"),
        small_rows=f"count_if(NOT {is_hot})",
        hot_rows=f"count_if({is_hot})",
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(metrics["small_rows"] / ROWS_PER_BATCH))
    hot_df = (
        counted_df.filter(is_hot).drop("group_rows") if metrics["hot_rows"] else None
    )
    return counted_df.filter(f"NOT {is_hot}").drop("group_rows"), n_tasks, hot_df


def batch_groups(
    df: DataFrame, keys: list[str], salt_by: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``split_hot_groups``, but hash each small group to a ``batch``, one batch per partition."""
    small_df, n_batches, hot_df = split_hot_groups(df, keys, salt_by)
    batched_df = small_df.selectExpr(
        "*", f"pmod(hash({', '.join(keys)}), {n_batches}) AS batch"
    )
    return batched_df.repartitionById(n_batches, "batch"), hot_df
