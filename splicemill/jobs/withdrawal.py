"""Incrementally withdraw samples from a stored cohort without a full recompute."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill import schemas
from splicemill.errors import MissingInputError
from splicemill.jobs.incremental import ScoreTable
from splicemill.operators.peaks import junction_peaks, tissue_peaks
from splicemill.plans.concurrency import run_concurrently
from splicemill.plans.salting import join_lookup
from splicemill.plans.sizing import (
    collect_distinct_if_few,
    semi_join_on_column,
    partition_by,
)
from splicemill.schemas import JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage import parquet, zones
from splicemill.storage.scratch import scratch_scope
from splicemill.storage.tables import DELETED, AppendTable, KeyedTable

_COUNTS_SCHEMA = f"sample_id string, {schemas.TISSUE_PEAKS}"
_SAMPLES_SCHEMA = "sample_id string"
_INITIAL_LOAD_ID = "cohort"
_PEAK_KEY = [*JUNCTION_COLUMNS, "tissue"]


class _CountTable(AppendTable):
    """Counts sorted by tissue and sample, in small Parquet pages to enable data skipping."""

    def _store(self, df: DataFrame, path: str) -> None:
        # With small pages, positions are not dictionary-encoded; zstd compression compensates.
        writer = df.sortWithinPartitions("tissue", "sample_id").write.options(
            compression="zstd"
        )
        writer.option("parquet.page.row.count.limit", zones.ROWS_PER_PAGE).parquet(path)


class StoredCohort:
    """Per-sample counts, plus peaks and transcript scores that exclude withdrawn samples.

    A withdrawal is logged as requested, applied to each table, and then committed. Readers see the
    snapshot as of the last committed withdrawal, so an interruption never exposes partial results.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._introns = AppendTable(spark, f"{root}/introns", schemas.INTRONS)
        self._counts = _CountTable(spark, f"{root}/counts", _COUNTS_SCHEMA)
        self._by_tissue = KeyedTable(
            spark, f"{root}/tissue_peaks", schemas.TISSUE_PEAKS, _PEAK_KEY
        )
        self._requested = AppendTable(spark, f"{root}/requested", _SAMPLES_SCHEMA)
        self._finished = AppendTable(spark, f"{root}/withdrawn", _SAMPLES_SCHEMA)

    def create(self, introns_df: DataFrame, observations_df: DataFrame) -> None:
        """Store and score the full cohort. Idempotent: a rerun only writes missing tables."""
        counts_df = (
            partition_by(observations_df, JUNCTION_COLUMNS)
            .groupBy("sample_id", *JUNCTION_COLUMNS, "tissue")
            .agg(F.expr("max(unique_reads) AS unique_reads"))
        )
        run_concurrently(
            self.spark,
            partial(self._introns.append, _INITIAL_LOAD_ID, introns_df),
            partial(self._counts.append, _INITIAL_LOAD_ID, counts_df),
        )
        if _INITIAL_LOAD_ID not in self._by_tissue.batches():
            with scratch_scope(self.spark):
                # Range partitioning evaluates its input twice, so materialize the peaks first.
                peaks_df = parquet.materialize(tissue_peaks(self._counts.read()))
                self._by_tissue.upsert(_INITIAL_LOAD_ID, peaks_df)
        self._scored().change_peaks(
            _INITIAL_LOAD_ID, junction_peaks(self._by_tissue.read())
        )
        self._finished.append(
            _INITIAL_LOAD_ID, parquet.load(self.spark, _SAMPLES_SCHEMA)
        )

    def withdraw(self, samples_df: DataFrame) -> None:
        """Withdraw each given ``sample_id``, first completing any interrupted withdrawal.

        Only those samples' tissues are re-aggregated, and only genes with a changed peak are
        rescored. Samples that have already been withdrawn are ignored.
        """
        if not self._finished.batches():
            raise MissingInputError(f"No cohort is stored in {self.root}")
        with scratch_scope(self.spark):
            self._finish()
            requested_df = samples_df.select("sample_id").dropna().distinct()
            new_ids_df, n_new = parquet.materialize_with_count(
                requested_df.subtract(self.withdrawn())
            )
            if n_new:
                self._requested.append(
                    f"withdrawal{len(self._finished.batches())}", new_ids_df
                )
                self._finish()

    def withdrawn(self) -> DataFrame:
        """Return the IDs of all withdrawn samples."""
        return self._finished.read()

    def tissue_peaks(self) -> DataFrame:
        """Return each junction's peak per tissue."""
        return self._by_tissue.read(before=self._unfinished())

    def junction_peaks(self) -> DataFrame:
        """Return each junction's peak."""
        return self._scored().peaks.read(before=self._unfinished())

    def scores(self) -> DataFrame:
        """Return transcript scores, with ``previous_*`` values from before the last withdrawal."""
        table = self._scored().scores
        last_batch_ids = self._finished.batches()[-1:]
        current_df = table.read(before=self._unfinished())
        previous_df = (
            current_df
            if last_batch_ids in ([], [_INITIAL_LOAD_ID])
            else table.read(before=last_batch_ids[0])
        ).selectExpr(
            *TRANSCRIPT_COLUMNS,
            "unique_reads AS previous_reads",
            "tissue AS previous_tissue",
            "rna2sj_cds AS previous_rna2sj_cds",
        )
        previous_columns = previous_df.drop(*TRANSCRIPT_COLUMNS).columns
        return current_df.join(previous_df, TRANSCRIPT_COLUMNS).select(
            *current_df.columns, *previous_columns
        )

    def _scored(self) -> ScoreTable:
        return ScoreTable(self.spark, self.root, self._introns.read())

    def _unfinished(self) -> str | None:
        return next(
            iter(set(self._requested.batches()) - set(self._finished.batches())), None
        )

    def _finish(self) -> None:
        if not (batch_id := self._unfinished()):
            return
        counts_df = self._counts.read()
        score_table = self._scored()
        withdrawn_counts_df = semi_join_on_column(
            counts_df, self._requested.written_by(batch_id), "sample_id"
        )
        is_affected = _build_tissue_filter(withdrawn_counts_df)
        affected_counts_df = counts_df.filter(is_affected)
        remaining_counts_df = join_lookup(
            affected_counts_df,
            self._requested.read(),
            ["sample_id"],
            JUNCTION_COLUMNS,
            "left_anti",
        )
        revised_df = _revise_tissue_peaks(
            self._by_tissue.read(before=batch_id),
            is_affected,
            tissue_peaks(remaining_counts_df),
        )
        peaks_df = parquet.materialize_partitioned(revised_df, "outcome")
        tissue_changes_df = peaks_df.filter("outcome <> 'kept'")
        junction_peaks_df = junction_peaks(peaks_df.filter(f"NOT {DELETED}"))
        changed_keys_df = tissue_changes_df.select(*JUNCTION_COLUMNS)
        junction_changes_df = parquet.materialize(
            _build_changeset(score_table.peaks, changed_keys_df, junction_peaks_df)
        )
        run_concurrently(
            self.spark,
            partial(self._by_tissue.upsert, batch_id, tissue_changes_df),
            partial(score_table.change_peaks, batch_id, junction_changes_df),
        )
        self._finished.append(batch_id, self._requested.written_by(batch_id))


def withdraw_samples(
    spark: SparkSession, store: str, sample_ids: list[str]
) -> StoredCohort:
    """Withdraw samples by ID from the cohort stored in the ``store`` directory."""
    cohort = StoredCohort(spark, store)
    sample_id_col = F.explode(F.lit(list(sample_ids)).cast("array<string>")).alias(
        "sample_id"
    )
    cohort.withdraw(spark.range(1).select(sample_id_col))
    return cohort


def _build_tissue_filter(counts_df: DataFrame) -> Column:
    """Return a predicate that matches at least all rows whose tissue appears in ``counts_df``."""
    tissue_col = F.col("tissue")
    tissue_names = collect_distinct_if_few(counts_df, "tissue")
    if tissue_names is None:
        return F.lit(True)
    return tissue_col.isNull() | tissue_col.isin(
        [name for name in tissue_names if name is not None]
    )


def _revise_tissue_peaks(
    stored_df: DataFrame, is_affected: Column, recomputed_df: DataFrame
) -> DataFrame:
    """Replace affected tissue peaks with ``recomputed_df`` and keep only junctions with a change.

    Each peak's ``outcome`` is 'kept' (unchanged) or 'fallen' (updated or deleted). Junctions with a
    null key column are dropped.
    """
    old_df = stored_df.select(
        *_PEAK_KEY,
        F.col("unique_reads").alias("old_reads"),
        F.when(~is_affected, F.col("unique_reads")).alias("unique_reads"),
        is_affected.alias(DELETED),
    )
    combined_df = old_df.union(
        recomputed_df.selectExpr(*_PEAK_KEY, "NULL", "unique_reads", "false")
    )
    is_changed_expr = f"{DELETED} OR unique_reads IS DISTINCT FROM old_reads"
    return (
        partition_by(
            combined_df.filter(
                " AND ".join(f"{name} IS NOT NULL" for name in JUNCTION_COLUMNS)
            ),
            JUNCTION_COLUMNS,
        )
        .groupBy(*_PEAK_KEY)
        .agg(
            F.expr("max(old_reads) AS old_reads"),
            F.expr("max(unique_reads) AS unique_reads"),
            F.expr(f"bool_and({DELETED}) AS {DELETED}"),
        )
        .selectExpr(
            "*",
            f"bool_or({is_changed_expr}) OVER (PARTITION BY {', '.join(JUNCTION_COLUMNS)}) AS is_touched",
        )
        .filter("is_touched")
        .selectExpr(
            *_PEAK_KEY,
            "unique_reads",
            DELETED,
            f"IF({is_changed_expr}, 'fallen', 'kept') AS outcome",
        )
    )


def _build_changeset(
    table: KeyedTable, keys_df: DataFrame, desired_df: DataFrame
) -> DataFrame:
    """Return the updates and deletes that sync the rows for ``keys_df`` with ``desired_df``."""
    values_expr = f"struct({', '.join(desired_df.drop(*table.key).columns)})"
    return (
        table.read(keys=keys_df)
        .selectExpr(*table.key, f"{values_expr} AS old")
        .join(
            desired_df.selectExpr(*table.key, f"{values_expr} AS new"),
            table.key,
            "left",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*table.key, "new.*", f"new IS NULL AS {DELETED}")
    )
