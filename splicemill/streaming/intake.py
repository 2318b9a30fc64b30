"""Streaming jobs that deduplicate, label and monitor incoming junction rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from splicemill.operators.samples import parse_sheet_entries
from splicemill.plans.sizing import broadcast_if_small, semi_join_on_column
from splicemill.plans.windows import first_per_group
from splicemill.schemas import (
    ALIGNED_JUNCTIONS,
    SAMPLE_SHEET,
    STAR_JUNCTIONS,
    column_names,
)
from splicemill.storage.tables import AppendTable, KeyedTable
from splicemill.streaming.job import StreamJob

LATE_AFTER_HOURS = 24

_MICROS_PER_HOUR = 3600 * 10**6


class DeduplicatingStream(StreamJob):
    """Emits each distinct row once, no matter how late its duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep every row ever seen in state. Instead, each
    micro-batch is compared with the rows already emitted for the same samples. Those are stored
    sorted by sample, so Parquet statistics let the scan skip other samples.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.emitted = AppendTable(spark, f"{root}/rows", ALIGNED_JUNCTIONS)

    def writers(self, junctions: DataFrame) -> dict[str, DataStreamWriter]:
        return {"rows": self.each_batch(junctions.drop("arrived_at"), self._emit)}

    def result(self) -> DataFrame:
        return self.emitted.read()

    def _emit(self, batch_id: str, batch_df: DataFrame) -> None:
        emitted_df = semi_join_on_column(
            self.emitted.read(before=batch_id), batch_df, "sample_id"
        )
        # A single aggregation deduplicates the batch (map-side first) and flags rows already emitted.
        self.emitted.append(
            batch_id,
            batch_df.selectExpr("*", "true AS is_new")
            .union(emitted_df.selectExpr("*", "false"))
            .groupBy(*batch_df.columns)
            .agg(F.expr("bool_and(is_new) AS is_new"))
            .filter("is_new")
            .sortWithinPartitions("sample_id"),
        )


class DailyIntakeStream(StreamJob):
    """Counts rows, reads, samples and late rows per UTC day of alignment.

    The state has one row per day and sample, which makes the sample count exact and stays small.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "aligned_day date, n_rows bigint, total_reads bigint, n_samples bigint, "
            "late_rows bigint, last_arrival timestamp"
        )
        self.days = KeyedTable(spark, f"{root}/days", schema, ["aligned_day"])

    def writers(self, junctions: DataFrame) -> dict[str, DataStreamWriter]:
        aligned_us = "unix_micros(aligned_at)"
        day_us = 24 * _MICROS_PER_HOUR
        utc_date = f"date_from_unix_date(int(({aligned_us} - pmod({aligned_us}, {day_us})) div {day_us}))"
        delay_us = f"unix_micros(arrived_at) - {aligned_us}"
        sample_stats_df = junctions.groupBy(
            F.expr(f"{utc_date} AS aligned_day"), "sample_id"
        ).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(unique_reads) AS total_reads"),
            F.expr(
                f"count_if({delay_us} > {LATE_AFTER_HOURS * _MICROS_PER_HOUR}) AS late_rows"
            ),
            F.expr("max(arrived_at) AS last_arrival"),
        )
        return {
            "days": self.each_batch(sample_stats_df, self._correct_days).outputMode(
                "complete"
            )
        }

    def result(self) -> DataFrame:
        return self.days.read()

    def _correct_days(self, batch_id: str, sample_stats_df: DataFrame) -> None:
        daily_stats_df = sample_stats_df.groupBy("aligned_day").agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("n_rows", "total_reads", "late_rows")
            ),
            F.expr("count(*) AS n_samples"),
            F.expr("max(last_arrival) AS last_arrival"),
        )
        self.days.upsert(batch_id, daily_stats_df)


class LabellingStream(StreamJob):
    """Labels junction rows from a streaming sample sheet, buffering rows with no entry yet.

    The inputs are the junction rows and the sample sheet rows, in sheet order. A stream-stream
    join would keep all rows in state, with each sample in a single partition; this job buffers
    only unmatched rows.
    """

    inbox_schemas = StreamJob.inbox_schemas | {"sheet": SAMPLE_SHEET}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        label_schema = "tissue string, listed_at timestamp"
        self.listed = AppendTable(
            spark, f"{root}/listed", f"sample_id string, {label_schema}"
        )
        self.held = AppendTable(spark, f"{root}/held", STAR_JUNCTIONS)
        self.released = AppendTable(
            spark, f"{root}/released", f"{STAR_JUNCTIONS}, {label_schema}"
        )

    def writers(
        self, junctions: DataFrame, sheet: DataFrame
    ) -> dict[str, DataStreamWriter]:
        combined_df = junctions.unionByName(
            parse_sheet_entries(sheet), allowMissingColumns=True
        )
        return {"labels": self.each_batch(combined_df, self._release)}

    def result(self) -> DataFrame:
        """Count, per sample, the rows that were emitted, were delayed, or are still buffered."""
        labels_df = broadcast_if_small(self.listed.read())
        pending_df = self.held.read().join(labels_df, "sample_id", "left_anti")
        return (
            self.released.read()
            .unionByName(pending_df, allowMissingColumns=True)
            .groupBy("sample_id", "tissue", "listed_at")
            .agg(
                F.expr("count(tissue) AS released_rows"),
                F.expr("count_if(arrived_at < listed_at) AS waited_rows"),
                F.expr("count_if(tissue IS NULL) AS held_rows"),
            )
        )

    def _release(self, batch_id: str, batch_df: DataFrame) -> None:
        entries_df = first_per_group(
            batch_df.filter("row_id IS NOT NULL"), ["sample_id"], "row_id"
        )
        existing_labels_df = self.listed.read(before=batch_id)
        self.listed.append(
            batch_id, entries_df.join(existing_labels_df, "sample_id", "left_anti")
        )

        junctions_df = batch_df.filter("row_id IS NULL").selectExpr(
            *column_names(STAR_JUNCTIONS)
        )
        labels_df = broadcast_if_small(self.listed.read())
        new_labels_df = broadcast_if_small(self.listed.written_by(batch_id))
        pending_df = semi_join_on_column(
            self.held.read(before=batch_id), new_labels_df, "sample_id"
        )
        newly_matched_df = pending_df.join(new_labels_df, "sample_id")
        self.released.append(
            batch_id, junctions_df.join(labels_df, "sample_id").union(newly_matched_df)
        )
        unmatched_df = junctions_df.join(labels_df, "sample_id", "left_anti")
        self.held.append(batch_id, unmatched_df.sortWithinPartitions("sample_id"))
