"""Emit one alert when an unannotated junction is observed in several samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from splicemill.plans.windows import top_per_group
from splicemill.schemas import JUNCTION_COLUMNS, JUNCTION_KEY_FIELDS
from splicemill.storage.tables import KeyedTable
from splicemill.streaming.job import StreamJob

MIN_ALERT_SAMPLES = 3
MIN_OBSERVATION_READS = 2


class NovelJunctionAlerts(StreamJob):
    """Tracks each junction's three earliest samples, and alerts once all three are observed.

    State is limited to three observations per junction, and merging is order-independent. An
    out-of-order row updates its junction's existing alert rather than creating a duplicate.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        common_fields = f"{JUNCTION_KEY_FIELDS}, sample_ids array<string>"
        self.sightings = KeyedTable(
            spark,
            f"{root}/sightings",
            f"{common_fields}, times array<timestamp>",
            JUNCTION_COLUMNS,
        )
        self.alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            f"{common_fields}, first_seen_at timestamp, alerted_at timestamp",
            JUNCTION_COLUMNS,
        )

    def writers(self, junctions: DataFrame) -> dict[str, DataStreamWriter]:
        observations_df = junctions.filter(
            f"annotated = 0 AND unique_reads >= {MIN_OBSERVATION_READS}"
        )
        return {
            "alerts": self.each_batch(
                observations_df.select(*JUNCTION_COLUMNS, "sample_id", "arrived_at"),
                self._update,
            )
        }

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update(self, batch_id: str, observations_df: DataFrame) -> None:
        state_df = self.sightings.read(
            keys=observations_df.select(*JUNCTION_COLUMNS).distinct()
        ).selectExpr(*JUNCTION_COLUMNS, "inline(arrays_zip(sample_ids, times))", "true")
        first_seen_df = (
            observations_df.selectExpr("*", "false AS is_stored")
            .union(state_df)
            .groupBy(*JUNCTION_COLUMNS, "sample_id")
            .agg(
                F.expr("min(arrived_at) AS seen_at"),
                F.expr("min(arrived_at) FILTER (WHERE is_stored) AS stored_at"),
            )
        )
        self.sightings.upsert(
            batch_id,
            top_per_group(
                first_seen_df, JUNCTION_COLUMNS, "seen_at, sample_id", MIN_ALERT_SAMPLES
            )
            .groupBy(*JUNCTION_COLUMNS)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(seen_at, sample_id))) AS firsts"
                ),
                F.expr("bool_or(seen_at IS DISTINCT FROM stored_at) AS changed"),
            )
            .filter("changed")
            .selectExpr(
                *JUNCTION_COLUMNS,
                "firsts.sample_id AS sample_ids",
                "firsts.seen_at AS times",
            ),
        )
        self.alerts.upsert(
            batch_id,
            self.sightings.written_by(batch_id)
            .filter(f"size(times) = {MIN_ALERT_SAMPLES}")
            .selectExpr(
                "*",
                "array_min(times) AS first_seen_at",
                "array_max(times) AS alerted_at",
            ),
        )
