"""Queries that compare annotation versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.jobs import releases
from splicemill.operators import annotation, comparison
from splicemill.plans.concurrency import run_concurrently
from splicemill.queries.study import (
    CURRENT_GENCODE,
    CURRENT_REFSEQ,
    PREVIOUS_GENCODE,
    Study,
)
from splicemill.schemas import VERSION_COLUMN
from splicemill.storage.scratch import new_scratch_path


def introns_of_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the introns of every raw annotation version and return them as one table."""
    release_paths = Study(spark, data_dir).releases()
    return releases.store_all_introns(
        spark, release_paths, new_scratch_path(spark, "releases")
    )


def score_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw annotation version against the cohort and return stored transcript scores."""
    study = Study(spark, data_dir)
    output_path = new_scratch_path(spark, "releases")
    return releases.score_all_releases(
        spark, study.releases(), study.observations, output_path
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts added, removed or restructured since the previous GENCODE version."""
    exon_dfs = _load_release_exons(
        Study(spark, data_dir), PREVIOUS_GENCODE, CURRENT_GENCODE
    )
    return comparison.release_changes(*map(annotation.exons_and_introns, exon_dfs))


def release_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores that changed since the previous GENCODE version, with the cause."""
    study = Study(spark, data_dir)
    release_paths = dict.fromkeys(
        [PREVIOUS_GENCODE, CURRENT_GENCODE], study.path("gff_lines")
    )
    output_path = new_scratch_path(spark, "releases")
    scores_df = releases.score_all_releases(
        spark, release_paths, study.observations, output_path
    )
    return comparison.compute_score_drift(
        *(scores_df.filter(F.col(VERSION_COLUMN) == v) for v in release_paths)
    )


def match_transcripts_across_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match GENCODE and RefSeq transcripts that have identical introns or coding introns."""
    exon_dfs = _load_release_exons(
        Study(spark, data_dir), CURRENT_GENCODE, CURRENT_REFSEQ
    )
    return comparison.match_transcripts(*map(annotation.derive_introns, exon_dfs))


def similar_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of GENCODE and RefSeq transcripts that share at least 60% of their introns."""
    exon_dfs = _load_release_exons(
        Study(spark, data_dir), CURRENT_GENCODE, CURRENT_REFSEQ
    )
    return comparison.similar_transcripts(*map(annotation.derive_introns, exon_dfs))


def _load_release_exons(study: Study, *versions: str) -> list[DataFrame]:
    return run_concurrently(
        study.spark, *(partial(study.release_exons, v) for v in versions)
    )
