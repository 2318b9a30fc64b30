"""Tests that tables expose only committed writes and scratch cleanup stays within its scope."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from splicemill.errors import SpliceMillError
from splicemill.operators.peaks import junction_peaks
from splicemill.operators.scoring import join_peak_reads
from splicemill.plans.bucketing import materialize_bucketed
from splicemill.queries.study import Study
from splicemill.schemas import INTRONS, JUNCTION_COLUMNS, TISSUE_PEAKS
from splicemill.storage import filesystem, scratch
from splicemill.storage.parquet import IterationState, materialize
from splicemill.storage.releases import ANNOTATION, ReleaseStore
from splicemill.storage.scratch import new_scratch_path, scratch_scope
from tests.comparing import (
    assert_same_table,
    evaluate_sql_definition,
    sum_scan_metric,
    collect_tuples,
)
from tests.made_up import make_df

SCHEMA = "key string, value int"


@pytest.mark.parametrize("label", ["g27", "", "..", "_a/b", "r 1.2*", "é~%41"])
def test_folder_name_encoding_is_path_safe_and_round_trips(label):
    name = filesystem.encode_folder_name(label)
    assert name.replace("~", "x").isalnum()
    assert filesystem.decode_folder_name(name) == label


def test_bucketed_peaks_are_joined_without_a_shuffle(
    cluster_spark, small_study, capsys
):
    study = Study(cluster_spark, small_study)
    peaks_df = materialize_bucketed(
        study.tissue_peaks, JUNCTION_COLUMNS, junction_peaks
    )
    introns_df = materialize(
        cluster_spark.createDataFrame(
            evaluate_sql_definition(small_study, "intron_table")
        )
    )
    joined_df = join_peak_reads(introns_df, peaks_df)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan
    assert (
        plan.index("Exchange") < plan.index("FileScan") < plan.index("Bucketed: true")
    )
    assert_same_table(joined_df, evaluate_sql_definition(small_study, "intron_reads"))
    assert cluster_spark.sql("SHOW TABLES").isEmpty()


def test_versions_are_read_in_one_partitioned_scan_and_reruns_are_atomic(
    cluster_spark, tmp_path, capsys
):
    store = ReleaseStore(cluster_spark, str(tmp_path))
    versions = ["", "0412", "a=b/ +%41~é", "g1"]

    def make_introns(seqname):
        return make_df(cluster_spark, [{"seqname": seqname}], INTRONS).coalesce(1)

    for version in versions:
        store.save_introns(version, make_introns("first"))
    store.save_introns("g1", make_introns("second"))
    with pytest.raises(InterruptedError), store.new_run("g1", ANNOTATION) as run:
        run.save("introns", make_introns("unfinished"))
        raise InterruptedError

    all_versions_df = store.across_versions(ANNOTATION, "introns").select(
        "annotation_version", "seqname"
    )
    assert collect_tuples(all_versions_df) == list(
        zip(versions, ["first"] * 3 + ["second"])
    )
    single_version_df = all_versions_df.filter("annotation_version = '0412'")
    single_version_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "PartitionFilters: []" not in plan
    assert sum_scan_metric(single_version_df, "numFiles") == 1


def test_shuffle_cleanup_stays_enabled_until_last_context_exits(spark):
    session = spark.newSession()
    first_context, second_context = (
        scratch.prompt_shuffle_cleanup(session) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == "false"


def test_iteration_state_retains_only_latest_table(spark):
    state = IterationState()
    first_df, _ = state.advance(spark.range(3), n="count(*)")
    old_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, metrics = state.advance(first_df.filter("id > 0"), n="count(*)")
    assert (collect_tuples(second_df), metrics) == ([(1,), (2,)], {"n": 2})
    assert not old_file.exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_scratch_path_requires_shared_directory_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SpliceMillError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "table")
