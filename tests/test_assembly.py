"""Test that novel isoforms have the expected exons and are scored like annotated transcripts."""

from itertools import pairwise

import pytest

from splicemill.operators.assembly import assemble_novel_isoforms
from splicemill.queries.study import Study
from tests.comparing import evaluate_sql_definition, collect_tuples
from tests.made_up import (
    make_junction_row,
    make_sheet_rows,
    make_transcript_rows,
    write_study,
)

EXONS = [(1001, 1100), (2001, 2090), (3001, 3100), (4001, 4100)]


def assemble(spark, folder):
    study = Study(spark, folder)
    return assemble_novel_isoforms(study.exons, study.junctions, study.tissues)


def write_cohort(folder, features, annotated, novel, extra_rows=()):
    rows = [
        make_junction_row(
            run, ("1", *bounds), reads, annotated=int(bounds in annotated)
        )
        for run in "ABC"
        for bounds, reads in (annotated | novel).items()
    ]
    sample_sheet = make_sheet_rows(dict.fromkeys("ABC", "liver"))
    return write_study(
        folder,
        gene_features=features,
        star_junctions=[*rows, *extra_rows],
        sample_sheet=sample_sheet,
    )


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_reports_each_splicing_event_and_rejection_reason(request, session, tmp_path):
    annotated = {(1101, 2000): 40, (2091, 3000): 20, (3101, 4000): 30}
    novel = {(1101, 3000): 35, (1111, 2000): 6, (3101, 4030): 9, (1101, 1500): 50}
    novel |= {(2091, 2400): 15, (2461, 3000): 12}
    unexplained = {(1051, 2050): 50, (3101, 5000): 8, (9101, 9150): 7}
    low_support_rows = [
        make_junction_row(run, ("1", 1101, 4000), 99, annotated=0) for run in "AAABZ"
    ]
    features = make_transcript_rows("1", "G", "T", EXONS, EXONS)
    features += make_transcript_rows(
        "1", "H", "touching", [(9001, 9100), (9201, 9300), (9301, 9400)]
    )
    folder = write_cohort(
        tmp_path,
        features,
        annotated,
        novel | unexplained | {(2091, 4000): 4},
        low_support_rows,
    )
    models, unassembled = assemble(request.getfixturevalue(session), folder)
    assert sorted(
        (
            m.event,
            [*zip(m.exon_starts, m.exon_ends)],
            m.keeps_frame,
            m.unique_reads,
            m.rna2sj_cds,
        )
        for m in models.collect()
    ) == [
        ("alternative_end", [EXONS[0], (1501, 2090), *EXONS[2:]], False, 20, 0.6667),
        ("alternative_end", [*EXONS[:3], (4031, 4100)], True, 9, 0.3),
        ("alternative_start", [(1001, 1110), *EXONS[1:]], False, 6, 0.2),
        ("exon_skipping", [EXONS[0], *EXONS[2:]], True, 30, 1.0),
        ("new_exon", [*EXONS[:2], (2401, 2460), *EXONS[2:]], True, 12, 0.4),
    ]
    assert collect_tuples(unassembled, "novel_start", "reason") == [
        (1051, "no_known_site"),
        (3101, "leaves_transcript"),
        (9101, "no_sound_template"),
    ]


def test_exon_that_loses_its_cds_no_longer_limits_the_score(spark, tmp_path):
    features = make_transcript_rows("1", "G", "T", EXONS, [*EXONS[:2], (3001, 3010)])
    annotated = {(1101, 2000): 40, (2091, 3000): 20, (3101, 4000): 3}
    models, _ = assemble(
        spark, write_cohort(tmp_path, features, annotated, {(2091, 3020): 6})
    )
    assert collect_tuples(
        models, "nexons", "ncds", "unique_reads", "template_reads"
    ) == [(4, 2, 40, 20)]


def test_every_internal_exon_of_a_very_long_template_can_be_skipped(spark, tmp_path):
    exons = [(100 * n + 1, 100 * n + 30) for n in range(10_000)]
    annotated = {(left[1] + 1, right[0] - 1): 50 for left, right in pairwise(exons)} | {
        (500_031, 500_100): 7
    }
    novel = {(left[1] + 1, right[0] - 1): 20 for left, right in zip(exons, exons[2:])}
    folder = write_cohort(
        tmp_path, make_transcript_rows("1", "G", "T", exons), annotated, novel
    )
    models, unassembled = assemble(spark, folder)
    assert collect_tuples(models.groupBy("nexons", "unique_reads").count()) == [
        (9999, 7, 9996),
        (9999, 20, 2),
    ]
    assert unassembled.isEmpty()


def test_models_add_only_their_novel_introns_to_the_template(
    cluster_spark, awkward_study
):
    annotated_introns = {
        (
            row["seqname"],
            row["gene_id"],
            row["transcript_id"],
            row["start_pos"],
            row["end_pos"],
        )
        for row in evaluate_sql_definition(awkward_study, "intron_table").to_pylist()
    }
    models = assemble(cluster_spark, awkward_study)[0].collect()
    model_keys = {
        (m.seqname, m.gene_id, m.novel_start, m.novel_end, m.transcript_id)
        for m in models
    }
    assert len(model_keys) == len(models) >= 5
    for model in models:
        exons = list(zip(model.exon_starts, model.exon_ends))
        introns = {(end + 1, start - 1) for (_, end), (start, _) in pairwise(exons)}
        assert all(start <= end for start, end in [*exons, *introns])
        template_key = model.seqname, model.gene_id, model.template_id
        added_introns = {
            bounds
            for bounds in introns
            if (*template_key, *bounds) not in annotated_introns
        }
        novel_introns = {
            (model.novel_start, model.novel_end),
            (model.second_start, model.second_end),
        }
        assert added_introns == novel_introns - {(None, None)}
        assert model.nexons == len(model.exon_starts)
