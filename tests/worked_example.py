"""Synthetic dataset of six transcripts and three samples, with hand-calculated expected scores."""

import gzip
from pathlib import Path

from tests.made_up import render_gff3_lines, make_junction_row, make_transcript_rows

FEATURES = [
    *make_transcript_rows(
        "chr1",
        "GA",
        "TA1",
        [(100, 199), (300, 399), (500, 599), (700, 799)],
        [(350, 399), (500, 599), (700, 749)],
    ),
    *make_transcript_rows("chr1", "GA", "TA2", [(100, 199), (500, 599)]),
    *make_transcript_rows("chr1", "GA", "TA3", [(100, 799)], [(350, 749)]),
    *make_transcript_rows(
        "chr2",
        "GB",
        "TB1",
        [(300, 399), (500, 599), (900, 999)],
        [(300, 399), (500, 599), (900, 999)],
        strand="-",
    ),
    *make_transcript_rows(
        "chr3",
        "GC",
        "TC1",
        [(1000, 1099), (1200, 1299), (1400, 1499)],
        [(1250, 1299), (1400, 1449)],
    ),
    *make_transcript_rows(
        "chr4", "GD", "TD1", [(10, 19), (30, 39)], gene_type="lncRNA"
    ),
]

SOURCE_NAMES = {"RUN1": "liver_a", "RUN2": "liver_b", "RUN3": "testis_a"}

JUNCTIONS = [
    make_junction_row("RUN1", ("chr1", 200, 299), 2),
    make_junction_row("RUN1", ("chr1", 400, 499), 10),
    make_junction_row("RUN1", ("chr1", 600, 699), 20),
    make_junction_row("RUN1", ("chr2", 400, 499), 8),
    make_junction_row("RUN2", ("chr1", 400, 499), 30, day=1),
    make_junction_row("RUN2", ("chr2", 600, 899), 8, day=1),
    make_junction_row("RUN2", ("chr3", 1300, 1399), 99, day=1, annotated=0),
    make_junction_row("RUN3", ("chr1", 200, 499), 2, day=2),
    make_junction_row("RUN3", ("chr1", 400, 499), 40, day=2),
    make_junction_row("RUN3", ("chr1", 600, 699), 20, day=2),
    make_junction_row("RUN3", ("chr3", 1100, 1199), 6, day=2),
    make_junction_row("RUN3", ("chr4", 20, 29), 5, day=2),
]

SCORE_COLUMNS = [
    "transcript_id",
    "start_pos",
    "intron_number",
    "nexons",
    "ncds",
    "unique_reads",
    "tissue",
    "gene_mean",
    "gene_mean_cds",
    "rna2sj",
    "rna2sj_cds",
    "norm_rna2sj",
    "norm_rna2sj_cds",
]
JUNCTION_SCORES = [
    ("TA1", 200, 1, 4, 3, 2, "liver", 16.0, 30.0, 0.125, 0.0667, 0.0, 0.0),
    ("TA1", 400, 2, 4, 3, 40, "testis", 16.0, 30.0, 2.5, 1.3333, 1.0, 1.0),
    ("TA1", 600, 3, 4, 3, 20, "liver", 16.0, 30.0, 1.25, 0.6667, 0.4737, 0.4737),
    ("TA2", 200, 1, 2, 0, 2, "testis", 16.0, 30.0, 0.125, 0.0667, 0.0, 0.0),
    ("TB1", 400, 2, 3, 3, 8, "liver", 8.0, 8.0, 1.0, 1.0, None, None),
    ("TB1", 600, 1, 3, 3, 8, "liver", 8.0, 8.0, 1.0, 1.0, None, None),
    ("TC1", 1100, 1, 3, 2, 6, "testis", 3.0, 0.0, 2.0, None, 1.0, None),
    ("TC1", 1300, 2, 3, 2, 0, None, 3.0, 0.0, 0.0, None, 0.0, None),
]
TRANSCRIPT_SCORES = [JUNCTION_SCORES[index] for index in (2, 3, 4, 7)]


def write_gff3(path: Path, dialect: str, features: list[dict] = FEATURES) -> str:
    """Write the annotation as a gzipped GFF3 file."""
    path.write_bytes(
        gzip.compress("\n".join(render_gff3_lines(features, dialect)).encode())
    )
    return str(path)


def write_sample_folders(folder: Path, rows: list[dict] = JUNCTIONS) -> str:
    """Write junction rows as one nine-column SJ.out.tab file per sample."""
    for row in rows:
        fields = [row["seqname"], row["start_pos"], row["end_pos"], 1, 1]
        fields += [row["annotated"], row["unique_reads"], 0, 30]
        (folder / row["sample_id"]).mkdir(parents=True, exist_ok=True)
        with open(folder / row["sample_id"] / "SJ.out.tab", "a") as file:
            print(*fields, sep="\t", file=file)
    return str(folder)


def write_sheet(path: Path, source_names: dict[str, str] = SOURCE_NAMES) -> str:
    """Write a sample sheet with two rows per run and a duplicate column name, as in real sheets."""
    rows = [
        f"{name}\tx\t{run}\t{mate}"
        for run, name in source_names.items()
        for mate in (1, 2)
    ]
    path.write_text(
        "\n".join(["Source Name\tProtocol REF\tComment[ENA_RUN]\tProtocol REF", *rows])
    )
    return str(path)


def read_exported_files(folder: str) -> list[list[str]]:
    """Read the lines of each gzip part file of an export, in file name order."""
    parts = sorted(Path(folder).glob("part-*.gz"))
    return [
        gzip.decompress(part.read_bytes()).decode().split("\n")[:-1] for part in parts
    ]
