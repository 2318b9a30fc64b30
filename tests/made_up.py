"""Builders for small test studies. All names, counts and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from splicemill.queries.study import TABLE_SCHEMAS
from splicemill.schemas import column_types

START_TIME = datetime(2025, 3, 1, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    types = column_types(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from the same row formats as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_study(folder: Path, **tables: list) -> str:
    """Write all landing tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_junction_row(
    sample: str, junction: tuple, reads: int, day: float = 0, **overrides
) -> dict:
    """Build an annotated junction row for run ``sample``, aligned and received on the given day."""
    seqname, start, end = junction
    timestamp = START_TIME + timedelta(days=day)
    row = {
        "sample_id": f"{sample}.1",
        "seqname": seqname,
        "start_pos": start,
        "end_pos": end,
    }
    row |= {
        "annotated": 1,
        "unique_reads": reads,
        "aligned_at": timestamp,
        "arrived_at": timestamp,
    }
    return row | overrides


def make_sheet_rows(source_names: dict[str, str]) -> list[tuple]:
    """Build one sample sheet row per run from a mapping of run to source name."""
    return [
        (n, name, run, START_TIME)
        for n, (run, name) in enumerate(source_names.items(), 1)
    ]


def make_transcript_rows(
    seqname: str,
    gene: str,
    transcript: str,
    exons: list,
    cds: list = (),
    strand="+",
    **overrides,
) -> list[dict]:
    """Build the exon and CDS rows of a protein-coding transcript, numbered 5' to 3'."""
    common_fields = {
        "seqname": seqname,
        "strand": strand,
        "gene_id": gene,
        "gene_name": gene,
    }
    common_fields |= {
        "gene_type": "protein_coding",
        "transcript_id": transcript,
    } | overrides
    rows = []
    for exon_number, exon in enumerate(sorted(exons, reverse=strand == "-"), 1):
        cds_features = [
            ("CDS", interval) for interval in cds if exon[0] <= interval[0] <= exon[1]
        ]
        exon_fields = {
            "exon_id": f"{transcript}-{exon_number}",
            "exon_number": exon_number,
        }
        for feature_type, (start, end) in [("exon", exon), *cds_features]:
            rows.append(
                exon_fields
                | common_fields
                | {"feature_type": feature_type, "start_pos": start, "end_pos": end}
            )
    return rows


def render_gff3_lines(features: list[dict], dialect: str) -> list[str]:
    """Render features and their parents as GFF3 lines in the 'gencode' or 'refseq' dialect."""
    lines = {}
    for row in features:
        gene, transcript = (
            f"{kind}-{row[f'{kind}_id']}" for kind in ("gene", "transcript")
        )
        gene_features = [f for f in features if f["gene_id"] == row["gene_id"]]
        gene_span = min(f["start_pos"] for f in gene_features), max(
            f["end_pos"] for f in gene_features
        )
        if dialect == "gencode":
            keys = (
                "gene_id",
                "gene_name",
                "gene_type",
                "transcript_id",
                "exon_id",
                "exon_number",
            )
            gene_attrs = {}
            transcript_attrs = {}
            feature_attrs = {key: row[key] for key in keys}
        else:
            gene_attrs = {"gene": row["gene_name"], "gene_biotype": row["gene_type"]}
            gene_attrs["Dbxref"] = ["Other:1", f"GeneID:{row['gene_id']}"]
            transcript_attrs = {"transcript_id": row["transcript_id"]}
            feature_attrs = {
                "ID": (
                    f"exon-{row['exon_id']}"
                    if row["feature_type"] == "exon"
                    else "cds-1"
                )
            }
        lines.setdefault(
            (row["seqname"], gene),
            _format_gff3_line(row, "gene", gene_span, ID=gene, **gene_attrs),
        )
        lines.setdefault(
            (row["seqname"], transcript),
            _format_gff3_line(
                row, "mRNA", gene_span, ID=transcript, Parent=gene, **transcript_attrs
            ),
        )
        bounds = row["start_pos"], row["end_pos"]
        lines[len(lines)] = _format_gff3_line(
            row, row["feature_type"], bounds, Parent=transcript, **feature_attrs
        )
    return ["##gff-version 3", *lines.values()]


def _format_gff3_line(row: dict, kind: str, bounds: tuple, **attributes) -> str:
    def percent_encode(value) -> str:
        items = value if isinstance(value, list) else [value]
        return ",".join(quote(str(item), safe=': +"') for item in items)

    attribute_field = ";".join(
        f"{key}={percent_encode(v)}" for key, v in attributes.items() if v is not None
    )
    fields = [
        row["seqname"],
        "test",
        kind,
        *bounds,
        ".",
        row["strand"] or ".",
        "0",
        attribute_field,
    ]
    return "\t".join(map(str, fields))


class EdgeCaseStudy:
    """A randomized study with many ties, duplicates, nulls, unusual names and malformed lines.

    Features are placed on a coarse grid so that their coordinates often coincide. The grids cross
    position block boundaries and extend beyond the 32-bit integer range.
    """

    SEQUENCES = {
        "chr1": (2**18 - 200, 10),
        "0412": (1, 10),
        "412": (1, 10),
        "#Y": (2**33, 10**6),
    }
    TISSUES = ["liver", "Liver", "bone marrow", "œs", "", "Ａ", "\U0001f9ec", ' "q" ']
    GENE_NAMES = [
        "A",
        None,
        'B"b',
        "C;+%",
        "é ",
        " pad ",
        "tab\there",
        "two\nlines",
        "cr\r",
        "",
    ]
    BAD_FIELDS = [
        "",
        ".",
        "0",
        "-1",
        " 5",
        "1e3",
        "٣",
        "7",
        "9" * 19,
        "3 ",
        "2147483648",
        "007",
    ]
    BAD_ATTRIBUTES = [
        "Parent=transcript-T1.1,,transcript-T2.1,transcript-T1.1",
        "Parent=nowhere",
        "Parent=,",
        "transcript_id=",
        " gene_name =50%",
        "gene_name=%2525+%c3%a9,%zz",
        "exon_number=1234567890",
        "ID=loop;Parent=loop",
        "ID=CDS-x-2",
        "=x;flag;;Note=a=b",
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.runs = [f"R{number:02d}" for number in range(20)]
        self.features = [
            row for seqname in self.SEQUENCES for row in self._genes(seqname)
        ]
        self.pool = self._junction_pool()

    def write(self, folder: Path) -> str:
        """Write the study's landing tables."""
        return write_study(
            folder,
            gene_features=self._spoiled(self.features),
            gff_lines=self._gff_lines(),
            star_junctions=self._deliveries(),
            sample_sheet=self._sheet(),
            star_lines=self._star_lines(),
            labelled_lines=self._labelled_lines(),
            isoform_labels=self._verdicts(),
        )

    def _sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def _genes(self, seqname: str) -> list[dict]:
        rng, (origin, step) = self.random, self.SEQUENCES[seqname]
        rows = []
        for gene_index in range(4):
            first_slot = rng.randrange(0, 40, 4)
            strand = rng.choice(["+", "+", "-", "-", None])
            gene_fields = {
                "gene_name": rng.choice(self.GENE_NAMES),
                "gene_type": rng.choice(["protein_coding"] * 6 + ["lncRNA"]),
            }
            for transcript_index in range(rng.randint(1, 5)):
                exons = []
                for slot in sorted(
                    rng.sample(range(first_slot, first_slot + 28, 4), rng.randint(1, 6))
                ):
                    start = origin + (slot + rng.choice([0] * 6 + [1])) * step
                    end = origin + (slot + rng.choice([2] * 9 + [3, 4, 7])) * step - 1
                    exons.append((start, end))
                coding_exons = exons[rng.randint(0, 2) : rng.randint(3, 6)]
                cds = [
                    (start + rng.choice([0, 0, 4]), end) for start, end in coding_exons
                ]
                transcript_key = (
                    seqname,
                    f"G{gene_index}",
                    f"T{4 * gene_index + transcript_index}.1",
                )
                overrides = gene_fields | rng.choice([{}, {}, {}, {"exon_id": None}])
                rows += make_transcript_rows(
                    *transcript_key, exons, cds, strand, **overrides
                )
        return rows

    def _spoiled(self, features: list[dict]) -> list[dict]:
        nullable_columns = [
            "strand",
            "gene_id",
            "gene_name",
            "gene_type",
            "transcript_id",
            "exon_id",
        ]
        rows = []
        for row in features:
            mutations = [
                {name: None} for name in [*nullable_columns, "exon_number"]
            ] + [
                {},
                {"exon_id": "other"},
                {"exon_number": 1},
                {"strand": "-"},
                {"end_pos": row["end_pos"] + 1},
                {"end_pos": row["start_pos"]},
                {
                    "feature_type": self.random.choice(
                        ["Exon", "intron", "CDS_fragment"]
                    )
                },
                {"transcript_id": row["transcript_id"].replace(".1", ".2")},
            ]
            if self._sometimes(0.08):
                rows.append(row | self.random.choice(mutations))
            if self._sometimes(0.98):
                rows.append(row)
        self.random.shuffle(rows)
        return rows

    def _damaged(self, lines: list[str]) -> list[str]:
        result = []
        for line in lines:
            result.append(line)
            if self._sometimes(0.15):
                fields = line.split("\t")
                fields[self.random.randrange(len(fields))] = self.random.choice(
                    self.BAD_FIELDS
                )
                line_variants = [
                    "",
                    line,
                    line[: len(line) // 3],
                    line + "\t",
                    line + line,
                ]
                result.append(
                    self.random.choice(["\t".join(fields)] * 8 + line_variants)
                )
        return result

    def _gff_lines(self) -> list[tuple]:
        chain = [
            f"chr1\t.\tpart\t1\t9\t-.5e1\t?\t.\tID=n{n};Parent=n{n + 1}"
            for n in range(11)
        ]
        cycle = [
            f"chr1\t.\tpart\t1\t9\t1.\t3\t.\tID=c{n};Parent=c{(n + 1) % 3}"
            for n in range(5)
        ]
        rows = []
        for version, dialect in {
            "g61": "gencode",
            "g62": "gencode",
            "r214": "refseq",
        }.items():
            lines = []
            for line in render_gff3_lines(self._spoiled(self.features), dialect):
                prefix, _, attributes = line.rpartition("\t")
                bad_attribute = self.random.choice(self.BAD_ATTRIBUTES)
                lines.append(
                    f"{prefix}\t{bad_attribute};{attributes}"
                    if self._sometimes(0.04)
                    else line
                )
            lines = self._damaged(lines) + chain + cycle
            self.random.shuffle(lines)
            rows += [
                (version, f"{version}/a", line)
                for line in [*lines[::2], "##FASTA", "ACGT"]
            ]
            rows += [(version, f"{version}/b", line) for line in lines[1::2]]
        return [(3 * index, *row) for index, row in enumerate(rows)]

    def _junction_pool(self) -> list[tuple]:
        exons = [row for row in self.features if row["feature_type"] == "exon"]
        junctions = set()
        for exon, next_exon in zip(exons, exons[1:]):
            left, right = sorted([exon, next_exon], key=lambda row: row["start_pos"])
            start = left["end_pos"] + 1
            end = right["start_pos"] - 1
            offsets = [self.random.choice([0, 0, -5, 5, 30, 31, 400]) for _ in range(2)]
            for junction_start, junction_end in [
                (start, end),
                (start + offsets[0], end + offsets[1]),
            ]:
                if 1 <= junction_start <= junction_end and self._sometimes(0.85):
                    junctions.add((left["seqname"], junction_start, junction_end))
        return sorted(junctions)

    def _reads(self) -> int:
        return self.random.choice(
            [0, 0, 1, 1, 2, 3, 5, 5, 10, 40, self.random.randint(1, 2000)]
        )

    def _deliveries(self) -> list[dict]:
        rng = self.random
        rows = []
        for seqname, start, end in self.pool:
            annotated_flags = rng.choice(
                [[1] * 8 + [0, None], [1], [1], [0, 0, None], [None]]
            )
            for run in rng.sample(self.runs, rng.choice([1, 2, 4, 12, 20])):
                run_seqname = seqname.removeprefix("chr") if run == "R03" else seqname
                for _ in range(rng.choice([1, 1, 1, 2])):
                    day = rng.randint(0, 2) / 8
                    row = make_junction_row(
                        run, (run_seqname, start, end), self._reads(), day
                    )
                    row |= {
                        "annotated": rng.choice(annotated_flags),
                        "nstrand": rng.choice([None, 1, 2]),
                        "intron_motif": rng.choice([None, 0, start % 8]),
                        "multimapping_reads": rng.choice([None, 0, 7]),
                        "overhang": rng.choice([None, 20]),
                    }
                    for _ in range(rng.choice([1, 1, 2])):
                        delay = timedelta(hours=rng.choice([0, 3, 24, 25, 200]))
                        rows.append(row | {"arrived_at": row["aligned_at"] + delay})
        rows.append(make_junction_row("silent", self.pool[0], 0))
        rows.append(make_junction_row("stray", ("chrUn", 5, 5), 3, annotated=None))
        rng.shuffle(rows)
        return rows

    def _sheet(self) -> list[tuple]:
        tissues = self.TISSUES[:3] * 4 + self.TISSUES
        runs = [*self.runs[:-2], "silent", "N1", "N2", None, "R19 ", "R00", "R01"]
        return [
            (
                n,
                f"{tissues[n % len(tissues)]}_{n}_x",
                run,
                START_TIME + timedelta(n / 8),
            )
            for n, run in enumerate(runs)
        ]

    def _star_lines(self) -> list[tuple]:
        paths = [
            f"incoming/{name}/SJ.out.tab"
            for name in ("N1.1", "N2.1", "N3.1", "", "N1.1/x")
        ]
        rows = []
        for path in [
            *paths,
            "incoming/N1.1/SJ.out.tab.tmp",
            "x/incoming/N1.1/SJ.out.tab",
        ]:
            lines = [
                "\t".join(
                    map(str, (*junction, 1, 1, min(n % 5, 1), self._reads(), 0, 9))
                )
                for n, junction in enumerate(self.random.sample(self.pool, 60))
            ]
            rows += [(path, line) for line in self._damaged(lines)]
        return [(line_id, *row) for line_id, row in enumerate(rows)]

    def _labelled_lines(self) -> list[tuple]:
        lines = [
            "\t".join(
                map(
                    str,
                    (*junction, "?", self._reads(), self.random.choice(self.TISSUES)),
                )
            )
            for junction in self.random.choices(self.pool, k=400)
        ]
        extra_lines = [
            "seqname\tstart\tend\tnstrand\treads\ttissue",
            "chr1\t5\t9\t1\t1\t1\t4\t0\t9",
        ]
        return list(enumerate(self._damaged(lines) + extra_lines))

    def _verdicts(self) -> list[tuple]:
        rng = self.random
        return [
            (
                n,
                f"T{rng.randrange(20)}.1",
                rng.choice([0, 1, None, 2]),
                START_TIME + timedelta(n % 3),
            )
            for n in range(40)
        ]
