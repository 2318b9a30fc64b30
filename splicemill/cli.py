"""Run the batch jobs, or any built-in query, from the command line."""

import argparse
import json
import sys
from typing import Any

from splicemill.errors import SpliceMillError
from splicemill.jobs.annotate import annotate_release
from splicemill.jobs.ingest import ingest_sample_folders
from splicemill.jobs.publish import export_tissue_peaks, lookup_peaks, publish_release
from splicemill.jobs.score import build_labelled_file, score_cohort, score_labelled_file
from splicemill.queries.catalog import QUERIES
from splicemill.session import build_session
from splicemill.sources.bed import read_regions
from splicemill.storage.exports import write_tsv
from splicemill.storage.parquet import materialize_with_count
from splicemill.storage.releases import Run

# Each option is passed to its job as a keyword argument named by ``dest`` (default: the option name).
_OPTIONS = {
    "version": {
        "required": True,
        "help": "annotation version: g27 is GENCODE, r110 is RefSeq",
    },
    "gff3": {
        "required": True,
        "dest": "path",
        "help": "plain or gzip GFF3 file, folder or glob",
    },
    "samples": {"required": True, "help": "folder that holds <sample>/SJ.out.tab"},
    "sheet": {"required": True, "help": "tab-separated SDRF sample sheet"},
    "file": {
        "required": True,
        "dest": "path",
        "help": "six-column junction file with tissues",
    },
    "export": {"required": True, "help": "folder that export-peaks wrote"},
    "regions": {"required": True, "help": "BED file of the regions to fetch"},
    "name": {"required": True, "choices": sorted(QUERIES), "metavar": "QUERY"},
    "tables": {"required": True, "help": "folder of landing tables"},
    "output": {"required": True, "help": "folder for the results"},
    "lenient": {
        "action": "store_false",
        "dest": "strict",
        "help": "set bad lines and unlisted samples aside",
    },
    "single-file": {
        "action": "store_true",
        "help": "write each text export as one file",
    },
    "introns": {
        "dest": "intron_file",
        "help": "intron TSV to score instead of the stored introns",
    },
    "legacy-key": {
        "action": "store_false",
        "dest": "key_on_seqname",
        "help": "key peaks by coordinates alone, as older runs did",
    },
}


def _run_annotate(**options) -> dict[str, Any]:
    """Derive and store an annotation's exons and introns."""
    return _summarize_run(annotate_release(build_session(), **options))


def _run_score(**options) -> dict[str, Any]:
    """Score a stored annotation against a folder of samples."""
    return _summarize_run(score_cohort(build_session(), **options))


def _run_score_labelled(**options) -> dict[str, Any]:
    """Score a stored annotation against a single tissue-labelled junction file."""
    return _summarize_run(score_labelled_file(build_session(), **options))


def _run_build_labelled(**options) -> dict[str, Any]:
    """Convert a folder of samples to the six-column labelled format."""
    return {"unlisted_samples": build_labelled_file(build_session(), **options)}


def _run_ingest(samples: str, sheet: str, output: str) -> dict[str, Any]:
    """Add new or changed sample folders to a typed archive."""
    archive = ingest_sample_folders(build_session(), samples, sheet, output)
    return {
        "rows": archive.junctions().count(),
        "quarantined": archive.quarantine().count(),
    }


def _run_publish(**options) -> dict[str, Any]:
    """Publish an annotation with its scores, excluding unsupported transcripts."""
    return _summarize_run(publish_release(build_session(), **options))


def _run_export_peaks(**options) -> dict[str, Any]:
    """Export the tissue peaks of a folder of samples, with a position index."""
    return {"folder": export_tissue_peaks(build_session(), **options).folder()}


def _run_lookup(
    export: str, regions: str, output: str, single_file: bool
) -> dict[str, Any]:
    """Write the exported peaks that overlap each region as gzip TSV."""
    peaks, row_count = materialize_with_count(
        lookup_peaks(export, read_regions(build_session(), regions))
    )
    write_tsv(peaks, output, peaks.columns, single_file)
    return {"folder": output, "rows": row_count}


def _list_queries() -> dict[str, Any]:
    """List the built-in queries and their descriptions."""
    return {name: query.__doc__ for name, query in QUERIES.items()}


def _run_query(name: str, tables: str, output: str) -> dict[str, Any]:
    """Run a built-in query and write its result as Parquet."""
    QUERIES[name](build_session(), tables).write.parquet(output)
    return {"folder": output}


def _summarize_run(run: Run) -> dict[str, Any]:
    return {"folder": run.path, **run.report()}


_SCORING_OPTIONS = ["output", "lenient", "single-file", "introns", "legacy-key"]
_COMMANDS = {
    "annotate": (_run_annotate, ["version", "gff3", "output", "single-file"]),
    "score": (_run_score, ["version", "samples", "sheet", *_SCORING_OPTIONS]),
    "score-labelled": (_run_score_labelled, ["version", "file", *_SCORING_OPTIONS]),
    "build-labelled": (
        _run_build_labelled,
        ["samples", "sheet", "output", "lenient", "single-file"],
    ),
    "ingest": (_run_ingest, ["samples", "sheet", "output"]),
    "publish": (_run_publish, ["version", "gff3", "output", "single-file"]),
    "export-peaks": (_run_export_peaks, ["samples", "sheet", "output", "lenient"]),
    "lookup": (_run_lookup, ["export", "regions", "output", "single-file"]),
    "list": (_list_queries, []),
    "query": (_run_query, ["name", "tables", "output"]),
}


def main(argv: list[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    parser = argparse.ArgumentParser(prog="splicemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    try:
        report = handler(**options)
    except SpliceMillError as error:
        sys.exit(f"splicemill: {error}")
    print(json.dumps(report, indent=2))
