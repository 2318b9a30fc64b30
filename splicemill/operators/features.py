"""Normalize GENCODE and RefSeq GFF3 records into one table of exon and CDS features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.attributes import (
    parse_attribute_items,
    decode_attribute_value,
)
from splicemill.functions.text import parse_unsigned_int
from splicemill.operators.hierarchy import (
    ID_SCOPE,
    deduplicate_by_id,
    with_id_and_parents,
)
from splicemill.plans.salting import join_lookup
from splicemill.schemas import FEATURES, GENE_COLUMNS, VERSION_COLUMN, column_names
from splicemill.sources.gff3 import with_raw_attributes
from splicemill.storage.parquet import materialize

IS_EXON_OR_CDS = "feature_type IN ('exon', 'CDS')"
IS_REFSEQ = f"startswith({VERSION_COLUMN}, 'r') OR startswith({VERSION_COLUMN}, 'R')"

_POSITION_COLUMNS = ["seqname", "feature_type", "start_pos", "end_pos", "strand"]
_INHERITED_COLUMNS = ["gene_id", "gene_name", "gene_type", "transcript_id"]
_GENE_ID_PREFIX = "GeneID:"


def extract_release_features(records: DataFrame, version: str) -> DataFrame:
    """Extract one version's features, as RefSeq if its name starts with r or R, else as GENCODE."""
    extract_features = (
        refseq_features if version.startswith(("r", "R")) else gencode_features
    )
    return extract_features(records).selectExpr(*column_names(FEATURES))


def compute_gene_regions(features: DataFrame) -> DataFrame:
    """Compute the ``region_start`` and ``region_end`` spanning each gene, regardless of type."""
    bounds = F.min("start_pos").alias("region_start"), F.max("end_pos").alias(
        "region_end"
    )
    return features.filter("gene_id IS NOT NULL").groupBy(*GENE_COLUMNS).agg(*bounds)


def normalize_features(records: DataFrame) -> DataFrame:
    """Extract features from any mix of annotation versions, parsing each in its own dialect."""
    return gencode_features(records).unionByName(
        refseq_features(records).drop("parent_id")
    )


def gencode_features(records: DataFrame) -> DataFrame:
    """Extract features from GENCODE records, which carry their own gene attributes.

    A record without ``transcript_id`` produces one row per distinct parent.
    """
    attribute_keys = [*_INHERITED_COLUMNS, "exon_id", "exon_number"]
    raw = with_raw_attributes(
        records.filter(f"NOT ({IS_REFSEQ}) AND {IS_EXON_OR_CDS}"),
        raw_parents="Parent",
        **{f"raw_{key}": key for key in attribute_keys},
    )
    decoded_exprs = {
        key: decode_attribute_value(f"raw_{key}") for key in attribute_keys
    }
    transcript_ids_expr = (
        f"IF(raw_transcript_id = '', array_distinct({parse_attribute_items('raw_parents')}), "
        f"array({decoded_exprs['transcript_id']}))"
    )
    return raw.selectExpr(
        VERSION_COLUMN,
        "line_id",
        *_POSITION_COLUMNS,
        *(
            f"{decoded_exprs[key]} AS {key}"
            for key in ("gene_id", "gene_name", "gene_type")
        ),
        f"explode({transcript_ids_expr}) AS transcript_id",
        f"{decoded_exprs['exon_id']} AS exon_id",
        f"{parse_unsigned_int(decoded_exprs['exon_number'], 'int')} AS exon_number",
    )


def refseq_features(records: DataFrame) -> DataFrame:
    """Extract features from RefSeq records, with one row per record and parent.

    Null gene and transcript columns fall back to the parent's values, then the grandparent's.
    Parents are joined by id, so the result does not depend on line order.
    """
    parsed = materialize(_extract_refseq_attributes(records.filter(IS_REFSEQ)))
    parent_records = materialize(_select_parent_records(parsed))
    parents = materialize(_inherit_from_parents(parent_records, parent_records))
    children = parsed.filter(IS_EXON_OR_CDS).selectExpr(
        "*", "explode(parents) AS parent_id"
    )
    return with_refseq_exon_ids(_inherit_from_parents(children, parents)).selectExpr(
        VERSION_COLUMN, "line_id", "parent_id", *column_names(FEATURES)
    )


def with_refseq_exon_ids(records: DataFrame) -> DataFrame:
    """Parse ``exon_id`` and ``exon_number`` from an ``id`` such as ``exon-NM_1.1-2``."""
    exon_number_expr = parse_unsigned_int("get(split(exon_id, '-'), 1)", "int")
    return records.selectExpr(
        "*",
        "IF(startswith(id, 'exon-') OR startswith(id, 'CDS-'), substr(id, instr(id, '-') + 1), "
        "NULL) AS exon_id",
    ).selectExpr("*", f"{exon_number_expr} AS exon_number")


def _extract_refseq_attributes(records: DataFrame) -> DataFrame:
    """Parse each record's id, parents and its own gene and transcript attributes."""
    raw = with_raw_attributes(
        with_id_and_parents(records),
        raw_xrefs="Dbxref",
        raw_name="gene",
        raw_type="gene_biotype",
        raw_transcript="transcript_id",
    )
    gene_ids = f"filter({parse_attribute_items('raw_xrefs')}, x -> startswith(x, '{_GENE_ID_PREFIX}'))"
    return raw.selectExpr(
        VERSION_COLUMN,
        "line_id",
        *_POSITION_COLUMNS,
        "id",
        "parents",
        f"substr(get({gene_ids}, 0), {len(_GENE_ID_PREFIX) + 1}) AS gene_id",
        f"{decode_attribute_value('raw_name')} AS gene_name",
        f"{decode_attribute_value('raw_type')} AS gene_type",
        f"{decode_attribute_value('raw_transcript')} AS transcript_id",
    )


def _select_parent_records(records: DataFrame) -> DataFrame:
    """Select the records referenced as parents, each with its own first parent as ``parent_id``.

    Most records are leaves, which can be dropped because nothing inherits from them.
    """
    columns = ["line_id", "id", "get(parents, 0) AS parent_id", *_INHERITED_COLUMNS]
    parent_ids = records.selectExpr(*ID_SCOPE, "explode(parents) AS id").distinct()
    return deduplicate_by_id(records.selectExpr(*ID_SCOPE, *columns)).join(
        parent_ids, [*ID_SCOPE, "id"]
    )


def _inherit_from_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Fill each child's null gene and transcript columns from its parent, joined on ``parent_id``."""
    lookup = parents.selectExpr(
        *ID_SCOPE,
        "id AS parent_id",
        *(f"{name} AS parent_{name}" for name in _INHERITED_COLUMNS),
    )
    return join_lookup(
        children, lookup, [*ID_SCOPE, "parent_id"], ["line_id"], "left"
    ).selectExpr(
        *(
            (
                f"ifnull({name}, parent_{name}) AS {name}"
                if name in _INHERITED_COLUMNS
                else name
            )
            for name in children.columns
        )
    )
