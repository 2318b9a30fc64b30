"""Resolve the GFF3 record hierarchy defined by the ``ID`` and ``Parent`` attributes."""

from functools import reduce

from pyspark.sql import DataFrame

from splicemill.functions.attributes import (
    parse_attribute_items,
    decode_attribute_value,
)
from splicemill.plans.salting import join_lookup
from splicemill.plans.windows import first_per_group
from splicemill.schemas import VERSION_COLUMN
from splicemill.sources.gff3 import with_raw_attributes
from splicemill.storage.parquet import materialize, materialize_with_metrics

# Record ids are scoped to an annotation version and sequence.
ID_SCOPE = [VERSION_COLUMN, "seqname"]


def with_id_and_parents(records: DataFrame) -> DataFrame:
    """Add each record's decoded ``id`` and its distinct ``parents`` in their original order."""
    return with_raw_attributes(records, raw_id="ID", raw_parents="Parent").selectExpr(
        "* EXCEPT (raw_id, raw_parents)",
        f"{decode_attribute_value('raw_id')} AS id",
        f"array_distinct({parse_attribute_items('raw_parents')}) AS parents",
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Deduplicate records by id, keeping the first line and dropping null ids."""
    return first_per_group(
        records.filter("id IS NOT NULL"), [*ID_SCOPE, "id"], "line_id"
    )


def find_feature_roots(records: DataFrame) -> DataFrame:
    """Find each record's root by following first-parent links to any depth.

    ``status`` is 'rooted', 'orphan' if the chain ends at a missing parent, or 'cycle'. Most records
    are leaves, so only parents are resolved iteratively; the leaves then need a single join.
    """
    links = materialize(_link_to_first_parent(records))
    children = links.filter("status IS NULL")
    parent_line_ids = children.selectExpr("ancestor AS line_id").distinct()
    parents = _resolve_ancestors(links.join(parent_line_ids, "line_id", "left_semi"))
    return (
        links.filter("status IS NOT NULL")
        .union(_advance_ancestor_pointers(children, parents))
        .selectExpr(
            "line_id",
            "ifnull(status, 'cycle') AS status",
            "IF(status IS NULL, NULL, ancestor) AS root_line_id",
            "root_type",
            "int(IF(status IS NULL, NULL, depth)) AS depth",
        )
    )


def _resolve_ancestors(links: DataFrame) -> DataFrame:
    """Resolve root ancestors by pointer jumping, doubling the distance covered in each iteration.

    If an iteration resolves no records, all remaining ones lead into cycles and keep a null status.
    """
    metric_exprs = {"settled": "count(status)", "climbing": "count_if(status IS NULL)"}
    state, counts = materialize_with_metrics(links, **metric_exprs)
    resolved_dfs = []
    while counts["settled"] and counts["climbing"]:
        resolved_dfs.append(state.filter("status IS NOT NULL"))
        unresolved = state.filter("status IS NULL")
        ancestors = reduce(DataFrame.union, resolved_dfs, unresolved)
        state, counts = materialize_with_metrics(
            _advance_ancestor_pointers(unresolved, ancestors), **metric_exprs
        )
    return reduce(DataFrame.union, resolved_dfs, state)


def _link_to_first_parent(records: DataFrame) -> DataFrame:
    """Link each record to its first parent's line, or mark it 'rooted' or 'orphan' if it has none."""
    parsed = materialize(
        with_id_and_parents(records).selectExpr(
            *ID_SCOPE, "line_id", "feature_type", "id", "get(parents, 0) AS link"
        )
    )
    parent_lookup = materialize(
        deduplicate_by_id(parsed).selectExpr(
            *ID_SCOPE, "id AS link", "line_id AS parent_line"
        )
    )
    roots = parsed.filter("link IS NULL").selectExpr("*", "bigint(NULL) AS parent_line")
    children = join_lookup(
        parsed.filter("link IS NOT NULL"),
        parent_lookup,
        [*ID_SCOPE, "link"],
        ["line_id"],
        "left",
    )
    return children.unionByName(roots).selectExpr(
        "line_id",
        "CASE WHEN link IS NULL THEN 'rooted' WHEN parent_line IS NULL THEN 'orphan' END AS status",
        "ifnull(parent_line, line_id) AS ancestor",
        "IF(parent_line IS NULL, feature_type, NULL) AS root_type",
        "IF(parent_line IS NULL, 0L, 1L) AS depth",
    )


def _advance_ancestor_pointers(
    unresolved: DataFrame, ancestors: DataFrame
) -> DataFrame:
    descendants = unresolved.selectExpr(
        "line_id AS descendant", "ancestor AS line_id", "depth AS climbed"
    )
    return join_lookup(descendants, ancestors, ["line_id"], ["descendant"]).selectExpr(
        "descendant AS line_id",
        "status",
        "ancestor",
        "root_type",
        "climbed + depth AS depth",
    )
