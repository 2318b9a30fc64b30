"""Prune transcripts without read support from an annotation, cascading to dependent records.

A ``Parent`` item references every record with that ``ID`` in the same sequence and version. An id
*survives* if at least one of its records is neither unsupported nor dependent only on removed ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.attributes import (
    parse_attribute_items,
    decode_attribute_value,
    split_raw_items,
)
from splicemill.functions.text import percent_decode
from splicemill.operators.hierarchy import ID_SCOPE
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.plans.salting import join_lookup
from splicemill.plans.sizing import LINE_BLOCK, is_small, materialize_lookup
from splicemill.plans.windows import first_per_group
from splicemill.schemas import VERSION_COLUMN
from splicemill.sources.gff3 import with_raw_attributes
from splicemill.storage.parquet import IterationState, materialize, materialize_text

OUTCOMES = ("kept", "unsupported", "descendant", "emptied")
SCORE_COLUMNS = ("unique_reads", "rna2sj_cds")

_ID = [*ID_SCOPE, "id"]
_PARENT = [*ID_SCOPE, "parent"]
_IS_UNSUPPORTED = "unique_reads <=> 0"


def assign_pruning_outcomes(
    records: DataFrame, transcript_scores: DataFrame
) -> DataFrame:
    """Assign each GFF3 record its transcript's ``SCORE_COLUMNS`` and the first matching ``outcome``.

    - 'unsupported': the transcript referenced by its own ``transcript_id`` has 0 reads;
    - 'descendant': it has parent records, and all are unsupported or descendants, to any depth;
    - 'emptied': it has no parent record and all its children were removed, such as a gene with no
      remaining transcripts;
    - 'kept': all others, such as unscored transcripts, shared exons and otherwise unaffected cycles.

    A transcript shared by several genes takes its scores from the lowest gene id. ``parents`` lists
    a kept record's parent ids in order, excluding those that reference only removed records; it is
    null for other outcomes. Also returns ``line_id``, ``annotation_version`` and ``line_text``.
    """
    scored = _with_scores(records, transcript_scores)
    parent_refs = scored.selectExpr(
        *ID_SCOPE, "line_id", "unique_reads", "explode(parents) AS id"
    )
    parent_ids = materialize(
        parent_refs.groupBy(*_ID).agg(
            F.expr(f"bool_and({_IS_UNSUPPORTED}) AS deserted")
        )
    )
    parent_records = materialize(
        scored.select(*_ID, "line_id", "unique_reads", "parents").join(parent_ids, _ID)
    )
    missing_ids = _materialize_if_large(_find_missing_ids(parent_ids, parent_records))
    # Only a supported record with a missing parent or no remaining children depends on other records.
    missing_parent_refs = join_lookup(
        parent_refs.filter(f"NOT {_IS_UNSUPPORTED}"), missing_ids, _ID, [LINE_BLOCK]
    )
    childless_parents = parent_records.filter(
        f"deserted AND NOT {_IS_UNSUPPORTED}"
    ).select("line_id", "deserted")
    affected_lines = materialize_lookup(
        missing_parent_refs.unionByName(childless_parents, allowMissingColumns=True)
        .groupBy("line_id")
        .agg(
            F.expr("bool_or(deserted) AS deserted"),
            F.expr("collect_set(id) FILTER (WHERE fell) AS lost"),
            F.expr("collect_set(id) AS missing"),
        )
    )
    has_no_surviving_parent = "size(array_except(parents, missing)) = 0"
    # A record with a surviving parent is never a 'descendant'; it is removed only if unsupported.
    outcome_expr = f"""CASE WHEN {_IS_UNSUPPORTED} THEN 'unsupported'
                       WHEN {has_no_surviving_parent} AND size(lost) > 0 THEN 'descendant'
                       WHEN {has_no_surviving_parent} AND deserted THEN 'emptied' ELSE 'kept' END"""
    remaining_parents_expr = (
        "filter(parents, parent -> array_contains(lost, parent) IS NOT TRUE)"
    )
    return scored.join(affected_lines, "line_id", "left").selectExpr(
        "line_id",
        VERSION_COLUMN,
        f"{outcome_expr} AS outcome",
        *SCORE_COLUMNS,
        f"IF({outcome_expr} = 'kept', {remaining_parents_expr}, NULL) AS parents",
        "line_text",
    )


def format_published_lines(outcomes: DataFrame, in_place: bool = False) -> DataFrame:
    """Rewrite the ``line_text`` of the records kept by ``assign_pruning_outcomes``.

    Non-null scores are appended as attributes, replacing existing attributes of the same name.
    Removed parents are dropped from the ``Parent`` list. All other text is preserved verbatim.
    With ``in_place``, all other columns and the removed records are also returned, unchanged.
    """
    parent_items = split_raw_items("substr(pair, instr(pair, '=') + 1)")
    is_kept = f"item -> array_contains(parents, {percent_decode('item')})"
    pruned_parent_expr = f"""concat(substring_index(pair, '=', 1), '=',
                           array_join(filter({parent_items}, {is_kept}), ','))"""
    has_removed_parent = f"n + 1 = array_position(keys, 'Parent') AND size({parent_items}) > size(parents)"
    is_stale_score = " OR ".join(
        f"keys[n] <=> '{name}' AND {name} IS NOT NULL" for name in SCORE_COLUMNS
    )
    edited_expr = f"""array_join(filter(transform(pairs, (pair, n) -> IF({has_removed_parent}, {pruned_parent_expr}, pair)),
                                   (pair, n) -> NOT ({is_stale_score})), ';')"""
    score_attributes = ", ".join(f"concat('{name}=', {name})" for name in SCORE_COLUMNS)
    contains_score_name = " OR ".join(
        f"contains(line_text, '{name}')" for name in SCORE_COLUMNS
    )

    # Only parse lines that may contain a removed parent or an existing score.
    needs_parsing = f"size(parents) = 0 OR line_text RLIKE 'Parent *=[^;]*,' OR {contains_score_name}"
    attributes_expr = r"substring_index(line_text, '\t', -1)"
    pairs_expr = f"IF(outcome = 'kept' AND ({needs_parsing}), split({attributes_expr}, ';'), NULL)"
    with_pairs = with_pushdown_barrier(outcomes, pairs=pairs_expr)
    key_expr = "IF(contains(pair, '='), trim(substring_index(pair, '=', 1)), NULL)"
    with_keys = with_pushdown_barrier(
        with_pairs, keys=f"transform(pairs, pair -> {key_expr})"
    )
    with_edits = with_pushdown_barrier(
        with_keys,
        edited=f"ifnull({edited_expr}, {attributes_expr})",
        added=f"concat_ws(';', {score_attributes})",
    )
    separator_expr = "IF(added = '' OR endswith(edited, ';'), '', ';')"
    line_expr = rf"concat(substring_index(line_text, '\t', 8), '\t', edited, {separator_expr}, added)"
    lines = with_edits.withColumn(
        "line_text", F.expr(f"IF(outcome = 'kept', {line_expr}, line_text)")
    )
    if in_place:
        return lines.select(*outcomes.columns)
    return lines.filter("outcome = 'kept'").select("line_id", "line_text")


def _with_scores(records: DataFrame, transcript_scores: DataFrame) -> DataFrame:
    join_keys = [*ID_SCOPE, "transcript_id"]
    raw = with_raw_attributes(
        records, raw_id="ID", raw_parents="Parent", raw_name="transcript_id"
    )
    parsed = raw.selectExpr(
        "line_id",
        *ID_SCOPE,
        "line_text",
        f"{decode_attribute_value('raw_id')} AS id",
        f"{parse_attribute_items('raw_parents')} AS parents",
        f"{decode_attribute_value('raw_name')} AS transcript_id",
    )
    scores = first_per_group(transcript_scores, join_keys, "gene_id").select(
        *join_keys, *SCORE_COLUMNS
    )
    scores = _materialize_if_large(scores)
    parsed = parsed if is_small(scores) else materialize_text(parsed)
    return materialize_text(
        join_lookup(parsed, scores, join_keys, [LINE_BLOCK], "left")
    )


def _materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a table for a single ``join_lookup``, unless it is small enough to broadcast."""
    return df if is_small(df) else materialize(df)


def _find_missing_ids(parent_ids: DataFrame, parent_records: DataFrame) -> DataFrame:
    """Return the ``parent_ids`` that do not survive; ``fell`` is true for those that had a record.

    Ids flagged ``deserted`` are excluded, since only unsupported records reference them.
    """
    return (
        parent_ids.filter("NOT deserted")
        .selectExpr(*_ID, "false AS has_record", "false AS stands")
        .union(parent_records.filter("NOT deserted").selectExpr(*_ID, "true", "false"))
        .union(_find_surviving_ids(parent_records).selectExpr(*_ID, "true", "true"))
        .groupBy(*_ID)
        .agg(F.expr("bool_or(has_record) AS fell"), F.expr("bool_or(stands) AS stands"))
        .filter("NOT stands")
        .drop("stands")
    )


def _find_surviving_ids(parent_records: DataFrame) -> DataFrame:
    """Find the ids in ``parent_records`` that survive. Leaves, the bulk of records, are not needed.

    An id depends on the parents of its supported records, and on itself if one of them has none. It
    is removed when no dependencies remain. Each iteration drops removed ids and skips over ids with
    a single dependency (pointer jumping), so a chain of length n takes O(log n) iterations.
    No iteration is needed unless an id depends on one that has only unsupported records.
    """
    parent_status = (
        parent_records.groupBy(*_ID)
        .agg(F.expr(f"bool_and({_IS_UNSUPPORTED})"))
        .toDF(*_PARENT, "fell")
    )
    links = (
        parent_records.filter(f"NOT {_IS_UNSUPPORTED}")
        .selectExpr(
            *_ID,
            "line_id",
            "explode(IF(size(parents) > 0, parents, array(id))) AS parent",
        )
        .join(parent_status, _PARENT, "left")
        .selectExpr("*", "count(fell) OVER (PARTITION BY line_id) AS n_known")
        .filter("fell IS NOT NULL OR n_known = 0")
    )
    dependency_expr = "CASE WHEN n_known = 0 THEN id WHEN NOT fell THEN parent END"
    state = IterationState()
    dependencies, metrics = state.advance(
        links.selectExpr(*_ID, f"{dependency_expr} AS parent").distinct(),
        unsettled="count_if(parent IS NULL)",
    )
    dependencies = dependencies.dropna()
    while metrics["unsettled"]:
        next_hops = materialize(
            dependencies.groupBy(*_ID)
            .agg(F.expr("IF(min(parent) = max(parent), min(parent), id)"))
            .toDF(*_PARENT, "onward")
        )
        with_next_hop = join_lookup(dependencies, next_hops, _PARENT, ["id"], "left")
        dependencies, metrics = state.advance(
            with_next_hop.selectExpr(*_ID, "onward AS parent").distinct(),
            unsettled="count_if(parent IS NULL)",
        )
        dependencies = dependencies.dropna()
    return dependencies.select(*_ID)
