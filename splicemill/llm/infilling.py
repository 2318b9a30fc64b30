"""Apply the fill-in-the-middle (FIM) transformation to training text.

The formats are from Bavarian et al., "Efficient training of language models to fill in the middle"
(2022). Batches are processed with vectorized Arrow compute functions, with no per-row or per-unit
Python code and no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.llm.rows import wrap_in_struct, slice_by_size, to_valid_text, unboxed
from splicemill.plans.tasks import ship_package

# Patterns that tokenize UTF-8 bytes into units without gaps. Text is only split between units.
UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"[^\x80-\xBF][\x80-\xBF]*",
}
OUTPUT_TYPES = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}
TEXT_BYTES_PER_SLICE = 2**20

# This byte never occurs in valid UTF-8.
_UNIT_DELIMITER = b"\xff"
_RANDOM_DRAW_NAMES = ("first_cut", "second_cut", "choice", "order")


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform ``percent`` of the texts, ``spm_percent`` of them suffix-first."""

    unit: str = "word"
    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_PATTERNS)}")
        sentinels = self.marks
        has_nested = sum(a in b for a in sentinels for b in sentinels) > len(sentinels)
        suffixes = tuple(
            sentinel[n:] for sentinel in sentinels for n in range(1, len(sentinel))
        )
        if has_nested or any(sentinel.startswith(suffixes) for sentinel in sentinels):
            raise ValueError(
                "Marks that contain or overlap each other could not be found again"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, plan: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each ``text`` at two random unit boundaries and move the middle span to the end.

    Adds these columns, replacing any with the same names:

    - ``n_units``: the total number of units; the prefix, middle and suffix may each be empty;
    - ``form`` and ``output``: 'psm' is ``<P>prefix<S>suffix<M>middle``, 'spm' is
      ``<S>suffix<P>prefix<M>middle``, and 'plain' is the unchanged text;
    - ``prefix_chars`` and ``middle_chars``: lengths in code points, null for plain text.

    Text that is empty or contains a sentinel token is always plain, and null is treated as empty.
    Random draws come from a hash of the seed and ``doc_id``, so they are identical across retries,
    duplicate rows and all null ids. Texts are processed in full regardless of length, so each must
    fit in a task's memory. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in OUTPUT_TYPES.items())
    )
    def transform_batch(texts: pa.Array, draws: pa.Array) -> pa.Array:
        slices = slice_by_size(texts, TEXT_BYTES_PER_SLICE)
        return pa.concat_arrays(
            [_apply_infilling(texts[chunk], draws[chunk], plan) for chunk in slices]
        )

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{plan.seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = (
        F.expr(f"bigint(conv(substr(digest, {8 * index + 1}, 8), 16, 10)) AS {name}")
        for index, name in enumerate(_RANDOM_DRAW_NAMES)
    )
    transformed_df = wrap_in_struct(docs, digest=digest).select(
        "row",
        transform_batch(to_valid_text("row.text"), F.struct(*draws)).alias("result"),
    )
    return unboxed(transformed_df.select("row", "result.*"), *OUTPUT_TYPES)


def restore_text(
    output: Column, form: Column, plan: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``fill_in_middle``."""

    def extract_span(start_token: str, end_token: str | None = None) -> Column:
        tail = F.substring_index(output, start_token, -1)
        return F.substring_index(tail, end_token, 1) if end_token else tail

    prefix, suffix, middle = plan.marks
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_span(prefix, suffix),
                extract_span(middle),
                extract_span(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_span(prefix, middle),
                extract_span(middle),
                extract_span(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _apply_infilling(
    texts: pa.Array, draws: pa.StructArray, plan: InfillingConfig
) -> pa.StructArray:
    # A delimiter follows every unit, so each list ends with an empty entry and its length equals
    # the number of possible split points.
    delimited = pc.replace_substring_regex(
        texts.cast("binary"), UNIT_PATTERNS[plan.unit], rb"\0" + _UNIT_DELIMITER
    )
    units = pc.split_pattern(delimited, _UNIT_DELIMITER)
    n_boundaries = pc.list_value_length(units).cast(pa.int64())
    first_draw, second_draw, fim_draw, spm_draw = draws.flatten()
    split_points = _remainder(first_draw, n_boundaries), _remainder(
        second_draw, n_boundaries
    )
    prefix, middle, suffix = _pieces(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )

    has_sentinel = (pc.match_substring(texts, sentinel) for sentinel in plan.marks)
    is_skipped = pc.greater_equal(_remainder(fim_draw, 100), plan.percent)
    is_plain = reduce(pc.or_, [*has_sentinel, pc.equal(n_boundaries, 1), is_skipped])
    is_spm = pc.less(_remainder(spm_draw, 100), plan.spm_percent)

    prefix_parts = (plan.prefix_mark, prefix)
    suffix_parts = (plan.suffix_mark, suffix)
    spm = pc.binary_join_element_wise(
        *suffix_parts, *prefix_parts, plan.middle_mark, middle, ""
    )
    psm = pc.binary_join_element_wise(
        *prefix_parts, *suffix_parts, plan.middle_mark, middle, ""
    )
    conditions = pc.make_struct(is_plain, is_spm)
    lengths = (pc.utf8_length(span).cast(pa.int64()) for span in (prefix, middle))
    return pc.make_struct(
        pc.subtract(n_boundaries, 1),
        pc.case_when(conditions, "plain", "spm", "psm"),
        *(pc.if_else(is_plain, None, length) for length in lengths),
        pc.case_when(conditions, texts.cast(pa.string()), spm, psm),
        field_names=list(OUTPUT_TYPES),
    )


def _pieces(
    units: pa.ListArray, prefix_end: pa.Array, middle_end: pa.Array
) -> list[pa.Array]:
    """Concatenate each list's units into prefix, middle and suffix strings at its split points."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units)), pc.take(units.offsets, parent_indices)
    )
    split_points = pc.take(prefix_end, parent_indices), pc.take(
        middle_end, parent_indices
    )
    span_ids = pc.add(
        *(pc.greater_equal(positions, point).cast(pa.int8()) for point in split_points)
    )

    spans = []
    bounds = [0, prefix_end, middle_end, pc.list_value_length(units)]
    for span_id in range(3):
        end_offsets = pc.cumulative_sum(
            pc.subtract(bounds[span_id + 1], bounds[span_id])
        )
        offsets = pa.concat_arrays([pa.array([0]), end_offsets])
        span_units = pa.LargeListArray.from_arrays(
            offsets, pc.filter(flat_units, pc.equal(span_ids, span_id))
        )
        spans.append(pc.binary_join(span_units, b"").cast(pa.string()))
    return spans


def _remainder(dividends: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(dividends, pc.multiply(pc.divide(dividends, divisors), divisors))
