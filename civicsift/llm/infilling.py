"""Fill-in-the-middle training texts.

A text is cut into units: runs of ASCII letters, and every other character by
itself.  Two cut points drawn from a hash of the document's id part the units
into a prefix, a middle and a suffix.  These are written behind marks, in one of
two orders, so that a model learns to fill a gap from both of its sides.

Arrow's compute functions do this for a batch at a time: the units form one
list per text, are flattened beside the index of their text, numbered, filtered
by the part they belong to, put into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices

UNIT = r"([A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# A byte that UTF-8 never uses, so it can part the units of any text.
_GAP = b"\xff"

SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


def hash_draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 for each id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def unit_lists(texts: pa.Array) -> pa.ListArray:
    """The units of each text as bytes, behind one empty string."""
    parted = pc.replace_substring_regex(texts, UNIT, _GAP + rb"\1")
    return pc.split_pattern(parted.view(pa.binary()), _GAP)


def remainder(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def joined(units: pa.Array, inside: pa.Array, sizes: pa.Array) -> pa.Array:
    """One text for each of ``sizes``, joined from as many of the units that are ``inside``."""
    offsets = np.append(0, pc.cumulative_sum(sizes).to_numpy()).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.filter(units, inside)), b"").view(pa.string())


def rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The training texts of a batch that holds each text's form and its two drawn numbers."""
    texts, form = batch.column("text"), batch.column("form")
    lists = unit_lists(texts)
    sizes = pc.list_value_length(lists).cast(pa.int64())  # one more than there are units
    draws = [remainder(batch.column(c), sizes) for c in ("draw_1", "draw_2")]
    first, last = pc.min_element_wise(*draws), pc.max_element_wise(*draws)

    units, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pc.subtract(pc.cumulative_sum(sizes), sizes)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(starts, owners))
    after_first = pc.greater(ordinal, pc.take(first, owners))
    after_last = pc.greater(ordinal, pc.take(last, owners))
    prefix = joined(units, pc.invert(after_first), pc.add(first, 1))
    middle = joined(units, pc.and_not(after_first, after_last), pc.subtract(last, first))
    suffix = joined(units, after_last, pc.subtract(pc.subtract(sizes, 1), last))

    plain = pc.equal(form, PLAIN)
    output = pc.case_when(
        pc.make_struct(plain, pc.equal(form, PREFIX_FIRST)),
        texts,
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
    )
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"),
        pc.subtract(sizes, 1),
        form,
        pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        output,
    ], names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The training text of every document, in ``output``.

    Needs ``doc_id`` and ``text``; other columns are left out.  ``form`` says how
    the output is built: ``psm`` puts the prefix first, ``spm`` the suffix, and
    ``plain`` is the text as it was.  ``plain_percent`` of all documents stay
    plain, and so do empty texts and those that hold one of the marks.  Of the
    others, ``suffix_first_percent`` start with the suffix.  Null texts count as
    empty and null ids share one draw.  Rows that share an id each give a row,
    and an empty table gives an empty one.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield rearranged(part)

    text = F.coalesce("text", F.lit(""))
    draws = hash_draws(F.col("doc_id"), seed)
    form = (
        F.when((text == "") | text.rlike(ANY_MARK) | (draws[2] % 100 >= 100 - plain_percent), PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    drawn = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"),
        draws[0].alias("draw_1"), draws[1].alias("draw_2"),
    )
    return drawn.mapInArrow(transform, SCHEMA)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of this form was built from."""
    parts = F.split(output, ANY_MARK)
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
