"""Fill-in-the-middle (FIM) training examples: move a span to the end of each text so a model learns to infill it.

Three sentinels are inserted into the text buffer, then two adjacent blocks are swapped by an in-place rotation
(three reversals). The inverse rotation restores the text exactly. Based on Bavarian et al., 2022.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.text import split_words, text_bytes, slice_texts

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Reversals swap this many bytes at a time, which bounds their extra memory use.
_SWAP_CHUNK_BYTES = 1 << 16


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each segment."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def can_overlap(self) -> bool:
        """Return whether a sentinel contains another, or could form one together with adjacent text."""
        is_nested = any(left in right for left, right in permutations(self, 2))
        pairs = product(self, repeat=2)
        return is_nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM order."""

    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.sentinels.can_overlap():
            raise ValueError(
                "Sentinels must not contain or overlap one another, or texts could not be restored"
            )


def apply_fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform to ``text``, and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Each text is split at two unit boundaries. A unit is a word with its leading whitespace, or the text's
    trailing whitespace. The split points and form are chosen using only a hash of the seed and ``doc_id``.
    Form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle, each preceded by its sentinel.
    Both lengths are in code points, and are null for form ``plain``, which leaves the text unchanged.

    Null and empty texts have no units and stay plain, as do texts containing a sentinel and rows with a null ID.
    Equal split points give an empty middle, and duplicate rows get identical results. Texts are never truncated.
    No shuffle is required, and empty input produces empty output.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("row.doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = F.col("row.text")
    should_transform = (text != "") & (draws[2] % 100 < config.percent)
    for sentinel in config.sentinels:
        should_transform &= ~text.contains(sentinel.decode())
    fim_form = F.when(
        draws[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)

    @F.arrow_udf(
        "text STRING, n_units BIGINT, prefix_chars BIGINT, middle_chars BIGINT"
    )
    def apply_fim_udf(
        texts: pa.Array, forms: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draw_pairs = np.column_stack(
            [draw.fill_null(0).to_numpy() for draw in (first_draws, second_draws)]
        )
        chunks = slice_texts(texts)
        return pa.concat_arrays(
            [
                _split_and_rearrange(
                    texts[chunk], forms[chunk], draw_pairs[chunk], config.sentinels
                )
                for chunk in chunks
            ]
        )

    with_form_df = pack_rows(docs).withColumn(
        "form", F.when(should_transform, fim_form).otherwise(PLAIN)
    )
    return unpack_rows(
        with_form_df.withColumn("cut", apply_fim_udf(text, "form", *draws[:2])),
        "form",
        text="coalesce(cut.text, row.text)",
        n_units="cut.n_units",
        prefix_chars="cut.prefix_chars",
        middle_chars="cut.middle_chars",
    )


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Invert :func:`apply_fill_in_middle` using only the ``text`` and ``form`` columns.

    A text is unchanged if it is null, its form is plain or null, or its sentinels are missing or out of order.
    """

    def iter_restored(texts: pa.Array, forms: pa.Array) -> Iterator[bytearray | None]:
        for text, form in zip(texts, forms.to_pylist(), strict=True):
            buffer = bytearray(text.as_buffer() or b"")
            yield buffer if undo_fim_in_place(buffer, form, sentinels) else None

    @F.arrow_udf("string")
    def undo_fim_udf(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(iter_restored(texts, forms), pa.binary()).view(pa.string())

    fim_text = F.when(
        F.col("row.form").isin(PREFIX_FIRST, SUFFIX_FIRST), F.col("row.text")
    )
    return unpack_rows(
        pack_rows(examples),
        text=F.coalesce(undo_fim_udf(fim_text, "row.form"), "row.text"),
    )


def apply_fim_in_place(
    text: bytearray,
    middle_start: int,
    middle_stop: int,
    form: str,
    sentinels: Sentinels,
) -> None:
    """Rearrange ``text`` into ``form`` in place, given the byte offsets of its middle segment."""
    text[middle_stop:middle_stop] = sentinels.suffix
    text[middle_start:middle_start] = sentinels.middle
    text[:0] = sentinels.prefix
    middle_pos = len(sentinels.prefix) + middle_start
    suffix_pos = len(sentinels.prefix) + len(sentinels.middle) + middle_stop
    rotate_in_place(text, 0 if form == SUFFIX_FIRST else middle_pos, suffix_pos)


def undo_fim_in_place(text: bytearray, form: str, sentinels: Sentinels) -> bool:
    """Invert :func:`apply_fim_in_place` in place, and return whether the text was in the given form."""
    prefix_pos, suffix_pos, middle_pos = map(text.find, sentinels)
    first_pos, second_pos = (
        (suffix_pos, prefix_pos) if form == SUFFIX_FIRST else (prefix_pos, suffix_pos)
    )
    if not 0 == first_pos < second_pos < middle_pos:
        return False
    rotate_in_place(
        text, suffix_pos, prefix_pos if form == SUFFIX_FIRST else middle_pos
    )
    for sentinel in sentinels:
        pos = text.index(sentinel)
        del text[pos : pos + len(sentinel)]
    return True


def rotate_in_place(text: bytearray, start: int, split: int) -> None:
    """Swap the blocks ``text[start:split]`` and ``text[split:]`` in place."""
    data = np.frombuffer(text, np.uint8)
    for block in (data[start:split], data[split:], data[start:]):
        _reverse_in_place(block)


def _reverse_in_place(block: np.ndarray) -> None:
    front = block[: len(block) // 2]
    back = block[::-1][: len(block) // 2]
    for start in range(0, len(front), _SWAP_CHUNK_BYTES):
        chunk = slice(start, start + _SWAP_CHUNK_BYTES)
        front[chunk], back[chunk] = back[chunk], front[chunk].copy()


def _split_and_rearrange(
    texts: pa.Array, forms: pa.Array, draws: np.ndarray, sentinels: Sentinels
) -> pa.StructArray:
    """Find all unit boundaries in one scan, then rearrange each non-plain text at the two selected by ``draws``."""
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[split_words(texts).stops] = True
    boundaries = np.flatnonzero(is_boundary)
    first_boundary_indices = np.searchsorted(boundaries, offsets)
    unit_counts = np.diff(first_boundary_indices)
    split_points = boundaries[
        first_boundary_indices[:-1, None] + np.sort(draws % (unit_counts[:, None] + 1))
    ]

    segment_offsets = np.column_stack([offsets[:-1], split_points])
    char_counts = np.diff(
        segment_offsets
        - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), segment_offsets)
    )

    outputs: list[bytearray | None] = [None] * len(texts)
    for row, form in enumerate(forms.to_pylist()):
        if form != PLAIN:
            outputs[row] = bytearray(data[offsets[row] : offsets[row + 1]].data)
            apply_fim_in_place(
                outputs[row], *(split_points[row] - offsets[row]), form, sentinels
            )
    is_plain = np.array([output is None for output in outputs])
    columns = [
        pa.array(outputs, pa.binary()).view(pa.string()),
        unit_counts,
        *(pa.array(n, mask=is_plain) for n in char_counts.T),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_units", "prefix_chars", "middle_chars"]
    )
