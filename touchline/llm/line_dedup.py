"""Deduplicate runs of lines with the winnowing algorithm, using only built-in DataFrame functions.

Each n-gram of ``gram`` consecutive lines is hashed, and the minimum hash in each window becomes a fingerprint.
This guarantees that two occurrences of a sufficiently long run share a fingerprint. Each fingerprint stores
its surrounding line hashes, so a match can be extended without reading the other document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, let
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch

_LINES_SQL = r"split(row.text, '\n')"
_TRIMMED_LINE_SQL = r"btrim(line, ' \t\r')"


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove every run of ``min_lines`` lines that also starts earlier in its document or in one with a lower ID.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are ignored and never
    removed. Duplicates are detected in the original input, and a run may overlap its earlier occurrence.
    Replaces ``text`` with the remaining lines and adds ``n_lines`` (excluding blank lines), ``n_removed``
    and ``removed_lines`` (zero-based line numbers, counting blank lines).

    Duplicate rows get identical results; different texts with the same ID are ordered by hash. A row with
    a null ID is unchanged and does not affect other rows. A null text has no lines and stays null.
    Texts are searched in full regardless of length. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    gram = (min_lines + 1) // 2
    rows = pack_rows(docs).selectExpr(
        "row", "struct(bigint(row.doc_id) AS id, xxhash64(row.text) AS version) AS doc"
    )
    with working_scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.store(
            _fingerprints(rows.filter("row.doc_id IS NOT NULL"), gram, min_lines)
        )
        matches = scratch.store(_extend_matches(scratch, fingerprints))
        duplicate_runs = matches.filter(
            f"NOT is_first AND back + {gram} + ahead >= {min_lines}"
        ).selectExpr("doc", "at - back AS start", f"at + {gram} + ahead AS stop")
        duplicate_runs = duplicate_runs.union(
            _find_residual_repeats(scratch, matches, gram, min_lines)
        )
        duplicate_lines = duplicate_runs.selectExpr(
            "doc", "explode(sequence(start, stop - 1)) AS line"
        )
        removals = duplicate_lines.groupBy("doc").agg(
            F.sort_array(F.collect_set("line")).alias("cuts")
        )
        removals = create_app_scratch(docs.sparkSession).store(removals)

    non_blank_indices_sql = f"filter(transform(lines, (line, number) -> IF({_TRIMMED_LINE_SQL} <> '', number, -1)), number -> number >= 0)"
    cleaned_sql = let(
        r"""named_struct(
            'text', array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n'),
            'n_lines', size(filled),
            'removed', removed)""",
        lines=_LINES_SQL,
        filled=non_blank_indices_sql,
        removed="transform(coalesce(cuts, array()), cut -> filled[cut])",
    )
    # Force a sort-merge join: consecutive line numbers compress so well that on-disk size could trigger an unsafe broadcast.
    joined = rows.join(removals.hint("merge"), "doc", "left")
    return unpack_rows(
        joined.selectExpr(
            "row", f"IF(row.text IS NULL, NULL, {cleaned_sql}) AS cleaned"
        ),
        text="cleaned.text",
        n_lines="bigint(coalesce(cleaned.n_lines, 0))",
        n_removed="bigint(coalesce(array_size(cleaned.removed), 0))",
        removed_lines="coalesce(cleaned.removed, array())",
    )


def _fingerprints(rows: DataFrame, gram: int, min_lines: int) -> DataFrame:
    """Select each window's minimum n-gram hash, its position ``at``, and the line hashes ``before`` (nearest first) and ``after`` it."""
    context_size = min_lines - gram
    window_sql = f"slice(grams, start + 1, {context_size + 1})"
    argmin_sql = let(
        "start + int(array_position(choices, array_min(choices))) - 1",
        choices=window_sql,
    )
    fingerprints_sql = let(
        f"""transform(array_distinct(minima), at -> named_struct(
            'fingerprint', grams[at],
            'at', at,
            'before', reverse(slice(hashes, greatest(at - {context_size}, 0) + 1, least(at, {context_size}))),
            'after', slice(hashes, at + {gram + 1}, {context_size})))""",
        hashes=f"transform(filter({_LINES_SQL}, line -> {_TRIMMED_LINE_SQL} <> ''), line -> xxhash64({_TRIMMED_LINE_SQL}))",
        grams=f"transform(hashes, (unused, start) -> xxhash64(slice(hashes, start + 1, {gram})))",
        minima=f"transform(slice(hashes, {min_lines}, size(hashes)), (unused, start) -> {argmin_sql})",
    )
    return rows.filter("row.text IS NOT NULL").selectExpr(
        "doc", f"inline({fingerprints_sql})"
    )


def _extend_matches(scratch: ScratchSpace, fingerprints: DataFrame) -> DataFrame:
    """Join each repeated fingerprint to its first occurrence and count matching lines before (``back``) and after (``ahead``)."""

    def match_length_sql(context_col: str) -> str:
        line_matches_sql = f"transform({context_col}, (line, step) -> line <=> get(first.{context_col}, step))"
        return (
            f"int(array_position(array_append({line_matches_sql}, false), false)) - 1"
        )

    first_occurrences = fingerprints.groupBy("fingerprint").agg(
        *exprs("min(struct(doc, at, before, after)) AS first", "count(*) AS positions")
    )
    joined = salted_join_by_count(
        fingerprints,
        scratch.store(first_occurrences.filter("positions > 1")),
        ["fingerprint"],
        "positions",
    )
    return joined.selectExpr(
        *fingerprints.columns,
        "doc = first.doc AND at = first.at AS is_first",
        f"{match_length_sql('before')} AS back",
        f"{match_length_sql('after')} AS ahead",
    )


def _find_residual_repeats(
    scratch: ScratchSpace, matches: DataFrame, gram: int, min_lines: int
) -> DataFrame:
    """Find duplicate windows that do not match the first occurrence of their fingerprint.

    Every copy of such a window has the same mismatch, so comparing them with each other finds the remaining duplicates.
    """
    context_size = min_lines - gram
    unmatched = matches.selectExpr(
        "*", f"explode(sequence(0, {context_size})) AS lead"
    ).filter(
        f"lead <= size(before) AND {context_size} - lead <= size(after) AND (lead > back OR {context_size} - lead > ahead)"
    )
    windows = unmatched.selectExpr(
        "fingerprint",
        f"xxhash64(lead, slice(before, 1, lead), slice(after, 1, {context_size} - lead)) AS context",
        "struct(doc, at - lead AS start) AS place",
    )
    join_keys = ["fingerprint", "context"]
    first_occurrences = windows.groupBy(*join_keys).agg(
        *exprs("min(place) AS first", "count(*) AS positions")
    )
    repeated_windows = scratch.store(first_occurrences.filter("positions > 1"))
    duplicates = salted_join_by_count(
        windows, repeated_windows, join_keys, "positions"
    ).filter("place > first")
    return duplicates.selectExpr(
        "place.doc", "place.start", f"place.start + {min_lines} AS stop"
    )
