"""Binary search over a sorted array using expressions that support Spark codegen, which lambdas do not."""

from __future__ import annotations


def binary_search_exprs(
    output_col: str, value: str, sorted_array: str, max_length: int
) -> list[str]:
    """Build a select list whose last column, ``output_col``, counts the elements of ``sorted_array`` <= ``value``.

    Each column is one step of a binary search. The array must be in ascending order and have at most
    ``max_length`` elements. A null array is treated as empty.
    """
    columns, position = [], "0"
    for bit in reversed(range(max(max_length.bit_length(), 1))):
        stride = 1 << bit
        alias = f"{output_col}_{bit}" if bit else output_col
        columns.append(
            f"{position} + IF({value} >= get({sorted_array}, {position} + {stride - 1}), {stride}, 0) AS {alias}"
        )
        position = alias
    return columns
