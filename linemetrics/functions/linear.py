"""Column expressions that solve a small linear system for each row."""

from collections.abc import Sequence

from pyspark.sql import Column


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the dot product of two vectors of columns."""
    first, *rest = (a * b for a, b in zip(left, right, strict=True))
    return sum(rest, first)


def solve(matrix: Sequence[Sequence[Column]], vector: Sequence[Column]) -> list[Column]:
    """Solve ``matrix @ x = vector`` by Gaussian elimination for a small positive definite matrix."""
    (pivot, *pivot_row_tail), *lower_rows = matrix
    if not lower_rows:
        return [vector[0] / pivot]
    factors = [row[0] / pivot for row in lower_rows]
    solution_tail = solve(
        [
            [a - factor * b for a, b in zip(row[1:], pivot_row_tail)]
            for row, factor in zip(lower_rows, factors)
        ],
        [value - factor * vector[0] for value, factor in zip(vector[1:], factors)],
    )
    return [(vector[0] - dot(pivot_row_tail, solution_tail)) / pivot, *solution_tail]
