"""Small least-squares systems, one per row, solved with column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_PIVOT = 1e-12


def solve_linear_system(
    df: DataFrame,
    matrix: Sequence[Sequence[Column]],
    rhs: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Solve ``matrix @ x = rhs`` for each row and add the array x as ``output_col``.

    The array contains nulls if the matrix is singular. Uses Gauss-Jordan elimination without row
    swaps, which a covariance matrix never needs.
    """
    size = len(rhs)
    augmented_matrix = [
        [f"_cell_{row}_{column}" for column in range(size + 1)] for row in range(size)
    ]
    df = df.withColumns(
        {
            cell: value
            for names, coefficients, rhs_value in zip(
                augmented_matrix, matrix, rhs, strict=True
            )
            for cell, value in zip(names, (*coefficients, rhs_value), strict=True)
        }
    )
    for pivot_index, pivot_row in enumerate(augmented_matrix):
        pivot = F.when(
            F.col(pivot_row[pivot_index]) > _MIN_PIVOT, F.col(pivot_row[pivot_index])
        )
        updates = {}
        for column in range(pivot_index + 1, size + 1):
            scaled = F.col(pivot_row[column]) / pivot
            for row in augmented_matrix:
                is_pivot_row = row is pivot_row
                updates[row[column]] = (
                    scaled
                    if is_pivot_row
                    else F.col(row[column]) - F.col(row[pivot_index]) * scaled
                )
        df = df.withColumns(updates)
    solution = F.array(*[row[size] for row in augmented_matrix])
    return df.withColumn(output_col, solution).drop(
        *[cell for row in augmented_matrix for cell in row]
    )
