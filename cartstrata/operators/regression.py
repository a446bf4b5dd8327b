"""Per-group ordinary least squares regression in a single aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, try_divide, when

# A feature is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    by: Sequence[str],
    features: Mapping[str, Column],
    target: Column,
    ridge: float = 0.0,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Fit each group and return ``row_count``, ``intercept`` and a coefficient per feature name.

    Each group is reduced to means and covariances before the shuffle, so group size does not
    matter. Coefficients are null when there is no unique solution. A positive ``ridge`` (the L2
    penalty on the slopes) guarantees one. Extra ``aggregates`` are included as output columns.
    """
    num_features = len(features)
    variables = [f"_x{i}" for i in range(num_features + 1)]
    variable_exprs = dict(zip(variables, [*features.values(), target], strict=True))
    moments = [count("*").alias("row_count")]
    moments += [
        avg(variable).alias(f"_mean{i}") for i, variable in enumerate(variables)
    ]
    for i in range(num_features):
        moments.append((F.min(variables[i]) < F.max(variables[i])).alias(f"_varies{i}"))
        moments += [
            covar_pop(variables[i], variables[j]).alias(_matrix_cell_name(0, i, j))
            for j in range(i, num_features + 1)
        ]
    moments_df = df.withColumns(variable_exprs).groupBy(*by).agg(*aggregates, *moments)
    passthrough_columns = moments_df.columns[: len(by) + len(aggregates)]
    variance_columns = [_matrix_cell_name(0, i, i) for i in range(num_features)]
    penalty = try_divide(lit(ridge), "row_count")
    fitted_df = _solve_normal_equations(
        moments_df.withColumns(
            {name: col(name) + penalty for name in variance_columns}
        ),
        num_features,
    )

    slopes = [col(f"_slope{i}") for i in range(num_features)]
    intercept = col(f"_mean{num_features}") - sum(
        s * col(f"_mean{i}") for i, s in enumerate(slopes)
    )
    independence_checks = [
        col(f"_varies{i}")
        & (
            col(_matrix_cell_name(i, i, i))
            > _COLLINEARITY_TOLERANCE * col(_matrix_cell_name(0, i, i))
        )
        for i in range(num_features)
    ]
    has_unique_solution = lit(ridge > 0) | reduce(and_, independence_checks)
    coefficients = zip(["intercept", *features], [intercept, *slopes], strict=True)
    return fitted_df.select(
        *passthrough_columns,
        "row_count",
        *(when(has_unique_solution, value).alias(name) for name, value in coefficients),
    )


def _solve_normal_equations(moments_df: DataFrame, num_features: int) -> DataFrame:
    """Solve by Gaussian elimination. The normal equations are symmetric and need no pivoting."""
    for step in range(num_features - 1):
        pivot_row = {
            j: col(_matrix_cell_name(step, step, j))
            for j in range(step, num_features + 1)
        }
        moments_df = moments_df.withColumns(
            {
                _matrix_cell_name(step + 1, i, j): col(_matrix_cell_name(step, i, j))
                - try_divide(pivot_row[i] * pivot_row[j], pivot_row[step])
                for i in range(step + 1, num_features)
                for j in range(i, num_features + 1)
            }
        )
    for i in reversed(range(num_features)):
        solved_terms = sum(
            col(_matrix_cell_name(i, i, j)) * col(f"_slope{j}")
            for j in range(i + 1, num_features)
        )
        slope = try_divide(
            col(_matrix_cell_name(i, i, num_features)) - solved_terms,
            col(_matrix_cell_name(i, i, i)),
        )
        moments_df = moments_df.withColumn(f"_slope{i}", slope)
    return moments_df


def _matrix_cell_name(step: int, row: int, column: int) -> str:
    return f"_step{step}_{row}_{column}"
