"""Diagnostics for the clustering variables: skewness, correlations, histograms and PCA."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    skewness,
    sqrt,
    try_divide,
    when,
)

from tenderlake.plans.suppliers.matrix import (
    DIMENSIONS,
    VARIABLES,
    SupplierMatrix,
    explode_variables,
    is_non_constant,
)
from tenderlake.sources.scratch import create_local_df

LONG_TAILED_VARIABLES = ("lines", "ticket", "rivals", "institutions")
HISTOGRAM_BINS = 40
NUM_COMPONENTS = 2
# Prevents floating-point error from moving a value on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9


def compute_skewness(matrix: SupplierMatrix) -> DataFrame:
    """Compute each variable's bias-corrected skewness before and after transformation."""
    n = count("*").cast("double")

    def corrected_skewness(column: str) -> Column:
        sample_skew = skewness(column) * sqrt(n * (n - 1)) / (n - 2)
        return (
            when(n < 3, None).when(is_non_constant(column), sample_skew).otherwise(0.0)
        )

    return (
        explode_variables(matrix.established, "raw", "transformed")
        .groupBy("variable")
        .agg(
            count("*").alias("suppliers"),
            corrected_skewness("raw").alias("skew_before"),
            corrected_skewness("transformed").alias("skew_after"),
        )
    )


def compute_correlations(matrix: SupplierMatrix) -> DataFrame:
    """Compute the Pearson correlation of each ordered variable pair; null if either is constant."""
    covariance = _compute_covariance(matrix)
    has_variance = covariance.diagonal() > 0
    pairs = [
        (
            VARIABLES[a],
            VARIABLES[b],
            covariance[a, b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in product(range(DIMENSIONS), repeat=2)
        if matrix.size
    ]
    schema = "variable_a string, variable_b string, correlation double"
    correlations = create_local_df(matrix.established.sparkSession, pairs, schema)
    return correlations.withColumn("correlation", F.round("correlation", 2))


def compute_histograms(matrix: SupplierMatrix) -> DataFrame:
    """Compute equal-width histograms of the raw and transformed long-tailed variables."""
    group_keys = ["variable", "form"]
    values = (
        explode_variables(matrix.established, "raw", "transformed")
        .filter(col("variable").isin(*LONG_TAILED_VARIABLES))
        .unpivot("variable", ["raw", "transformed"], "form", "value")
    )
    # Safe to broadcast: only eight rows (four variables, each raw and transformed).
    ranges = values.groupBy(*group_keys).agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("width")
    )
    bin_position = try_divide(HISTOGRAM_BINS * (col("value") - col("low")), "width")
    clamped_position = least(
        coalesce(bin_position, lit(0)) + _EDGE_TOLERANCE, lit(HISTOGRAM_BINS - 1)
    )
    lower_edge = col("low") + col("bin") * col("width") / HISTOGRAM_BINS
    return (
        values.join(broadcast(ranges), group_keys)
        .withColumn("bin", floor(clamped_position).cast("int"))
        .groupBy(*group_keys, "bin", lower_edge.alias("lower_edge"))
        .agg(count("*").alias("suppliers"))
    )


def compute_pca_loadings(matrix: SupplierMatrix) -> DataFrame:
    """Compute the loadings and explained variance ratio of the top principal components."""
    rows = [
        (component, variable, loading, variance_ratio)
        for component, (loadings, variance_ratio) in enumerate(
            _compute_principal_components(matrix), start=1
        )
        for variable, loading in zip(VARIABLES, loadings, strict=True)
        if matrix.size > NUM_COMPONENTS
    ]
    schema = "component int, variable string, loading double, explained_share double"
    return create_local_df(matrix.established.sparkSession, rows, schema)


def compute_pca_projection(matrix: SupplierMatrix) -> DataFrame:
    """Project each established supplier onto the top principal components."""
    coordinates = [
        sum(col("z")[index] * weight for index, weight in enumerate(loadings)).alias(
            f"pc{component}"
        )
        for component, (loadings, _) in enumerate(
            _compute_principal_components(matrix), start=1
        )
    ]
    suppliers = matrix.established.filter(lit(matrix.size > NUM_COMPONENTS))
    return suppliers.select("supplier_id", *coordinates)


def _compute_covariance(matrix: SupplierMatrix) -> np.ndarray:
    """Compute the z-score covariance matrix, i.e. the transformed variables' correlation matrix."""
    index_pairs = product(range(DIMENSIONS), repeat=2)
    moment_exprs = (f"coalesce(avg(z[{a}] * z[{b}]), 0)" for a, b in index_pairs)
    moments = matrix.established.selectExpr(*moment_exprs)
    return np.reshape(tuple(moments.first()), (DIMENSIONS, DIMENSIONS))


def _compute_principal_components(
    matrix: SupplierMatrix,
) -> list[tuple[list[float], float | None]]:
    """Return the loadings and explained variance ratio of each top principal component.

    Signs are normalized so that the loading with the largest absolute value is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_covariance(matrix))
    total_variance = eigenvalues.sum()
    return [
        (
            (vector * np.sign(max(vector, key=abs))).tolist(),
            variance / total_variance if total_variance else None,
        )
        for variance, vector in zip(
            eigenvalues[::-1][:NUM_COMPONENTS], eigenvectors.T[::-1], strict=False
        )
    ]
