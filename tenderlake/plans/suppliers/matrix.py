"""The seven supplier clustering variables: imputed, log-transformed and standardised."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from tenderlake.plans.suppliers.features import is_established
from tenderlake.sources.scratch import materialize

# Maps each variable to its SQL expression and the transform that reduces its skew. Relative price
# is clipped to [0.25, 4], since values beyond that are data entry errors rather than real pricing.
_VARIABLE_DEFINITIONS = {
    "lines": ("lines_offered", "log1p(greatest({}, 0))"),
    "segments": ("segments", "ln(greatest({}, 1))"),
    "institutions": ("coalesce(institutions, 1)", "ln(greatest({}, 1))"),
    "success": ("try_divide(lines_won, lines_resolved)", "{}"),
    "rivals": ("mean_rivals", "log1p(greatest({}, 0))"),
    "price": (
        "least(greatest(coalesce(median_relative_price, 1), 0.25D), 4)",
        "ln({})",
    ),
    "ticket": (
        "coalesce(try_divide(awarded_amount, lines_won), 0)",
        "log1p(greatest({}, 0))",
    ),
}
VARIABLES = tuple(_VARIABLE_DEFINITIONS)
DIMENSIONS = len(VARIABLES)


@dataclass(frozen=True)
class SupplierMatrix:
    """Supplier feature matrix with `raw`, `transformed` and `z` arrays in `VARIABLES` order.

    Scaling is fitted on established suppliers only. `size` counts those and `occasional` counts
    the rest. Newcomers (occasional suppliers with a resolved line) are scaled without refitting.
    """

    established: DataFrame
    newcomers: DataFrame
    size: int
    occasional: int

    @classmethod
    def of(cls, suppliers: DataFrame) -> "SupplierMatrix":
        """Materialize the supplier features and standardise them to z-scores."""
        raw = ", ".join(f"double({expr})" for expr, _ in _VARIABLE_DEFINITIONS.values())
        transformed = ", ".join(
            template.format(expr) for expr, template in _VARIABLE_DEFINITIONS.values()
        )
        df = materialize(
            suppliers.selectExpr(
                "*", f"array({raw}) raw", f"array({transformed}) transformed"
            )
        )
        feature_cols = [col("transformed")[i] for i in range(DIMENSIONS)]
        established_cols = [when(is_established(), column) for column in feature_cols]
        total_count, established_count, means, stddevs = df.agg(
            count("*"),
            count_if(is_established()),
            array(*map(avg, established_cols)),
            array(
                *(
                    when(is_non_constant(column), stddev_pop(column))
                    for column in established_cols
                )
            ),
        ).first()
        z_scores = [
            (column - mean) / stddev if stddev else lit(0.0)
            for column, mean, stddev in zip(feature_cols, means, stddevs, strict=True)
        ]
        df = df.filter(col("lines_resolved") > 0).withColumn("z", array(*z_scores))
        established = df.filter(is_established())
        newcomers = df.filter(~is_established())
        return cls(
            established, newcomers, established_count, total_count - established_count
        )


def explode_variables(suppliers: DataFrame, *array_cols: str) -> DataFrame:
    """Explode the given array columns into one row per supplier and `variable`."""
    exploded = suppliers.select(
        "*", posexplode(lit(list(VARIABLES))).alias("axis", "variable")
    )
    return exploded.withColumns({name: get(name, "axis") for name in array_cols}).drop(
        "axis"
    )


def is_non_constant(column: Column | str) -> Column:
    """Check that min < max, since a constant column's computed stddev may not be exactly zero."""
    return F.min(column) < F.max(column)
