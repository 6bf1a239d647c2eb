"""Search spaces. A parameter is a list of choices, a constant, or a range that may be stepped or logarithmic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    log,
    nullif,
    try_divide,
    when,
)

from runloom.functions.common import fill_null, size_or_zero


def with_space(sweeps: DataFrame) -> DataFrame:
    """Add ``space``: the sweep's named parameters, deduplicated by name, keeping the first occurrence."""
    names = col("parameters.param")

    def is_first_named_occurrence(parameter: Column, index: Column) -> Column:
        return (parameter["param"] != "") & (
            array_position(names, parameter["param"]) == index + 1
        )

    return sweeps.withColumn(
        "space", coalesce(F.filter("parameters", is_first_named_occurrence), array())
    )


def choices(parameter: Column) -> Column:
    """Return a parameter's choices, a single-element array for a constant, or null for a range."""
    constant = when(parameter["value"].isNotNull(), array(parameter["value"]))
    return when(size_or_zero(parameter["values"]) > 0, parameter["values"]).otherwise(
        constant
    )


def is_range(parameter: Column) -> Column:
    return (size_or_zero(parameter["values"]) == 0) & parameter["value"].isNull()


def is_bad_range(parameter: Column) -> Column:
    """Check whether a range has reversed bounds, or is logarithmic with a non-positive lower bound."""
    low = parameter["min"]
    return is_range(parameter) & fill_null(
        (low > parameter["max"]) | (parameter["log"] & (low <= 0)), False
    )


def is_usable_range(parameter: Column) -> Column:
    """Check whether a parameter is a valid range with both bounds set."""
    return (
        is_range(parameter)
        & parameter["min"].isNotNull()
        & parameter["max"].isNotNull()
        & ~is_bad_range(parameter)
    )


def is_broken(parameter: Column) -> Column:
    """Check whether a parameter is a range that cannot be sampled because its bounds are missing or invalid."""
    return is_range(parameter) & ~is_usable_range(parameter)


def _step_and_count(parameter: Column) -> tuple[Column, Column]:
    """Return the step size and number of values of a discrete range, or nulls for a continuous range."""
    step = when(parameter["step"] > 0, parameter["step"]).when(parameter["is_int"], 1.0)
    return step, floor((parameter["max"] - parameter["min"]) / step).cast("double") + 1


def range_value(parameter: Column, u: Column, tolerance: float = 0.0) -> Column:
    """Map ``u`` from the unit interval to a value in a valid range.

    ``tolerance`` compensates for floating-point error that leaves ``u`` just below a step boundary.
    """
    low, high = parameter["min"], parameter["max"]
    step, n_values = _step_and_count(parameter)
    log_scale_value = low * F.pow(try_divide(high, low), u)
    return (
        when(parameter["log"] & parameter["is_int"], F.round(log_scale_value))
        .when(parameter["log"], log_scale_value)
        .when(step.isNotNull(), low + step * floor(u * n_values + tolerance))
        .otherwise(low + u * (high - low))
    )


def value_at(parameter: Column, u: Column) -> dict[str, Column]:
    """Map ``u`` to a parameter value: ``text_value`` for choices, or ``number_value`` for a valid range."""
    options = choices(parameter)
    return {
        "text_value": get(options, floor(u * array_size(options)).cast("int")),
        "number_value": when(is_usable_range(parameter), range_value(parameter, u)),
    }


def unit_position(parameter: Column, text: Column) -> Column:
    """Map the value in ``text`` back to ``u`` in the unit interval, or null if it is outside the parameter's space."""
    options = choices(parameter)
    low = parameter["min"]
    high = parameter["max"]
    number = text.try_cast("double")
    step, n_values = _step_and_count(parameter)
    range_position = (
        when(low == high, 0.5)
        .when(
            parameter["log"], try_divide(log(number) - log(low), log(high) - log(low))
        )
        .when(
            step.isNotNull(),
            try_divide(
                least(F.round((number - low) / step), n_values - 1) + 0.5, n_values
            ),
        )
        .otherwise(try_divide(number - low, high - low))
    )
    choice_position = (
        nullif(array_position(options, text), lit(0)) - 0.5
    ) / array_size(options)
    return when(options.isNotNull(), choice_position).when(
        number.between(low, high), range_position
    )
