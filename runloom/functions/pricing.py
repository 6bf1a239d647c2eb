"""Token-based pricing for model completions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from runloom.functions.common import ColumnOrName, to_column

Rates = Sequence[tuple[str, float]]

# Dollars per thousand tokens by model family. The first substring match on the model name applies.
TOKEN_RATES: Rates = (
    ("gpt-4", 0.06),
    ("gpt-3.5-turbo", 0.002),
    ("ada", 0.0016),
    ("babbage", 0.0024),
    ("curie", 0.012),
    ("davinci", 0.12),
)


def completion_cost(
    token_count: ColumnOrName, model: ColumnOrName, rates: Rates = TOKEN_RATES
) -> Column:
    """Return the cost in dollars: 0 if the model has no rate, or null if ``token_count`` is null."""
    matched_rates = (
        when(to_column(model).contains(family), float(rate)) for family, rate in rates
    )
    return to_column(token_count) * coalesce(*matched_rates, lit(0.0)) / 1000
