"""Validate class score vectors and derive predicted classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, forall, get, isnan, lit

from runloom.functions.common import ColumnOrName, fill_null, size_or_zero, to_column

# The ten garment classes in the image dataset, indexed by label.
GARMENT_CLASSES = (
    "t_shirt",
    "trouser",
    "pullover",
    "dress",
    "coat",
    "sandal",
    "shirt",
    "sneaker",
    "bag",
    "ankle_boots",
)


def are_valid_scores(scores: ColumnOrName) -> Column:
    """Check whether the score array is non-empty and contains no nulls or NaNs."""
    return (size_or_zero(scores) > 0) & forall(
        scores, lambda score: score.isNotNull() & ~isnan(score)
    )


def is_valid_class_index(label: ColumnOrName, scores: ColumnOrName) -> Column:
    """Check whether ``label`` is a valid index into ``scores``."""
    return fill_null(to_column(label).between(0, size_or_zero(scores) - 1), False)


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_name(index: ColumnOrName, names: Sequence[str]) -> Column:
    """Look up a class name by index; return null if the index is out of range."""
    return get(lit(list(names)), to_column(index))
