"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column | str) -> Column:
    """Return false if the vector is null or contains a null, NaN or infinite component, and true otherwise."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to the integer ``floor(scale * x)``. Return null if the vector fails ``is_finite``."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )
