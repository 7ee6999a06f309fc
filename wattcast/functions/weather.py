"""Weather measures as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base temperature (degrees Fahrenheit) for cooling and heating degree hours.
DEGREE_BASE_F = 65.0

# Compass sectors of 45 degrees starting at 22.5 degrees, in clockwise order;
# below 22.5 or from 337.5 degrees is north, a missing direction is calm.
COMPASS_SECTORS = ["NE", "E", "SE", "S", "SW", "W", "NW"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cooling_degree_hours(temp, base: float = DEGREE_BASE_F) -> Column:
    """max(0, T - base); null temperature stays null."""
    t = _col(temp)
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), t - F.lit(base)))


def heating_degree_hours(temp, base: float = DEGREE_BASE_F) -> Column:
    """max(0, base - T); null temperature stays null."""
    t = _col(temp)
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(base) - t))


def compass_direction(deg) -> Column:
    """Eight-point compass sector with inclusive lower bounds, no modulo."""
    d = _col(deg)
    sector = F.floor((d - F.lit(22.5)) / F.lit(45.0)).cast("int")
    sectors = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    return (
        F.when(d.isNull(), F.lit("CALM"))
        .when((d < 22.5) | (d >= 337.5), F.lit("N"))
        .otherwise(F.element_at(sectors, sector + 1))
    )


def weighted_mean(x, weight) -> Column:
    """Aggregate: weighted mean with weights renormalised over non-null values."""
    v, w = _col(x), _col(weight)
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def value_range(x) -> Column:
    """Aggregate: max - min over non-null values (0 for one value, null for none)."""
    v = _col(x)
    return F.max(v) - F.min(v)
