"""Labels derived from reading values: temperature bands and weather labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions.text import trimmed

# Band names and bounds of the felt-temperature bands; both bounds are Mild.
COLD, MILD, HOT = "Cold", "Mild", "Hot"
BAND_LOW, BAND_HIGH = 10.0, 25.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def temp_band(temp_feel, low: float = BAND_LOW, high: float = BAND_HIGH) -> Column:
    """Cold below ``low``, Mild from ``low`` to ``high`` inclusive, Hot above; NULL stays NULL.

    There is deliberately no ``otherwise``: a NULL (or NaN) temperature has no band.
    """
    t = no_nan(temp_feel)
    return (
        F.when(t < F.lit(low), F.lit(COLD))
        .when((t >= F.lit(low)) & (t <= F.lit(high)), F.lit(MILD))
        .when(t > F.lit(high), F.lit(HOT))
    )


def weather_label(weather) -> Column:
    """Weather text trimmed and lower-cased, so ' Clear' and 'clear' agree."""
    return F.lower(trimmed(_col(weather)))


def clean_text(c) -> Column:
    """Trimmed text with the empty string as NULL."""
    t = trimmed(_col(c))
    return F.when(t != F.lit(""), t)
