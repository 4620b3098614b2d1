"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"


def trimmed(text: Column) -> Column:
    """Text without white space around it, tabs and line breaks included."""
    return F.trim(text, F.lit(WHITE_SPACE))
