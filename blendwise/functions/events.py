"""Expressions for feedback events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space in free-text fields.
WHITESPACE = " \t\r\n"


def normalized_event_type(event_type: Column) -> Column:
    """Event type trimmed of white space and lower-cased (``' Click'`` -> ``click``)."""
    return F.lower(F.trim(event_type, F.lit(WHITESPACE)))
