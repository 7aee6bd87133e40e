"""Substring extraction by 1-based byte position.

Slicing binary data takes constant time, whereas slicing a string scans it from the start.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_at(text: Column, position: Column | int, length: int) -> Column:
    """Return ``length`` bytes starting at ``position`` as a string."""
    return F.substring(text.cast("binary"), position, length).cast("string")


def text_until(text: Column, position: Column | int, terminator: str) -> Column:
    """Return the substring from ``position`` up to the next ``terminator``."""
    suffix = F.substr(text.cast("binary"), F.lit(position))
    return F.substring_index(suffix.cast("string"), terminator, 1)
