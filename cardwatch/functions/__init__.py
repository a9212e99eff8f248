"""Column-level helpers shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a null part is left out."""
    return F.concat_ws(" ", first, last)
