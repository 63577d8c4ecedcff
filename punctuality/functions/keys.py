"""Message keys for published lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_key(line: Column | str) -> Column:
    """Return the line's Java ``String.hashCode`` as a signed decimal string, so keys match those of JVM producers.

    Computed as ``h = 31 * h + unit`` over UTF-16 code units, wrapping at 32 bits. Spark's ``hash`` is not equivalent.
    """
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), line)
