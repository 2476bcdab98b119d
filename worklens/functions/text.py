"""Code and label normalisation. See ``worklens.operators.phrase_batches`` for words and phrases."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(code: Column) -> Column:
    """Uppercase a code. An ASCII fast path skips Spark's Unicode tables, which are slow to load."""
    ascii_upper = F.translate(code, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.length(code) == F.octet_length(code), ascii_upper).otherwise(
        F.upper(code)
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.translate(text, "\r\n", "  ")
