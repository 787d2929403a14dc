"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so matching is locale-independent."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_description(description: Column) -> Column:
    """Uppercase ASCII letters, collapse repeated spaces and trim surrounding spaces."""
    return trim(regexp_replace(ascii_upper(description), " +", " "))
