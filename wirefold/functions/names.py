"""Normalization of DNS names and HTTP hosts."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, as DNS does. Pure ASCII strings use the much cheaper ``lower`` as a fast path."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_dns_name(name: Column) -> Column:
    """Lowercase a DNS name and strip surrounding spaces and one trailing dot."""
    return F.regexp_replace(F.trim(lower_ascii(name)), r"\.\z", "")


def normalize_host_name(host: Column) -> Column:
    """Normalize a host like :func:`normalize_dns_name`, first stripping any trailing port."""
    return F.regexp_replace(F.trim(lower_ascii(host)), r"\.?:[0-9]+\z|\.\z", "")


def label_count(name: Column) -> Column:
    """Count the dot-separated labels in a name."""
    return F.octet_length(name) - F.octet_length(F.replace(name, F.lit("."))) + 1


def last_labels(name: Column, count: int | Column) -> Column:
    """Return the last ``count`` labels of a name, or the full name if it has fewer."""
    return F.call_function("substring_index", name, F.lit("."), -F.lit(count))
