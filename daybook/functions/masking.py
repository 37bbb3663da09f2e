"""Secret masking for job settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"

_SECRET_NAME_PATTERN = "(?i)token|password|secret"
_URL_PASSWORD_PATTERN = "(://[^/@ :]++:)[^/@ ]++@"


def mask_setting(name: Column, value: Column) -> Column:
    """Mask the entire value if its name indicates a secret; otherwise mask only URL passwords."""
    is_secret = value.isNotNull() & name.rlike(_SECRET_NAME_PATTERN)
    return F.when(is_secret, MASK).otherwise(
        F.regexp_replace(value, _URL_PASSWORD_PATTERN, f"$1{MASK}@")
    )


def mask_settings(settings: Column | str) -> Column:
    """Apply `mask_setting` to every entry of a map."""
    return F.transform_values(settings, mask_setting)
