"""Player identifiers in the role and ban logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Account names are only unique within a platform, so the key includes both.
ACCOUNT_KEY = ("upf", "account_name")


def has_account() -> Column:
    """Check that the row has a platform and a non-empty account name."""
    return col("upf").isNotNull() & (col("account_name") != "")


def has_device() -> Column:
    """Check for a valid `device_id`. Phones that withhold it send nothing, or zeros and hyphens."""
    return col("device_id").rlike("[^0-]")
