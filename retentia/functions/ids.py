"""User-id normalisation shared by every job.

User ids are text in the logs and 64-bit integers in the profile table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia.functions.jsonvals import DECIMAL_INTEGER


def strip(text: Column) -> Column:
    """Remove surrounding white space (tabs and newlines included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def as_profile_id(text: Column) -> Column:
    """Text that is a decimal integer fitting 64 bits, as long; else null.

    Leading zeros are allowed ("007" is 7); "12.0", "anon-1" and blanks are not ids.
    """
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("long"))


def user_text(profile_id: Column) -> Column:
    """A profile id in plain decimal, as the logs and live state key it."""
    return profile_id.cast("string")
