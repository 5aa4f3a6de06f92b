"""PII masking for contact details.

This is pseudonymization, not anonymization: the email hash is truncated and unsalted, so it can be brute-forced
and may collide. Never use a masked value as a key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import strip

# Formats of the masked values.
EMAIL_HASH_DIGITS = 8
EMAIL_PLACEHOLDER = "***"
PHONE_MASK_PREFIX = "XXXXXX"
PHONE_VISIBLE_DIGITS = 4
PHONE_PLACEHOLDER = "XXXXXXXXXX"


def mask_email(email: Column) -> Column:
    """Replace the text before the first ``@`` with its truncated SHA-256 hash, keeping the domain."""
    at_position = F.instr(email, "@")
    digest = F.substring(
        F.sha2(F.substring_index(email, "@", 1), 256), 1, EMAIL_HASH_DIGITS
    )
    return F.when(
        at_position > 0, F.concat(digest, F.substr(email, at_position))
    ).otherwise(EMAIL_PLACEHOLDER)


def mask_phone(phone: Column) -> Column:
    """Mask all but the last four characters. Shorter and null values are fully masked."""
    suffix = F.substring(strip(phone), -PHONE_VISIBLE_DIGITS, PHONE_VISIBLE_DIGITS)
    return F.when(
        F.length(suffix) == PHONE_VISIBLE_DIGITS,
        F.concat(F.lit(PHONE_MASK_PREFIX), suffix),
    ).otherwise(PHONE_PLACEHOLDER)
