"""Content digests: SHA-1 of a payload in the index's base32 form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of Spark's base-32 ``conv`` and the RFC 4648 base32 alphabet.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC4648_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def hex_to_base32(hex40: Column) -> Column:
    """RFC 4648 base32 (upper case, no padding) of a 40-digit hex SHA-1.

    Every 10 hex digits are 40 bits, exactly 8 base32 characters, so each
    group is converted with ``conv`` and its digits mapped to the alphabet.
    """
    groups = []
    for i in range(4):
        chunk = F.substring(hex40, 10 * i + 1, 10)
        digits = F.lpad(F.conv(chunk, 16, 32), 8, "0")
        groups.append(F.translate(digits, CONV_DIGITS, RFC4648_ALPHABET))
    return F.concat(*groups)


def sha1_base32_digest(payload: Column) -> Column:
    """``sha1:`` followed by the base32 SHA-1 of a binary payload."""
    return F.concat(F.lit("sha1:"), hex_to_base32(F.upper(F.sha1(payload))))
