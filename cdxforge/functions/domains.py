"""Normalization of submitted domain-list entries.

An entry is compared with the index's precomputed registered domain after
stripping surrounding white space, lower-casing and removing one leading
literal ``www.``.  Nothing else changes: schemes, paths, ports, trailing dots
and subdomains stay, so such entries simply match nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from entries before matching: space, tab, CR, LF.
MATCH_WHITESPACE = " \t\r\n"

# White space used when profiling a list: also vertical tab and form feed.
PROFILE_WHITESPACE = " \t\r\n\x0b\x0c"

# One leading literal "www." (the dot is a character class, never "any").
WWW_PREFIX = r"^www[.]"


def strip_ws(c: Column, chars: str = MATCH_WHITESPACE) -> Column:
    """Remove leading and trailing characters of ``chars``."""
    return F.btrim(c, F.lit(chars))


def is_kept_entry(c: Column, chars: str = MATCH_WHITESPACE) -> Column:
    """True for entries that are neither NULL nor blank after stripping."""
    return F.coalesce(strip_ws(c, chars) != F.lit(""), F.lit(False))


def normalize_domain(c: Column, chars: str = MATCH_WHITESPACE) -> Column:
    """Stripped, lower-cased entry without one leading ``www.``."""
    return F.regexp_replace(F.lower(strip_ws(c, chars)), WWW_PREFIX, "")


# A plain ASCII host name: two or more dot-separated labels of 1-63
# characters from a-z, 0-9 and '-', not starting or ending with '-'.
PLAIN_HOST_PATTERN = r"^([a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?)([.][a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?)+\z"


def is_plain_host(c: Column) -> Column:
    """True when ``c`` is a plain ASCII host name with at least two labels."""
    return F.coalesce(c.rlike(PLAIN_HOST_PATTERN), F.lit(False))
