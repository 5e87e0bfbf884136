"""Client address cleaning and IPv4 validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a text: every Unicode White_Space
# character (space, tab, no-break space, em space, line ends, ...) plus the
# information separators U+001C..U+001F, which Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Four dot-separated octets; an octet is one or two ASCII digits, or three
# digits from 100 to 255 (so "01" is an octet and "001" is not).
IPV4_PATTERN = (
    r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})\.){3}"
    r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"
)

#: Text that stands for a missing address after cleaning.
MISSING_IP = "nan"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    Most texts begin and end with a visible ASCII character, which is cheap to see, and need no regular expression.
    """
    tight = F.substring(col, 1, 1).between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(tight, col).otherwise(F.regexp_replace(col, _EDGE_SPACE, ""))


def clean_ip(col: Column) -> Column:
    """Stripped address text; a missing address becomes the text ``nan``."""
    return strip_space(F.coalesce(col, F.lit(MISSING_IP)))


def is_valid_ipv4(cleaned: Column) -> Column:
    """1 when the cleaned text is a dotted-quad IPv4 address, else 0 (null gives 0)."""
    return F.when(cleaned.rlike(IPV4_PATTERN), F.lit(1)).otherwise(F.lit(0)).cast("int")
