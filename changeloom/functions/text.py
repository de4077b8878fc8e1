"""Column expressions for edit summaries and user names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all

# Wikis record anonymous users as either an IPv4 or an uncompressed IPv6 address.
_IP_ADDRESS_PATTERN = (
    r"\A([0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7})\z"
)

# Leading keywords in an edit summary that indicate a revert of the previous edit.
_REVERT_PATTERN = r"(?i)\A(undo|undid|revert|reverted|rv)(?!\p{L})"


def distinct_terms(text: Column | str) -> Column:
    """Tokenize all of ``text`` into distinct, lowercase sequences of Unicode letters."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))


def is_ip_address(user: Column) -> Column:
    """Check whether the entire user name is an IP address."""
    return user.rlike(_IP_ADDRESS_PATTERN)


def is_revert(comment: Column) -> Column:
    """Check whether the edit summary starts with a revert keyword."""
    return comment.rlike(_REVERT_PATTERN)
