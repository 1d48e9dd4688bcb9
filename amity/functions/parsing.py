"""Expressions that parse the raw export lines.

Adjacency lines look like ``USER<TAB>FRIEND,FRIEND,...``; profile lines are
comma-separated with no quoting.  Both are parsed with JVM-side built-ins so
the parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of an adjacency line: space, tab and
# carriage return.
_FRIEND_LINE_SPACE = " \t\r"
# White space trimmed from both ends of a profile line.
_WHITE_SPACE = " \t\r\n\f\u000b"
# A decimal id: digits only, leading zeros allowed.
DECIMAL_ID = "^[0-9]+$"


def cleaned_friend_line(line: Column) -> Column:
    """Drop trailing tabs, then space, tab and carriage return at both ends.

    Trimming the three characters from both ends also removes every
    trailing tab, so a single character trim does both steps.
    """
    return F.trim(line, F.lit(_FRIEND_LINE_SPACE))


def friend_line_fields(line: Column) -> Column:
    """Tab-separated fields of a cleaned adjacency line."""
    return F.split(cleaned_friend_line(line), "\\t", -1)


def friend_list_text(fields: Column) -> Column:
    """The friend field with trailing commas removed (null if absent)."""
    return F.rtrim(F.get(fields, 1), F.lit(","))


def is_valid_friend_line(fields: Column) -> Column:
    """Exactly two fields and a non-empty friend list."""
    return (F.size(fields) == 2) & (friend_list_text(fields) != F.lit(""))


# A valid adjacency line once cleaned: decimal id, tab, decimal ids joined by
# commas, possibly followed by trailing commas.  The quantifiers never give
# back what they took, so a list of any length is matched without recursion.
_WELL_FORMED_FRIEND_LINE = "^[0-9]++\\t[0-9]++(?:,[0-9]++)*+,*$"


def checked_friend_fields(line: Column) -> Column:
    """The two fields of a valid adjacency line, failing the job when an id
    is not a decimal number or a list item is empty.

    One regular-expression test per line guards both casts, so a corrupt
    export stops the job instead of silently losing friendships.
    """
    cleaned = cleaned_friend_line(line)
    return F.when(cleaned.rlike(_WELL_FORMED_FRIEND_LINE), F.split(cleaned, "\\t", -1)).otherwise(
        F.raise_error(F.concat(F.lit("malformed id in adjacency line: '"), cleaned, F.lit("'")))
    )


def parsed_friend_ids(fields: Column) -> Column:
    """``array<bigint>`` of the friend ids of checked fields, in line order."""
    return F.split(friend_list_text(fields), ",", -1).cast("array<bigint>")


def profile_fields(line: Column) -> Column:
    """Comma-separated fields of a profile line trimmed at both ends."""
    return F.split(F.trim(line, F.lit(_WHITE_SPACE)), ",", -1)


def is_accepted_profile(fields: Column) -> Column:
    """At least two fields and a decimal user id in field 0 that fits a bigint."""
    user = F.get(fields, 0)
    return (F.size(fields) >= 2) & user.rlike(DECIMAL_ID) & user.try_cast("bigint").isNotNull()


def lenient_mdy_date(text: Column) -> Column:
    """Parse ``M/D/YYYY`` leniently.

    Month and day take one or two digits and must be at least 1; the year has
    four digits.  A month past 12 or a day past the month's end rolls forward
    (``13/1/1990`` is 1991-01-01, ``2/30/1990`` is 1990-03-02), the way a
    lenient calendar does.  Anything else is null.
    """
    pattern = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    matched = F.coalesce(text.rlike(pattern), F.lit(False))
    month = F.regexp_extract(text, pattern, 1).cast("int")
    day = F.regexp_extract(text, pattern, 2).cast("int")
    year = F.regexp_extract(text, pattern, 3).cast("int")
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(first_of_year, month - 1), day - 1)
    return F.when(matched & (month >= 1) & (day >= 1) & (year >= 1), rolled)
