"""Profile lines: parse, quarantine, current profile per user and views.

Profiles repeat: exact copies and later corrections.  The line with the
greatest ``line_no`` is a user's current profile, taken whole.  The choice
is a ``max_by`` aggregate, which Spark computes partially on the map side,
so a user with many repeated lines never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.parsing import is_accepted_profile, lenient_mdy_date, profile_fields

PROFILE_COLUMNS = ["name", "street", "city", "state", "dob"]


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", "line", profile_fields(F.col("line")).alias("_fields"))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """One row per accepted profile line, repeats kept.

    Fields by position: 0 id, 1 name, 3 street, 4 city, 5 state, 9 birth
    date (``M/D/YYYY``, rolled forward when out of range).  A field missing
    from a short line is null; an empty field stays an empty string.
    """
    f = F.col("_fields")
    return (
        _with_fields(lines)
        .where(is_accepted_profile(f))
        .select(
            "line_no",
            F.get(f, 0).cast("bigint").alias("user_id"),
            F.get(f, 1).alias("name"),
            F.get(f, 3).alias("street"),
            F.get(f, 4).alias("city"),
            F.get(f, 5).alias("state"),
            lenient_mdy_date(F.get(f, 9)).alias("dob"),
        )
    )


def rejected_profile_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used at all, exactly as stored: under two fields
    or a user id that is no decimal number of 64 bits (such as the header)."""
    accepted = F.coalesce(is_accepted_profile(F.col("_fields")), F.lit(False))
    return _with_fields(lines).where(~accepted).select("line_no", "line")


def unparsed_birth_dates(lines: DataFrame) -> DataFrame:
    """Accepted lines without a readable birth date: ``line_no, user_id, raw_dob``.

    ``raw_dob`` is field 9 as split from the trimmed line, null when the line
    has fewer than ten fields.
    """
    f = F.col("_fields")
    return (
        _with_fields(lines)
        .where(is_accepted_profile(f))
        .select(
            "line_no",
            F.get(f, 0).cast("bigint").alias("user_id"),
            F.get(f, 9).alias("raw_dob"),
        )
        .where(lenient_mdy_date(F.col("raw_dob")).isNull())
    )


def current_profiles(parsed: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row per user: ``columns`` of the accepted line with the greatest ``line_no``.

    Every column comes from that one line; fields are never mixed.  Only the
    columns asked for are shuffled.
    """
    if len(columns) == 1:
        return parsed.groupBy("user_id").agg(F.max_by(columns[0], "line_no").alias(columns[0]))
    latest = parsed.groupBy("user_id").agg(F.max_by(F.struct(*columns), F.col("line_no")).alias("_p"))
    return latest.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in columns])


def profile_name_city(profiles: DataFrame) -> DataFrame:
    """``user_id, name, city`` where the current profile has both."""
    return profiles.where(F.col("name").isNotNull() & F.col("city").isNotNull()).select(
        "user_id", "name", "city"
    )


def profile_birth_dates(profiles: DataFrame) -> DataFrame:
    """``user_id, dob`` where the current profile has a readable date."""
    return profiles.where(F.col("dob").isNotNull()).select("user_id", "dob")


def profile_addresses(profiles: DataFrame) -> DataFrame:
    """``user_id, street, city, state`` where the current profile has all three."""
    return profiles.where(
        F.col("street").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()
    ).select("user_id", "street", "city", "state")


def full_names(lines: DataFrame) -> DataFrame:
    """``user_id, name, dob`` of every user's current line.

    ``name`` is first and last name in lower case with single spaces, or null
    if either is missing or blank.
    """
    f = F.col("_fields")

    def tidy(part: int) -> Column:
        return F.nullif(F.trim(F.regexp_replace(F.lower(F.get(f, part)), r"(?U)\s+", " ")), F.lit(""))

    accepted = _with_fields(lines).where(is_accepted_profile(f))
    parsed = accepted.select(
        "line_no",
        F.get(f, 0).cast("bigint").alias("user_id"),
        F.concat(tidy(1), F.lit(" "), tidy(2)).alias("name"),
        lenient_mdy_date(F.get(f, 9)).alias("dob"),
    )
    return current_profiles(parsed, ["name", "dob"])


def profile_conflicts(parsed: DataFrame) -> DataFrame:
    """Users whose accepted lines disagree, and which line is current.

    ``line_count`` counts accepted lines, ``versions`` distinct value
    tuples (nulls equal), ``current_line_no`` the greatest line number.
    Aggregated in two steps: per (user, version), then per user.
    """
    per_version = parsed.groupBy("user_id", *PROFILE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.max("line_no").alias("_last")
    )
    per_user = per_version.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("versions"),
        F.max("_last").alias("current_line_no"),
    )
    return per_user.where(F.col("versions") > 1)


def upsert_profiles(stored: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Merge accepted batch lines into a stored current-profile table.

    For each user in the batch its latest batch line replaces the stored
    row (or adds one); other stored rows are kept.  Applying the same batch
    twice gives the same table.  ``batch_lines`` is parsed profile lines
    (with ``line_no``) that all come after the stored ones.
    """
    batch = current_profiles(batch_lines)
    kept = stored.join(batch.select("user_id"), "user_id", "left_anti")
    return kept.select("user_id", *PROFILE_COLUMNS).unionByName(batch.select("user_id", *PROFILE_COLUMNS))
