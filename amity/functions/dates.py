"""Date expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of: _dt.date | str | None) -> Column:
    """A date literal for ``as_of``; ``None`` means the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def completed_years(dob: Column, as_of: Column) -> Column:
    """Age in completed years on ``as_of``.

    The year difference, less one when the birthday (month, day) is still to
    come.  A birthday on ``as_of`` has passed, a 29 February birthday passes
    on 1 March in common years, and a future birth date gives a negative age.
    """
    birthday_to_come = (F.month(dob) * 100 + F.dayofmonth(dob)) > (
        F.month(as_of) * 100 + F.dayofmonth(as_of)
    )
    return (F.year(as_of) - F.year(dob) - birthday_to_come.cast("int")).cast("int")
