"""Ages of friends and the mean friend age of each user.

The mean is a plain ``avg`` over a grouped key, computed partially on the
map side.  Choosing the k extreme users keeps k rows per partition, and the
address lookup for the chosen users is restricted to them before the
current-profile aggregation, so that step shuffles k users' lines only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.dates import as_of_column, completed_years
from amity.operators.profiles import current_profiles, profile_addresses, profile_birth_dates
from amity.operators.ranking import top_k, with_positions
from amity.session import materialize


def user_ages(profiles: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """``user_id, age``: completed years on ``as_of`` (default: today)."""
    births = profile_birth_dates(profiles)
    return births.select("user_id", completed_years(F.col("dob"), as_of_column(as_of)).alias("age"))


def friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """Each edge whose friend has a known age, with that age.

    The ages are materialized first, so that Spark can split the listings of a
    friend whom very many users list.
    """
    friend = materialize(ages.select(F.col("user_id").alias("friend_id"), "age"))
    return edges.join(friend, "friend_id").select("user_id", "friend_id", "age")


def average_friend_age(ages_of_friends: DataFrame) -> DataFrame:
    """``user_id, avg_age`` over the friends with a known age; users with
    none have no row."""
    return ages_of_friends.groupBy("user_id").agg(F.avg("age").alias("avg_age"))


def friend_age_ranking(averages: DataFrame) -> DataFrame:
    """All users numbered from the oldest mean friend age (ties: larger id first)."""
    ranked = with_positions(averages, [F.col("avg_age").desc(), F.col("user_id").desc()])
    return ranked.select("position", "user_id", "avg_age")


def lowest_friend_averages(averages: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lowest means, ties by smaller id, numbered 1..k."""
    return top_k(averages, [F.col("avg_age").asc(), F.col("user_id").asc()], k).select(
        "position", "user_id", "avg_age"
    )


def highest_friend_averages(averages: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest means, ties by larger id, numbered 1..k."""
    return top_k(averages, [F.col("avg_age").desc(), F.col("user_id").desc()], k).select(
        "position", "user_id", "avg_age"
    )


def addresses_of(chosen: DataFrame, parsed_profiles: DataFrame) -> DataFrame:
    """Chosen users (``user_id, avg_age``, a bounded set) with their address.

    The profile lines are semi-joined to the chosen ids before the current
    profile is picked, so only their lines reach the shuffle.  Chosen users
    without a usable address are dropped, not replaced.  The chosen rows
    are materialized first: both joins read them, and the plan that chose
    them (every user's mean) then runs once.
    """
    chosen = materialize(chosen.select("user_id", "avg_age"))
    ids = chosen.select("user_id")
    lines = parsed_profiles.join(ids, "user_id", "left_semi")
    addresses = profile_addresses(current_profiles(lines))
    return chosen.join(addresses, "user_id").select(
        "user_id", "street", "city", "state", "avg_age"
    )


def friend_age_report(averages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every user with both a mean friend age and a usable address."""
    return averages.join(addresses, "user_id").select("user_id", "street", "city", "state", "avg_age")
