"""Mutual friends of friend pairs.

Of each pair, the user who lists fewer friends is the *pivot*: its list goes to
the other user's list, and the ids in both are kept.  Ids travel in lists of at
most about ``PIECE``, not in a row each, so little is moved.  A longer list is
cut into pieces by a hash of the friend's id, and a piece only meets the piece
of the other list that can hold the same ids, so no hub's list is gathered in
one row before it is the requested output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from amity.session import materialize

ID_LIST = T.ArrayType(T.LongType())
# Friends in one piece of a list, about.
PIECE = 512


def empty_ids() -> F.Column:
    return F.array().cast(ID_LIST)


def friend_lists(edges: DataFrame) -> DataFrame:
    """``user_id, friends``: each listing user's ascending distinct friend ids."""
    return edges.groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))


def _sized(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``pairs`` with the number of friends each user lists, ``_deg_a`` and ``_deg_b``.

    Users who list nobody need no row in ``degrees``.
    """
    deg_a = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("_deg_a"))
    deg_b = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("_deg_b"))
    return pairs.join(deg_a, "user_a", "left").join(deg_b, "user_b", "left").fillna(0, ["_deg_a", "_deg_b"])


def _oriented(sized: DataFrame) -> DataFrame:
    """``sized`` pairs with the user who lists fewer friends as ``_pivot`` and the other as ``_other``."""
    pivot_is_a = F.col("_deg_a") <= F.col("_deg_b")
    return sized.select(
        *[c for c in sized.columns if c not in ("_deg_a", "_deg_b")],
        F.when(pivot_is_a, F.col("user_a")).otherwise(F.col("user_b")).alias("_pivot"),
        F.when(pivot_is_a, F.col("user_b")).otherwise(F.col("user_a")).alias("_other"),
    )


def _n_pieces(degree: F.Column) -> F.Column:
    """Pieces of a list with ``degree`` ids: a power of two, so that pieces of a longer list lie within those of a shorter one."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(degree / PIECE, F.lit(1))))).cast("bigint")


def _piece_of(friend: F.Column, pieces: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(friend), pieces)


def friend_pieces(edges: DataFrame) -> DataFrame:
    """``user_id, degree, piece, ids``: each user's ascending friend ids, long lists in pieces.

    The lists are materialized: Spark splits a popular user's pairs only when
    both inputs of a join come straight from a shuffle.
    """
    sized = edges.withColumn("degree", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    placed = sized.withColumn("piece", _piece_of(F.col("friend_id"), _n_pieces(F.col("degree"))))
    return materialize(placed.groupBy("user_id", "degree", "piece").agg(F.array_sort(F.collect_list("friend_id")).alias("ids")))


def _pairs_with(pairs: DataFrame | None, lists: DataFrame) -> DataFrame:
    """``user_a, user_b, reciprocal`` and both users' degrees, for ``pairs`` or for all pairs in ``lists``.

    For all pairs, each listing goes to the listed user, whose own list shows
    whether it is returned.  A returned one is kept where the user with fewer
    friends is, with that user's list as ``ids``.
    """
    if pairs is not None:
        degrees = materialize(lists.select("user_id", "degree").distinct())
        return _sized(pairs.select("user_a", "user_b", "reciprocal"), degrees)
    user, friend, degree = F.col("user_id"), F.col("friend_id"), F.coalesce("_degree", F.lit(0))
    listed = lists.select("user_id", "degree", F.explode("ids").alias("friend_id"))
    theirs = lists.select(user.alias("_listed"), F.col("degree").alias("_degree"), "piece", "ids")
    # Conditions on one side alone would keep the branches below from sharing these shuffles.
    could_return = F.col("piece") == _piece_of(user, _n_pieces(F.col("_degree")))
    met = listed.join(theirs, (friend == F.col("_listed")) & could_return, "left")
    returned = F.coalesce(F.array_contains("ids", F.nullif(user, friend)), F.lit(False))
    fewer = (degree < F.col("degree")) | ((degree == F.col("degree")) & (friend < user))
    return met.where(~returned | fewer).select(
        F.least(user, friend).alias("user_a"),
        F.greatest(user, friend).alias("user_b"),
        returned.alias("reciprocal"),
        F.when(user <= friend, F.col("degree")).otherwise(degree).alias("_deg_a"),
        F.when(user <= friend, degree).otherwise(F.col("degree")).alias("_deg_b"),
        "ids",
    )


def _is_met() -> F.Column:
    """Whether a pair's lists are to be compared."""
    return F.col("reciprocal") & (F.least("_deg_a", "_deg_b") > 0)


def _is_whole() -> F.Column:
    """Whether both lists of a pair are in one piece."""
    return _n_pieces(F.greatest("_deg_a", "_deg_b")) == 1


def _compared(sized: DataFrame, lists: DataFrame, whole: bool) -> DataFrame:
    """``user_a, user_b, shared, ids``: the ids both users list, and all that the user with fewer friends lists.

    Of the pairs whose lists are ``whole``, each has one row, also when they
    share nobody.  The others have a row for each piece in which they may.
    ``shared`` is null if the longer list has no such piece.  Further columns of
    ``lists`` come from the user who lists more friends.
    """
    further = [c for c in lists.columns if c not in ("user_id", "degree", "piece", "ids")]
    is_long = F.col("degree") > PIECE
    others = lists.where(~is_long if whole else is_long)
    others = others.select(F.col("user_id").alias("_other"), F.col("piece").alias("_piece"), F.col("ids").alias("_ids"), *further)
    pieces = _n_pieces(F.greatest("_deg_a", "_deg_b"))
    sent = _oriented(sized.where(_is_met() & (_is_whole() if whole else ~_is_whole())).withColumn("_n", pieces))
    if "ids" not in sized.columns:
        sent = sent.join(lists.select(F.col("user_id").alias("_pivot"), "ids"), "_pivot")
    elif not whole:
        # Of a long list, only one piece is at hand.
        long_pivots = lists.where(is_long).select(F.col("user_id").alias("_pivot"), F.col("ids").alias("_all"))
        sent = sent.join(long_pivots, "_pivot", "left").withColumn("ids", F.coalesce("_all", "ids"))
    if whole:
        sent = sent.select("_pivot", "_other", F.lit(0).cast("bigint").alias("_piece"), "ids")
    else:
        needed = F.array_distinct(F.transform("ids", lambda x: _piece_of(x, F.col("_n"))))
        part = F.filter("ids", lambda x: _piece_of(x, F.col("_n")) == F.col("_piece"))
        sent = sent.select("_pivot", "_other", "_n", "ids", F.explode(needed).alias("_piece")).select("_pivot", "_other", "_piece", part.alias("ids"))
    return sent.join(others, ["_other", "_piece"], "inner" if whole else "left").select(
        F.least("_pivot", "_other").alias("user_a"),
        F.greatest("_pivot", "_other").alias("user_b"),
        F.array_intersect("_ids", "ids").alias("shared"),
        "ids",
        *further,
    )


def shared_pieces(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_a, user_b, shared``: the ids both users of a pair list, in one or more lists per pair.

    ``pairs`` holds ``user_a, user_b``; every pair is intersected, so pass
    reciprocal pairs only when that is the rule.  Pairs that share nobody have
    no row.
    """
    lists = friend_pieces(edges)
    sized = _pairs_with(pairs.withColumn("reciprocal", F.lit(True)), lists)
    return _compared(sized, lists, True).unionByName(_compared(sized, lists, False)).where(F.size("shared") > 0).drop("ids")


def gathered(pairs: DataFrame | None, lists: DataFrame, value: Callable[[], F.Column]) -> DataFrame:
    """``user_a, user_b, found`` for every pair: the list ``value`` of what both users' lists have in common.

    ``value`` is made of the columns of a comparison: ``shared``, ``ids`` and
    the further columns of ``lists``.  Only pairs with a list in pieces are
    grouped; all others are complete once their lists have met.
    """
    sized = _pairs_with(pairs, lists)
    whole = _compared(sized, lists, True).select("user_a", "user_b", value().alias("found"))
    parts = _compared(sized, lists, False).select("user_a", "user_b", value().alias("found"))
    nothing = F.array().cast(whole.schema["found"].dataType).alias("found")
    split = parts.groupBy("user_a", "user_b").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    return whole.unionByName(split).unionByName(sized.where(~_is_met()).select("user_a", "user_b", nothing))


def mutual_lists(pairs: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Every row of ``pairs`` with ``mutual_count`` and the ascending ``mutual`` list.

    Reciprocal pairs get the ids both users list; one-sided and self pairs
    get an empty list.  Pairs without mutual friends are kept.  ``None`` stands
    for all pairs that ``edges`` join; they take less work than given ones.
    """
    found = gathered(pairs, friend_pieces(edges), lambda: F.col("shared"))
    return found.select("user_a", "user_b", F.size("found").cast("bigint").alias("mutual_count"), F.col("found").alias("mutual"))


def mutual_friend_counts(pairs: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every pair, zeros kept; no lists built.

    ``None`` stands for all pairs that ``edges`` join.
    """
    lists = friend_pieces(edges)
    sized = _pairs_with(pairs, lists)
    n, none = F.size("shared").cast("bigint").alias("mutual_count"), F.lit(0).cast("bigint").alias("mutual_count")
    whole = _compared(sized, lists, True).select("user_a", "user_b", n)
    parts = _compared(sized, lists, False).select("user_a", "user_b", n)
    split = parts.groupBy("user_a", "user_b").agg(F.coalesce(F.sum("mutual_count"), F.lit(0)).alias("mutual_count"))
    return whole.unionByName(split).unionByName(sized.where(~_is_met()).select("user_a", "user_b", none))


def mutual_count_histogram(counts: DataFrame) -> DataFrame:
    """How many pairs have each ``mutual_count``, zero included."""
    return counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pairs"))


def pair_friend_lists(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Each pair with both users' complete friend lists side by side.

    The lists are the requested output, so each is joined to its pairs; a
    user without a line of its own gets an empty list.  The shorter list goes
    to the longer one, which then lies beside itself in successive rows and
    takes little room in storage.
    """
    lists = materialize(friend_lists(edges))
    degrees = lists.select("user_id", F.size("friends").cast("bigint").alias("degree"))
    shorter = lists.select(F.col("user_id").alias("_pivot"), F.col("friends").alias("_fp"))
    longer = lists.select(F.col("user_id").alias("_other"), F.col("friends").alias("_fo"))
    joined = _oriented(_sized(pairs, degrees)).join(shorter, "_pivot", "left").join(longer, "_other", "left")
    pivot_is_a = F.col("_pivot") == F.col("user_a")
    return joined.select(
        "user_a",
        "user_b",
        "reciprocal",
        F.coalesce(F.when(pivot_is_a, F.col("_fp")).otherwise(F.col("_fo")), empty_ids()).alias("friends_a"),
        F.coalesce(F.when(pivot_is_a, F.col("_fo")).otherwise(F.col("_fp")), empty_ids()).alias("friends_b"),
    )


def triangle_count(pairs: DataFrame) -> DataFrame:
    """One row: ``triangles``, closed triangles of reciprocal friendships.

    A triangle ``a < b < c`` is counted once, at its pair ``(a, b)``, as
    the ``c`` both ``a`` and ``b`` reach forward (to a larger id).  The
    returned pairs are exactly those forward links, so they are intersected
    like friend lists, at half their length.
    """
    returned = materialize(pairs.where("reciprocal").select("user_a", "user_b"))
    forward = returned.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
    return shared_pieces(returned, forward).agg(F.coalesce(F.sum(F.size("shared")), F.lit(0)).cast("bigint").alias("triangles"))
