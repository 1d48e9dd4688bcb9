"""How many friendships lie between two users.

All requested pairs are searched at once, each from both of its ends.  A pass
takes one step for every open request, from the end whose next step leads over
fewer friendships, so the search around a popular user waits until it must.
After ``n`` passes without a meeting the two are more than ``n`` friendships
apart; the pass in which the ends meet is the distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import friend_links
from amity.session import materialize

PAIR = ["user_a", "user_b"]


def pair_separation(requested: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, distance`` for every row of ``requested``.

    ``distance`` (int) is 0 for a user and itself, 1 for friends, and null for
    users whom no chain of friends joins.  A listing in one direction makes
    friends.  ``pairs`` is as ``friend_pairs`` gives it.
    """
    links = friend_links(pairs)
    degrees = materialize(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("width")))
    # A friendship with the number of friends that the next step would meet.
    links = materialize(links.join(degrees.withColumnRenamed("user_id", "friend_id"), "friend_id"))
    answers = materialize(requested.select(*PAIR, F.when(F.col("user_a") == F.col("user_b"), 0).alias("distance")))
    ends = answers.where("distance is null").select(*PAIR, F.explode(F.array("user_a", "user_b")).alias("user_id"))
    # The users last reached from each end, and those reached one step before:
    # in a graph without directions a step leads to no others again.
    reached = materialize(
        ends.join(degrees, "user_id").select(*PAIR, (F.col("user_id") == F.col("user_a")).alias("from_a"), "user_id", "width", F.lit(True).alias("last"))
    )
    passes = 0
    while True:
        last = reached.where("last")
        widths = [F.sum(F.when(F.col("from_a") == side, F.col("width"))).alias(name) for side, name in ((True, "_a"), (False, "_b"))]
        # An end that reaches nobody new has seen all it can: no chain joins the two.
        chosen = last.groupBy(*PAIR).agg(*widths).where("_a is not null and _b is not null")
        chosen = materialize(chosen.select(*PAIR, (F.col("_a") <= F.col("_b")).alias("from_a")))
        if chosen.isEmpty():
            return answers
        passes += 1
        steps = last.join(chosen, [*PAIR, "from_a"]).select(*PAIR, "from_a", "user_id").join(links, "user_id")
        steps = steps.select(*PAIR, "from_a", F.col("friend_id").alias("user_id"), "width").distinct()
        fresh = materialize(steps.join(reached, [*PAIR, "from_a", "user_id"], "left_anti"))
        met = fresh.join(last.withColumn("from_a", ~F.col("from_a")), [*PAIR, "from_a", "user_id"], "left_semi")
        met = materialize(met.select(*PAIR).distinct())
        answers = answers.join(met.withColumn("_met", F.lit(passes)), PAIR, "left")
        answers = materialize(answers.select(*PAIR, F.coalesce("distance", "_met").alias("distance")))
        still = chosen.join(met, PAIR, "left_anti").withColumnRenamed("from_a", "_stepped")
        kept = reached.join(still, PAIR).where((F.col("from_a") != F.col("_stepped")) | F.col("last"))
        kept = kept.withColumn("last", (F.col("from_a") != F.col("_stepped")) & F.col("last"))
        reached = materialize(
            kept.select(*reached.columns).unionByName(fresh.join(still, PAIR, "left_semi").withColumn("last", F.lit(True)))
        )
