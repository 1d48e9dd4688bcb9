"""Named queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` - a folder holding
``friend_lines.parquet``, ``profile_lines.parquet`` and
``pair_lookups.parquet`` - reads the tables it needs with declared schemas
and returns a lazy DataFrame.  Parameters (``k``, ``as_of``, ``cut``) are
keyword arguments with the documented defaults; ``as_of`` defaults to the
run date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import (
    adjacency,
    ages,
    graph,
    lookups,
    mutual,
    profiles,
    separation,
)
from amity.operators.ranking import top_k
from amity.session import materialize
from amity.sources import tables

AsOf = _dt.date | str | None


class Inputs:
    """The parsed inputs of one table folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._edges: DataFrame | None = None

    def friend_lines(self) -> DataFrame:
        return tables.read_friend_lines(self.spark, self.tables_dir)

    def profile_lines(self) -> DataFrame:
        return tables.read_profile_lines(self.spark, self.tables_dir)

    def pair_lookups(self) -> DataFrame:
        return tables.read_pair_lookups(self.spark, self.tables_dir)

    def parsed_friends(self) -> DataFrame:
        return adjacency.parse_friend_lines(self.friend_lines())

    def edges(self) -> DataFrame:
        """The distinct edges as a lazy plan, for queries that read them once."""
        return adjacency.edges_of_lines(self.friend_lines())

    def edges_by_user(self) -> DataFrame:
        """The distinct edges for queries that group them by user at once."""
        return adjacency.edges_by_user(self.friend_lines())

    def shared_edges(self) -> DataFrame:
        """The distinct edges, computed once per folder and then shared.

        The pair, degree and list steps of one query read the edges many
        times; materializing them keeps the raw lines from being scanned
        and parsed once per branch.
        """
        if self._edges is None:
            self._edges = materialize(self.edges())
        return self._edges

    def pairs(self) -> DataFrame:
        """Every friend pair over the shared edges.

        Branches that read the pairs share one shuffle: the grouped count
        below each of them is the same plan, which Spark reuses.
        """
        return graph.friend_pairs(self.shared_edges())

    def parsed_profiles(self) -> DataFrame:
        return profiles.parse_profile_lines(self.profile_lines())

    def profiles(self, *columns: str) -> DataFrame:
        """Current profiles with ``columns``, or with all."""
        return profiles.current_profiles(self.parsed_profiles(), columns or profiles.PROFILE_COLUMNS)

    def name_city(self) -> DataFrame:
        return profiles.profile_name_city(self.profiles("name", "city"))

    def averages(self, as_of: AsOf = None) -> DataFrame:
        known = ages.user_ages(self.profiles("dob"), as_of)
        return ages.average_friend_age(ages.friend_ages(self.edges(), known))


# -- adjacency lines -------------------------------------------------------


def parse_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency lines as ``line_no, user_id, friends``."""
    return Inputs(spark, tables_dir).parsed_friends()


def rejected_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines that yield no edges, as stored."""
    return adjacency.rejected_friend_lines(Inputs(spark, tables_dir).friend_lines())


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges."""
    return Inputs(spark, tables_dir).edges()


def friend_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: valid lines, items, distinct friends, self-listing."""
    inputs = Inputs(spark, tables_dir)
    return adjacency.friend_list_audit(inputs.parsed_friends(), inputs.edges())


# -- profile lines ---------------------------------------------------------


def parse_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted profile lines as typed fields."""
    return Inputs(spark, tables_dir).parsed_profiles()


def rejected_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines that cannot be used, as stored."""
    return profiles.rejected_profile_lines(Inputs(spark, tables_dir).profile_lines())


def unparsed_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted profile lines without a readable birth date."""
    return profiles.unparsed_birth_dates(Inputs(spark, tables_dir).profile_lines())


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per user."""
    return Inputs(spark, tables_dir).profiles()


def profile_name_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current profile has a name and a city."""
    return Inputs(spark, tables_dir).name_city()


def profile_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current profile has a readable birth date."""
    return profiles.profile_birth_dates(Inputs(spark, tables_dir).profiles("dob"))


def profile_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current profile has street, city and state."""
    return profiles.profile_addresses(Inputs(spark, tables_dir).profiles("street", "city", "state"))


def profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with differing accepted lines and their current line."""
    return profiles.profile_conflicts(Inputs(spark, tables_dir).parsed_profiles())


def profile_upsert(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """The current-profile table of lines before ``cut`` merged with the
    accepted lines from ``cut`` on.

    ``cut`` defaults to the middle of the ``line_no`` range.  The result
    equals :func:`current_profiles` for every cut.
    """
    parsed = Inputs(spark, tables_dir).parsed_profiles()
    if cut is None:
        bounds = Inputs(spark, tables_dir).profile_lines().agg(F.min("line_no"), F.max("line_no")).first()
        low, high = bounds[0] or 0, bounds[1] or 0
        cut = (low + high) // 2
    stored = profiles.current_profiles(parsed.where(F.col("line_no") < cut))
    batch = parsed.where(F.col("line_no") >= cut)
    return profiles.upsert_profiles(stored, batch)


# -- ages ------------------------------------------------------------------


def user_ages(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each profiled user's age on ``as_of``."""
    return ages.user_ages(Inputs(spark, tables_dir).profiles("dob"), as_of)


def friend_ages(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each edge to a friend with a known age, with that age."""
    inputs = Inputs(spark, tables_dir)
    return ages.friend_ages(inputs.edges(), ages.user_ages(inputs.profiles("dob"), as_of))


def average_friend_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each user's mean friend age."""
    return Inputs(spark, tables_dir).averages(as_of)


def friend_age_ranking(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """All users numbered from the oldest mean friend age."""
    return ages.friend_age_ranking(Inputs(spark, tables_dir).averages(as_of))


def lowest_friend_averages(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 15) -> DataFrame:
    """The k lowest mean friend ages."""
    return ages.lowest_friend_averages(Inputs(spark, tables_dir).averages(as_of), k)


def youngest_friend_circles(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 15) -> DataFrame:
    """The k users with the youngest friends on average, with their address."""
    inputs = Inputs(spark, tables_dir)
    chosen = ages.lowest_friend_averages(inputs.averages(as_of), k)
    return ages.addresses_of(chosen, inputs.parsed_profiles())


def oldest_friend_circles(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 15) -> DataFrame:
    """The k users with the oldest friends on average, with their address."""
    inputs = Inputs(spark, tables_dir)
    chosen = ages.highest_friend_averages(inputs.averages(as_of), k)
    return ages.addresses_of(chosen, inputs.parsed_profiles())


def friend_age_report(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every user's mean friend age with the user's address."""
    inputs = Inputs(spark, tables_dir)
    return ages.friend_age_report(inputs.averages(as_of), profiles.profile_addresses(inputs.profiles("street", "city", "state")))


# -- pairs and mutual friends ----------------------------------------------


def friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered friend pair with its reciprocity."""
    return Inputs(spark, tables_dir).pairs()


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are not returned."""
    return graph.one_sided_friendships(Inputs(spark, tables_dir).edges())


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: friends listed, listed by, returned."""
    inputs = Inputs(spark, tables_dir)
    edges = inputs.shared_edges()
    return graph.friend_counts(edges, graph.friend_pairs(edges))


def most_connected_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users listing the most distinct friends."""
    return graph.most_connected_users(Inputs(spark, tables_dir).edges(), k)


def friends_missing_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in the graph without a current profile."""
    inputs = Inputs(spark, tables_dir)
    return graph.friends_missing_profiles(inputs.edges(), inputs.parsed_profiles().select("user_id"))


def pair_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair with both users' friend lists."""
    inputs = Inputs(spark, tables_dir)
    edges = inputs.shared_edges()
    return mutual.pair_friend_lists(graph.friend_pairs(edges), edges)


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each friend pair with its mutual friends, pairs without any kept."""
    inputs = Inputs(spark, tables_dir)
    return mutual.mutual_lists(None, inputs.edges_by_user())


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each friend pair's number of mutual friends."""
    inputs = Inputs(spark, tables_dir)
    return mutual.mutual_friend_counts(None, inputs.edges_by_user())


def mutual_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per mutual-friend count."""
    return mutual.mutual_count_histogram(mutual_friend_counts(spark, tables_dir))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed triangles of returned friendships."""
    return mutual.triangle_count(Inputs(spark, tables_dir).pairs())


def _top_pairs(inputs: Inputs, k: int) -> DataFrame:
    """The k pairs with the most mutual friends, computed once.

    Counts are ranked without building any list.  The ranked rows (at most
    ``k``) are materialized so that the count pass runs once even though
    the rows are read twice below.
    """
    counts = mutual.mutual_friend_counts(None, inputs.edges_by_user())
    order = [F.col("mutual_count").desc(), F.col("user_a").asc(), F.col("user_b").asc()]
    return materialize(top_k(counts, order, k))


def _pairs_of(top: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chosen pairs (with reciprocity) and the edges of their users only.

    ``top`` holds at most k rows; for a usual k Spark broadcasts its users and
    filters the edge table in place, without a shuffle.
    """
    users = top.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
    near = materialize(edges.join(users, "user_id", "left_semi"))
    keys = top.select("user_a", "user_b")
    return graph.friend_pairs(near).join(keys, ["user_a", "user_b"], "left_semi"), near


def top_mutual_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k pairs with the most mutual friends, with their lists.

    Counts are ranked first without building any list; lists are then
    built for the k chosen pairs only, from their users' edges.
    """
    inputs = Inputs(spark, tables_dir)
    top = _top_pairs(inputs, k)
    chosen, near = _pairs_of(top, inputs.edges())
    lists = mutual.mutual_lists(chosen, near).drop("mutual_count")
    return (
        top.join(lists, ["user_a", "user_b"])
        .select("position", "user_a", "user_b", "mutual_count", "mutual")
    )


# -- requested pairs -------------------------------------------------------


def _requested(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Pairs asked about that exist, and the edges of their users only.

    Only the requested users' edges are kept, and they are materialized
    once, since the pair and intersection steps read them several times.
    """
    wanted = lookups.requested_pairs(inputs.pair_lookups())
    users = wanted.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
    edges = materialize(inputs.edges().join(users, "user_id", "left_semi"))
    pairs = graph.friend_pairs(edges).join(wanted, ["user_a", "user_b"], "left_semi")
    return pairs, edges


def lookup_pair_mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of the requested pairs."""
    pairs, edges = _requested(Inputs(spark, tables_dir))
    return mutual.mutual_lists(pairs, edges)


def pair_lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair was asked about, and when first and last."""
    return lookups.request_history(Inputs(spark, tables_dir).pair_lookups())


def pair_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many friendships lie between the users of each requested pair."""
    inputs = Inputs(spark, tables_dir)
    return separation.pair_separation(lookups.requested_pairs(inputs.pair_lookups()), inputs.pairs())


# -- the network -----------------------------------------------------------


# -- text layouts ----------------------------------------------------------
