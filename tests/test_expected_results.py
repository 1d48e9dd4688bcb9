"""Results and output lines written down by hand for a small made-up network."""

from __future__ import annotations

import pytest

from amity import queries as q

# 1, 2 and 3 list each other; 4 has a hyphenated name; 5 has no profile, 6 no city.
FRIENDS = [(1, "1\t2,3,4,5"), (2, "2\t1,3,4,5,6"), (3, "3\t1,2"), (4, "4\t1,2"), (5, "6\t2")]
PROFILES = [
    (1, "1,Ann,Lee,1 Main St,Springfield,Illinois,62701,US,ann,6/1/1990"),
    (2, "2,Bob,Ray,2 Oak Ave,Old Town,Ohio,43001,US,bob,6/2/1990"),
    (3, "3,Chloé,Roy,3 Elm St,Saint-Malo,Bretagne,35400,FR,chloe,1/1/2000"),
    (4, "4,Anne-Marie,Moe,4 Ash Rd,Köln,NRW,50667,DE,am,1/1/1980"),
    (5, "6,Eve"),
]
DAY = "2024-06-01"


@pytest.fixture
def folder(build_tables):
    return build_tables(FRIENDS, PROFILES)


def _rows(df):
    def plain(value):
        return [tuple(x) if isinstance(x, tuple) else x for x in value] if isinstance(value, list) else value

    return sorted(tuple(plain(v) for v in row) for row in df.collect())


CHLOE, MARIE = (3, "Chloé", "Saint-Malo"), (4, "Anne-Marie", "Köln")
ANN, BOB = (1, "Ann", "Springfield"), (2, "Bob", "Old Town")


def test_both_friend_lists_of_a_pair(spark, folder):
    lists = {1: [2, 3, 4, 5], 2: [1, 3, 4, 5, 6], 3: [1, 2], 4: [1, 2], 5: [], 6: [2]}
    pairs = [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5), (2, 6)]
    assert _rows(q.pair_friend_lists(spark, folder)) == [(a, b, b != 5, lists[a], lists[b]) for a, b in pairs]


def test_profile_columns(spark, folder):
    assert _rows(q.profile_name_city(spark, folder)) == [ANN, BOB, CHLOE, MARIE]
    assert [(r.user_id, str(r.dob)) for r in q.profile_birth_dates(spark, folder).orderBy("user_id").collect()] == [
        (1, "1990-06-01"), (2, "1990-06-02"), (3, "2000-01-01"), (4, "1980-01-01"),
    ]
    assert _rows(q.profile_addresses(spark, folder)) == [
        (1, "1 Main St", "Springfield", "Illinois"), (2, "2 Oak Ave", "Old Town", "Ohio"),
        (3, "3 Elm St", "Saint-Malo", "Bretagne"), (4, "4 Ash Rd", "Köln", "NRW"),
    ]


def test_addresses_beside_mean_ages(spark, folder):
    # On that day 1 is 34, 2 is 33, 3 is 24 and 4 is 44; 6 has no address.
    report = [
        (1, "1 Main St", "Springfield", "Illinois", 101 / 3), (2, "2 Oak Ave", "Old Town", "Ohio", 34.0),
        (3, "3 Elm St", "Saint-Malo", "Bretagne", 33.5), (4, "4 Ash Rd", "Köln", "NRW", 33.5),
    ]
    assert _rows(q.friend_age_report(spark, folder, as_of=DAY)) == report
    assert _rows(q.youngest_friend_circles(spark, folder, as_of=DAY, k=3)) == report[2:]


def test_ids_over_64_bits_are_quarantined(spark, build_tables):
    folder = build_tables(profile=[*PROFILES, (9, "12345678901234567890,Max,Ray,s,c,s")])
    assert [tuple(r) for r in q.rejected_profile_lines(spark, folder).collect()] == [(9, "12345678901234567890,Max,Ray,s,c,s")]
    assert q.current_profiles(spark, folder).count() == 5
