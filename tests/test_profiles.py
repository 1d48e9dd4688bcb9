"""Profile lines: parsing, current profile, ages and upserts."""

from __future__ import annotations

import datetime as dt

from amity import queries as q
from amity.operators import ages, profiles
from amity.sources import tables

# Made-up profile lines: a header, short lines, repeats, corrections and
# every kind of birth date the parser must handle.
PROFILE_LINES = [
    (1, "id,name,x,street,city,state,a,b,c,dob"),
    (2, "1,Ann,x,1 Main St,Springfield,IL,a,b,c,2/29/1992"),
    (3, "2,Bob,x,2 Oak Ave,Shelbyville,IL,a,b,c,13/1/1990"),
    (4, "3,Cid,x,3 Elm St,Ogdenville,OR,a,b,c,2/30/1990"),
    (5, "4,Dee"),
    (6, "5"),
    (7, "x5,Eve,x,5 Pine,Town,ST,a,b,c,1/1/2000"),
    (8, "  6,Fay,x,,Capital,,a,b,c,1/2/90  "),
    (9, "1,Ann,x,1 Main St,Springfield,IL,a,b,c,2/29/1992"),
    (10, "2,Bob B,x,9 New Rd,Shelbyville,IL,a,b,c,unknown,extra"),
    (11, "7,Gus,x,7 Ash,Town,ST,a,b,c,06/15/1980x"),
    (12, "8,Hal,x,8 Ash,Town,ST,a,b,c,1/1/2030"),
]


def test_parse_accepts_and_reads_dates(spark, build_tables):
    folder = build_tables(profile=PROFILE_LINES)
    rows = {r.line_no: r for r in q.parse_profile_lines(spark, folder).collect()}
    assert set(rows) == {2, 3, 4, 5, 8, 9, 10, 11, 12}
    assert rows[2].dob == dt.date(1992, 2, 29)
    assert rows[3].dob == dt.date(1991, 1, 1)
    assert rows[4].dob == dt.date(1990, 3, 2)
    assert rows[5].name == "Dee" and rows[5].street is None and rows[5].dob is None
    assert rows[8].street == "" and rows[8].state == "" and rows[8].dob is None
    assert rows[10].dob is None and rows[11].dob is None
    rejected = {r.line_no for r in q.rejected_profile_lines(spark, folder).collect()}
    assert rejected == {1, 6, 7}
    unreadable = {r.line_no: r.raw_dob for r in q.unparsed_birth_dates(spark, folder).collect()}
    assert unreadable == {5: None, 8: "1/2/90", 10: "unknown", 11: "06/15/1980x"}


def test_latest_line_wins_whole(spark, build_tables):
    folder = build_tables(profile=PROFILE_LINES)
    current = {r.user_id: r for r in q.current_profiles(spark, folder).collect()}
    assert current[2].name == "Bob B" and current[2].street == "9 New Rd" and current[2].dob is None
    assert current[1].dob == dt.date(1992, 2, 29)
    conflicts = {r.user_id: (r.line_count, r.versions, r.current_line_no) for r in q.profile_conflicts(spark, folder).collect()}
    assert conflicts == {2: (2, 2, 10)}


def test_ages_count_completed_years(spark, build_tables):
    folder = build_tables(profile=PROFILE_LINES)
    on = {d: {r.user_id: r.age for r in q.user_ages(spark, folder, as_of=d).collect()} for d in ("2023-02-28", "2023-03-01", "2024-02-29")}
    assert on["2023-02-28"][1] == 30 and on["2023-03-01"][1] == 31 and on["2024-02-29"][1] == 32
    assert on["2023-02-28"][8] == -7
    assert 2 not in on["2023-02-28"]


def test_upsert_equals_current_for_every_cut(spark, build_tables):
    folder = build_tables(profile=PROFILE_LINES)
    expected = sorted(map(tuple, q.current_profiles(spark, folder).collect()))
    for cut in range(1, 14):
        got = sorted(map(tuple, q.profile_upsert(spark, folder, cut=cut).collect()))
        assert got == expected, cut
    parsed = profiles.parse_profile_lines(tables.read_profile_lines(spark, folder))
    stored = profiles.current_profiles(parsed.where("line_no < 6"))
    twice = profiles.upsert_profiles(profiles.upsert_profiles(stored, parsed.where("line_no >= 6")), parsed.where("line_no >= 6"))
    assert sorted(map(tuple, twice.collect())) == expected


def test_youngest_and_oldest_circles(spark, build_tables):
    friends = [(1, "1\t2,3"), (2, "2\t1"), (3, "3\t1,2,8"), (4, "8\t99")]
    folder = build_tables(friends, PROFILE_LINES)
    averages = {r.user_id: r.avg_age for r in q.average_friend_age(spark, folder, as_of="2024-06-01").collect()}
    assert averages == {1: 34.0, 2: 32.0, 3: (32 - 6) / 2}
    young = q.youngest_friend_circles(spark, folder, as_of="2024-06-01", k=2).collect()
    assert sorted(r.user_id for r in young) == [2, 3]
    old = q.oldest_friend_circles(spark, folder, as_of="2024-06-01", k=1).collect()
    assert [r.user_id for r in old] == [1]
    ranking = q.friend_age_ranking(spark, folder, as_of="2024-06-01").orderBy("position").collect()
    assert [r.user_id for r in ranking] == [1, 2, 3]


def test_friend_ages_skip_unknown(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3)], "user_id bigint, friend_id bigint")
    known = spark.createDataFrame([(2, 40)], "user_id bigint, age int")
    assert [tuple(r) for r in ages.friend_ages(edges, known).collect()] == [(1, 2, 40)]
