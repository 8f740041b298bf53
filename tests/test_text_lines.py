"""Parsing of delivered text lines. All lines below are made up for the tests."""

from kinrank.sources import text_lines as tl
from tests.helpers import lines_table, rows_of


LINE_SCHEMA = "source_file string, line_no bigint, line string"


def parsed(spark, parser, lines, **kw):
    df = spark.createDataFrame(lines_table(lines), LINE_SCHEMA)
    return {r["line_no"]: r for r in parser(df, **kw).collect()}


def test_friend_lines(spark):
    lines = [
        "1\t2,3,4,10",          # plain
        "4\t\t1,3,5",           # run of tabs
        "5\t4 \r",              # trailing space and carriage return
        "6\t",                  # nothing after the tab: skipped
        "7",                    # no tab: skipped
        "8,9,10",               # commas but no tab: skipped
        "\t1,2",                # empty id: rejected
        "9\t1,,2, 3 ,",         # empty items dropped, items trimmed
        "10\t1,x2",             # non-numeric item: rejected
        "11\t​5",          # zero-width space before an id: rejected
        "user\tfriends",        # header: rejected
        "",                     # blank: skipped
        "12\t,,",               # only empty items: empty list
        "13\t13,13,2\textra",   # repeats and self kept, third field ignored
        "99999999999999999999\t1",  # does not fit in 64 bits: rejected
        " 14 \t-3",             # id trimmed, minus sign allowed
    ]
    got = parsed(spark, tl.parse_friend_lines, lines)
    status = {n: r["status"] for n, r in got.items()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "skipped", 5: "skipped", 6: "skipped", 7: "rejected",
                      8: "ok", 9: "rejected", 10: "rejected", 11: "rejected", 12: "skipped", 13: "ok",
                      14: "ok", 15: "rejected", 16: "ok"}
    assert got[2]["friends"] == [1, 3, 5]
    assert got[3]["friends"] == [4]
    assert got[8]["friends"] == [1, 2, 3]
    assert got[13]["friends"] == []
    assert got[14]["friends"] == [13, 13, 2]
    assert (got[16]["user_id"], got[16]["friends"]) == (14, [-3])
    assert all(got[n]["reason"] for n in (7, 9, 10, 11, 15))


def test_review_lines(spark):
    lines = [
        "r1::u1::b1::5.0",
        "r7::u3::b3::5::",       # trailing empty field dropped: four fields
        "r12::u6::b1",           # three fields: skipped
        "r13::u6::b1::1.0::x",   # five fields: skipped
        "r14::u6::b1::",         # three fields after dropping the empty one: skipped
        "r2 :: u2 ::b1:: 4 \r",  # fields trimmed
        "r3::u3::b2::five",      # rejected
        "r4::u3::b2::4,0",       # rejected
        "r5::u3::b2::NaN",       # rejected
        "r6::u3::b2::４",    # full-width digit: rejected
        "r8::u3::b2::3.5e0",     # exponent accepted
        "r9::u3::b2::-1",        # out of range kept
        "﻿",                # lone byte-order mark: skipped
        "review_id::user_id::business_id::stars",  # header: rejected
        "::::b3::2",             # empty ids stay empty strings
        "r10::u1::b1::1e999",    # overflows a double: rejected
    ]
    got = parsed(spark, tl.parse_review_lines, lines)
    ok = {n: (r["review_id"], r["user_id"], r["business_id"], r["stars"]) for n, r in got.items() if r["status"] == "ok"}
    assert ok == {1: ("r1", "u1", "b1", 5.0), 2: ("r7", "u3", "b3", 5.0), 6: ("r2", "u2", "b1", 4.0),
                  11: ("r8", "u3", "b2", 3.5), 12: ("r9", "u3", "b2", -1.0), 15: ("", "", "b3", 2.0)}
    rejected = {n for n, r in got.items() if r["status"] == "rejected"}
    assert rejected == {7, 8, 9, 10, 14, 16}
    assert {n for n, r in got.items() if r["status"] == "skipped"} == {3, 4, 5, 13}


def test_empty_ids_kept(spark):
    got = parsed(spark, tl.parse_review_lines, ["x::::b3::2"])
    assert (got[1]["status"], got[1]["user_id"]) == ("ok", "")


def test_business_lines_strict_and_lenient(spark):
    lines = [
        "b1::1 Elm StSte 3Palo Alto, CA 94301::List(Food, Cafes)",
        "b5::6 Palo Alto WayAustin, TX 78701::",   # two fields after the split
        " b6 ::Main St\r::List()",
        "b7::a::b::c",
        "",
    ]
    strict = parsed(spark, tl.parse_business_lines, lines)
    lenient = parsed(spark, tl.parse_business_lines, lines, lenient=True)
    assert [n for n, r in strict.items() if r["status"] == "ok"] == [1, 3]
    assert strict[3]["business_id"] == "b6" and strict[3]["address"] == "Main St" and strict[3]["categories"] == "List()"
    assert sorted(n for n, r in lenient.items() if r["status"] == "ok") == [1, 2, 3, 4]
    assert lenient[2]["address"] == "6 Palo Alto WayAustin, TX 78701"
    counts = rows_of(tl.skipped_by_field_count(tl.parse_business_lines(
        spark.createDataFrame(lines_table(lines), LINE_SCHEMA))))
    assert counts == [(0, 1), (2, 1), (4, 1)]


def test_read_line_files(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as f:
        f.write("1\t2,3\r\n2\t1\n\n3\t1\n")
    got = rows_of(tl.read_line_files(spark, f"{scratch}/a.txt"))
    assert got == [("a.txt", 1, "1\t2,3\r"), ("a.txt", 2, "2\t1"), ("a.txt", 3, ""), ("a.txt", 4, "3\t1")]


def test_read_line_files_numbers_lines_across_blocks(spark, scratch):
    lines = [f"{i}\t{i + 1},{i + 2}" for i in range(1, 400)]
    with open(f"{scratch}/big.txt", "w", newline="") as f:
        f.write("\r\n".join(lines) + "\n")
    with open(f"{scratch}/small.txt", "w") as f:
        f.write("1\t2\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = tl.read_line_files(spark, scratch)
        rows = rows_of(got)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [("big.txt", i + 1, line + ("\r" if i < len(lines) - 1 else "")) for i, line in enumerate(lines)]
    assert rows == sorted(expected + [("small.txt", 1, "1\t2")], key=lambda r: (r[0], r[1]))
