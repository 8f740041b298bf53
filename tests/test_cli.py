"""The command-line jobs, run end to end on raw text files written by the test."""

import glob
import os

from kinrank import cli
from tests.test_fixture_jobs import ADJACENCY, BUSINESSES, REVIEWS


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def read_lines(pattern):
    return [line for f in sorted(glob.glob(pattern)) for line in open(f).read().splitlines()]


def test_mutual_friends_and_top_pairs(spark, scratch):
    # A made-up header line and a CRLF line sit among the adjacency lines.
    adjacency = write(scratch, "adj.txt", ["user\tfriends"] + ADJACENCY[:3] + ["4\t\t1,3,5\r"] + ADJACENCY[4:])
    cli.main(["mutual-friends", adjacency, f"{scratch}/q1", "--pair", "2,1", "--pair", "4,2", "--pair", "98,99"], spark)
    assert read_lines(f"{scratch}/q1/pairs/part-*") == ["1,2\t3,10", "2,4\t", "98,99\t"]
    assert read_lines(f"{scratch}/q1/quarantine/part-*")[0].startswith("adj.txt\t1\t")
    cli.main(["top-pairs", adjacency, f"{scratch}/q2", "--k", "3"], spark)
    assert read_lines(f"{scratch}/q2/pairs/top10/part-*") == ["1,4\t1", "1,3\t2", "1,2\t2"]


def test_top_rated_and_area_ratings(spark, scratch):
    reviews = write(scratch, "review.csv", REVIEWS)
    businesses = write(scratch, "business.csv", BUSINESSES)
    cli.main(["top-rated", reviews, businesses, f"{scratch}/q3"], spark)
    assert read_lines(f"{scratch}/q3/average/part-*") == ["b1\t4.3", "b3\t5.0", "b4\t2.5", "b5\t1.5", "b9\t5.0"]
    assert len(read_lines(f"{scratch}/q3/join/part-*")) == 4
    cli.main(["area-ratings", reviews, f"{scratch}/q4", businesses], spark)
    assert read_lines(f"{scratch}/q4/ratings/part-*") == ["u1\t4.7", "u2\t2.5", "u3\t4.0", "u7\t2.0"]
