"""Jobs over delivered text lines: loaders and end-to-end runs with quarantine.

Line tables have the shape ``(source_file, line_no, line)``; the same jobs run
on raw files through :func:`kinrank.sources.text_lines.read_line_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import friends as fr
from kinrank.operators import ratings as rt
from kinrank.plans.friend_jobs import write_top_pairs
from kinrank.plans.rating_jobs import write_top_rated, write_user_ratings
from kinrank.session import checkpoint_dir, materialize
from kinrank.sources import text_lines as tl
from kinrank.sources.results import pair_list_lines, write_lines
from kinrank.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Java-style splitting and trimming in SQL: split keeping empty fields, cut the
# trailing empty ones, trim characters up to U+0020.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _fields_sql(line: str, sep: str) -> str:
    parts = f"string_split_regex({line}, '{sep}')"
    keep = f"coalesce(list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"
    return f"list_slice({parts}, 1, {keep})"


_LINE_FIELDS_SQL = f"""
SELECT source_file, line_no, line, {_fields_sql('line', '::')} AS f FROM {{table}}
"""


def load_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed adjacency rows, one per readable line; unreadable lines are left out."""
    return tl.load_friend_lines(_lines(spark, tables_dir, "friend_lines"))


LOAD_FRIEND_LINES_SQL = f"""
WITH s AS (SELECT source_file, line_no, {_fields_sql('line', '\t+')} AS f FROM friend_lines),
t AS (SELECT source_file, line_no, {_TRIM.format(x='f[1]')} AS uid,
             list_filter(list_transform(string_split(f[2], ','), lambda x: {_TRIM.format(x='x')}), lambda x: x <> '') AS items
      FROM s WHERE len(f) >= 2)
SELECT source_file, line_no, uid::BIGINT AS user_id, list_transform(items, lambda x: x::BIGINT) AS friends
FROM t WHERE regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
  AND len(list_filter(items, lambda x: NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
"""


def friend_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected adjacency lines with file, line number, text and reason."""
    return tl.quarantined(tl.parse_friend_lines(_lines(spark, tables_dir, "friend_lines")))


def load_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews, one per readable four-field line; lines with unreadable stars left out."""
    return tl.load_review_lines(_lines(spark, tables_dir, "review_lines"))


_ACCEPTED_REVIEWS_SQL = f"""
SELECT source_file, line_no, {_TRIM.format(x='f[1]')} AS review_id, {_TRIM.format(x='f[2]')} AS user_id,
       {_TRIM.format(x='f[3]')} AS business_id, {_TRIM.format(x='f[4]')}::DOUBLE AS stars
FROM ({_LINE_FIELDS_SQL.format(table='review_lines')})
WHERE len(f) = 4 AND regexp_full_match({_TRIM.format(x='f[4]')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

LOAD_REVIEW_LINES_SQL = _ACCEPTED_REVIEWS_SQL


def review_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines rejected for unreadable stars, with file, line number and reason."""
    return tl.quarantined(tl.parse_review_lines(_lines(spark, tables_dir, "review_lines")))


def load_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business rows from lines with exactly three fields."""
    return tl.load_business_lines(_lines(spark, tables_dir, "business_lines"))


_STRICT_BUSINESSES_SQL = f"""
SELECT source_file, line_no, {_TRIM.format(x='f[1]')} AS business_id, {_TRIM.format(x='f[2]')} AS address,
       {_TRIM.format(x='f[3]')} AS categories
FROM ({_LINE_FIELDS_SQL.format(table='business_lines')}) WHERE len(f) = 3
"""

LOAD_BUSINESS_LINES_SQL = _STRICT_BUSINESSES_SQL


def business_lines_skipped_by_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many business lines were skipped, per field count."""
    return tl.skipped_by_field_count(tl.parse_business_lines(_lines(spark, tables_dir, "business_lines")))


def load_business_addresses_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids and addresses from every line with at least two fields."""
    return tl.load_business_addresses(_lines(spark, tables_dir, "business_lines"))


_LENIENT_BUSINESSES_SQL = f"""
SELECT source_file, line_no, {_TRIM.format(x='f[1]')} AS business_id, {_TRIM.format(x='f[2]')} AS address
FROM ({_LINE_FIELDS_SQL.format(table='business_lines')}) WHERE len(f) >= 2
"""

LOAD_BUSINESS_ADDRESSES_LENIENT_SQL = _LENIENT_BUSINESSES_SQL


def top_pairs_from_text_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-k mutual-friend pairs computed from delivered adjacency lines."""
    adjacency = load_friend_lines(spark, tables_dir).select("user_id", "friends")
    edges = materialize(fr.friend_edges(adjacency))
    return fr.top_pairs(fr.mutual_friend_counts(fr.friendships(edges, with_degrees=True), edges), k)


TOP_PAIRS_FROM_TEXT_FILES_SQL = f"""
WITH friend_lists AS (SELECT user_id, friends FROM ({LOAD_FRIEND_LINES_SQL})),
e AS (SELECT DISTINCT user_id AS u, f AS v FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
      WHERE f IS NOT NULL AND f <> user_id),
fr AS (SELECT e1.u AS a, e1.v AS b FROM e e1 JOIN e e2 ON e1.u = e2.v AND e1.v = e2.u WHERE e1.u < e1.v),
m AS (SELECT fr.a, fr.b, ea.v AS w FROM fr JOIN e ea ON ea.u = fr.a JOIN e eb ON eb.u = fr.b AND eb.v = ea.v)
SELECT a AS user_a, b AS user_b, count(*) AS n_mutual FROM m GROUP BY a, b
ORDER BY n_mutual DESC, user_a, user_b LIMIT 10
"""


def run_top_pairs_from_lines(lines: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Parse, quarantine and run the top-pairs job from line rows, writing text results.

    Writes ``quarantine`` (rejected lines as ``file<TAB>line_no<TAB>reason<TAB>line``),
    every sharing pair's list, and ``top10``. Returns the top k.
    """
    checkpoint_dir(lines.sparkSession)
    parsed = tl.parse_friend_lines(lines).checkpoint()
    base = out_dir.rstrip("/")
    _write_quarantine(tl.quarantined(parsed), f"{base}/quarantine")
    adjacency = tl.accepted(parsed, "user_id", "friends")
    edges = materialize(fr.friend_edges(adjacency))
    return write_top_pairs(fr.mutual_friend_lists(fr.friendships(edges, with_degrees=True), edges), f"{base}/pairs", k)


def _write_quarantine(rejected: DataFrame, path: str) -> None:
    line = F.concat_ws("\t", "source_file", F.col("line_no").cast("string"), "reason", "line")
    rejected.select(line.alias("line"), "source_file", "line_no").orderBy("source_file", "line_no").select(
        "line").write.mode("errorifexists").text(path)


def _text_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_review_lines(spark, tables_dir).select("review_id", "user_id", "business_id", "stars")


def top_rated_businesses_from_text_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-rated businesses job computed from delivered review and business lines."""
    averages = rt.business_averages(_text_reviews(spark, tables_dir), 2)
    winners = rt.top_k_by_rating(averages, k)
    businesses = load_business_lines(spark, tables_dir).select("business_id", "address", "categories")
    return rt.with_business_details(winners, businesses)


TOP_RATED_BUSINESSES_FROM_TEXT_FILES_SQL = f"""
WITH r AS ({_ACCEPTED_REVIEWS_SQL}),
a AS (SELECT business_id, (sign(sum(CAST(round(stars * 1000000) AS HUGEINT))) *
              ((20 * abs(sum(CAST(round(stars * 1000000) AS HUGEINT))) + count(*) * 1000000) // (2 * count(*) * 1000000)))::DOUBLE / 10 AS avg_stars
      FROM r GROUP BY business_id HAVING count(*) >= 2),
t AS (SELECT * FROM a ORDER BY avg_stars DESC, business_id LIMIT 10),
b AS (SELECT DISTINCT business_id, address, categories FROM ({_STRICT_BUSINESSES_SQL}))
SELECT t.business_id, t.avg_stars, b.address, b.categories FROM t JOIN b ON b.business_id = t.business_id
"""


def run_top_rated_from_lines(review_lines: DataFrame, business_lines: DataFrame, out_dir: str,
                             k: int = 10) -> DataFrame:
    """Parse both line kinds, quarantine bad review lines, write ``average``/``sort``/``join``."""
    checkpoint_dir(review_lines.sparkSession)
    parsed = tl.parse_review_lines(review_lines).checkpoint()
    base = out_dir.rstrip("/")
    _write_quarantine(tl.quarantined(parsed), f"{base}/quarantine")
    reviews = tl.accepted(parsed, "review_id", "user_id", "business_id", "stars")
    businesses = tl.load_business_lines(business_lines).select("business_id", "address", "categories")
    return write_top_rated(rt.business_averages(reviews, 2), businesses, base, k)


def user_ratings_in_area_from_text_files(spark: SparkSession, tables_dir: str, area: str = rt.AREA) -> DataFrame:
    """The per-user area rating job computed from delivered review and business lines."""
    addresses = load_business_addresses_lenient(spark, tables_dir)
    ids = addresses.where(F.col("address").contains(area)).select("business_id").distinct()
    kept = rt.reviews_of_businesses(_text_reviews(spark, tables_dir), ids)
    return rt.user_averages(kept).select("user_id", "avg_stars")


USER_RATINGS_IN_AREA_FROM_TEXT_FILES_SQL = f"""
WITH r AS ({_ACCEPTED_REVIEWS_SQL}),
ids AS (SELECT DISTINCT business_id FROM ({_LENIENT_BUSINESSES_SQL}) WHERE contains(address, 'Palo Alto'))
SELECT user_id, (sign(sum(CAST(round(stars * 1000000) AS HUGEINT))) *
         ((20 * abs(sum(CAST(round(stars * 1000000) AS HUGEINT))) + count(*) * 1000000) // (2 * count(*) * 1000000)))::DOUBLE / 10 AS avg_stars
FROM r WHERE business_id IN (SELECT business_id FROM ids) GROUP BY user_id
"""


def run_user_ratings_in_area_from_lines(review_lines: DataFrame, business_lines: DataFrame, out_dir: str,
                                        area: str = rt.AREA) -> DataFrame:
    """Parse, quarantine bad review lines, write ``user<TAB>average`` lines ordered by user."""
    checkpoint_dir(review_lines.sparkSession)
    parsed = tl.parse_review_lines(review_lines).checkpoint()
    base = out_dir.rstrip("/")
    _write_quarantine(tl.quarantined(parsed), f"{base}/quarantine")
    reviews = tl.accepted(parsed, "user_id", "business_id", "stars")
    ids = tl.load_business_addresses(business_lines).where(F.col("address").contains(area)).select(
        "business_id").distinct()
    ratings = rt.user_averages(rt.reviews_of_businesses(reviews, ids)).select("user_id", "avg_stars")
    write_user_ratings(ratings, f"{base}/ratings")
    return ratings


def run_mutual_friends_from_lines(lines: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Parse adjacency lines, quarantine bad ones, write ``a,b<TAB>ids`` per requested pair.

    Lines are ordered by the pair compared as text; a pair without mutual
    friends keeps its tab. Returns the result rows.
    """
    checkpoint_dir(lines.sparkSession)
    parsed = tl.parse_friend_lines(lines).checkpoint()
    base = out_dir.rstrip("/")
    _write_quarantine(tl.quarantined(parsed), f"{base}/quarantine")
    edges = fr.friend_edges(tl.accepted(parsed, "user_id", "friends"))
    result = fr.mutual_friends_of_pairs(edges, requests)
    write_lines(pair_list_lines(result), f"{base}/pairs")
    return result


def write_loaded_lines(parsed: DataFrame, typed_columns: list[str], out_dir: str) -> DataFrame:
    """Write a parsed line file as ``typed`` (Parquet) and ``quarantine`` (Parquet) under ``out_dir``.

    The parse is checkpointed once so both outputs come from one pass over
    the lines. Returns the typed rows.
    """
    checkpoint_dir(parsed.sparkSession)
    parsed = parsed.checkpoint()
    base = out_dir.rstrip("/")
    typed = tl.accepted(parsed, *typed_columns)
    typed.write.mode("errorifexists").parquet(f"{base}/typed")
    tl.quarantined(parsed).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return typed


def write_friend_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed adjacency rows and the quarantine of unreadable adjacency lines."""
    return write_loaded_lines(tl.parse_friend_lines(lines), ["source_file", "line_no", "user_id", "friends"], out_dir)


def write_review_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed reviews and the quarantine of review lines with unreadable stars."""
    return write_loaded_lines(
        tl.parse_review_lines(lines),
        ["source_file", "line_no", "review_id", "user_id", "business_id", "stars"], out_dir)


def write_business_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed business rows, plus ``skipped``: how many lines were skipped per field count."""
    parsed = tl.parse_business_lines(lines)
    typed = write_loaded_lines(
        parsed, ["source_file", "line_no", "business_id", "address", "categories"], out_dir)
    tl.skipped_by_field_count(parsed).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/skipped")
    return typed
