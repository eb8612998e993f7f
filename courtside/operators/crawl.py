"""From crawl ranges and captured pages to one outcome per game id.

The crawl lists game ids in half-open ranges; a game's page URL is the
range's URL prefix followed by the id. Captured pages are stored one row per
fetch, so a URL may have several captures: the one that counts is the
latest fetch (by ``fetched_at``, ties to the larger ``capture_id``).

Scale notes:

* The frontier is generated on the executors: each range is cut into
  bounded chunks that are spread over the cluster before the ids are
  exploded, so a huge range never sits in one task or one array.
* Choosing the latest capture per URL is an aggregate over a small struct
  (``fetched_at``, ``capture_id``, ``status``, body present), with a
  map-side partial step. Jobs that need page contents parse right after the
  scan and join only the small parse result to the chosen capture id. Where
  the bodies themselves are asked for, they are shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.pages import parse_pages, player_line_count, with_checks

# Ids per generated chunk of a crawl range.
FRONTIER_CHUNK = 100_000
# Pages that one task parses. Stored pages are small for the time they take to
# parse, so splits of a size made for reading would keep a few tasks busy for long.
# It also bounds the pages that a Python worker holds at once.
PAGES_PER_TASK = 1_000


def listed_ids(ranges: DataFrame, partitions: int | None = None) -> DataFrame:
    """(range_id, url_base, game_id) for every id each range lists.

    A range lists ``first_id <= g < end_id``; ``end_id_real`` is not read and
    a range with ``end_id <= first_id`` lists nothing. Ranges are cut into
    chunks of at most FRONTIER_CHUNK ids that are spread over the cluster
    before the ids are generated.
    """
    spark = ranges.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    listed = ranges.where(F.col("end_id") > F.col("first_id"))
    chunks = listed.select(
        "range_id",
        "url_base",
        "end_id",
        F.explode(
            F.sequence(F.col("first_id"), F.col("end_id") - 1, F.lit(FRONTIER_CHUNK).cast("long"))
        ).alias("chunk_start"),
    ).repartition(partitions)
    return chunks.select(
        "range_id",
        "url_base",
        F.explode(
            F.sequence(
                F.col("chunk_start"),
                F.least(F.col("chunk_start") + FRONTIER_CHUNK - 1, F.col("end_id") - 1),
            )
        ).alias("game_id"),
    )


def game_frontier(ranges: DataFrame, partitions: int | None = None) -> DataFrame:
    """(game_id, url) for every id listed by some range, once.

    Where ranges overlap, the URL prefix of the lowest ``range_id`` wins. Only
    numbers are aggregated, so ids are hashed instead of sorted.
    """
    first = listed_ids(ranges, partitions).groupBy("game_id").agg(F.min("range_id").alias("range_id"))
    return first.join(ranges.select("range_id", "url_base"), "range_id").select(
        "game_id", F.concat(F.col("url_base"), F.col("game_id").cast("string")).alias("url")
    )


def _latest_order():
    return [F.col("fetched_at"), F.col("capture_id")]


def latest_capture(captures: DataFrame) -> DataFrame:
    """One row per distinct URL: its latest capture, body included.

    The choice is made on narrow columns. The chosen ids are the side that is
    hashed, so bodies are neither aggregated nor sorted.
    """
    chosen = latest_capture_heads(captures).select("capture_id").hint("shuffle_hash")
    return captures.join(chosen, "capture_id", "left_semi").select(
        "url", "capture_id", "status", "fetched_at", "html"
    )


def latest_capture_heads(captures: DataFrame) -> DataFrame:
    """Like ``latest_capture`` without the body: url, capture_id, status, fetched_at.

    The body column is not read at all, so choosing captures costs a scan of
    four narrow columns.
    """
    latest = captures.groupBy("url").agg(F.max(F.struct(*_latest_order(), "status")).alias("c"))
    return latest.select(
        "url",
        F.col("c.capture_id").alias("capture_id"),
        F.col("c.status").alias("status"),
        F.col("c.fetched_at").alias("fetched_at"),
    )


def frontier_lookup(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """(game_id, url, capture_id, status, html): each frontier id and its latest capture."""
    # Ids without a capture get keys of their own; as nulls they would meet in one task.
    heads = frontier_heads(frontier, captures).withColumn(
        "_key", F.coalesce("capture_id", -1 - F.col("game_id"))
    )
    bodies = captures.select(F.col("capture_id").alias("_key"), "html")
    return heads.hint("shuffle_hash").join(bodies, "_key", "left").select(
        "game_id",
        "url",
        "capture_id",
        "status",
        F.when(F.col("capture_id").isNotNull(), F.col("html")).alias("html"),
    )


def frontier_heads(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """(game_id, url, capture_id, status) without page bodies."""
    latest = latest_capture_heads(captures)
    return frontier.join(latest, "url", "left").select("game_id", "url", "capture_id", "status")


def status_gate(lookup: DataFrame) -> DataFrame:
    """(game_id, status, accepted): accepted exactly when a capture with status 200 exists."""
    accepted = F.coalesce(F.col("capture_id").isNotNull() & (F.col("status") == 200), F.lit(False))
    return lookup.select("game_id", "status", accepted.alias("accepted"))


def parse_captures(
    captures: DataFrame,
    only_ok: bool = False,
    min_partitions: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Parse result of every capture with a body (only status 200 ones if ``only_ok``).

    Parsing happens next to the scan where that spreads the pages: over at least
    ``min_partitions`` tasks (default: the session's parallelism), none with more
    than PAGES_PER_TASK captures. Splits are counted by their rows, since a file
    whose rows form one group is read by one task however often it is split.
    Otherwise pages are first spread by their id, which moves each body once and
    sorts none.
    """
    spark = captures.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    keep = F.col("html").isNotNull()
    if only_ok:
        keep = keep & (F.col("status") == 200)
    bodies = captures.where(keep).select("capture_id", "html", *carry)
    # Counted on the ids alone: reading the bodies takes as long as moving them.
    splits = captures.groupBy(F.spark_partition_id()).agg(F.count("capture_id").alias("pages"))
    filled, most, pages = splits.agg(F.count(F.lit(1)), F.max("pages"), F.sum("pages")).first()
    if filled < wanted or most > PAGES_PER_TASK:
        bodies = bodies.repartition(max(wanted, -(-(pages or 0) // PAGES_PER_TASK)), "capture_id")
    return parse_pages(bodies, key="capture_id", carry=carry)


def parse_ok_captures(captures: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Parse result and page verdicts of every capture with status 200 and a body."""
    return with_checks(parse_captures(captures, only_ok=True, min_partitions=min_partitions))


def classify(heads: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per frontier id with its outcome.

    ``checked`` has a row for every 200 capture with a body, so a 200
    capture without one there had no body; pages parsed for one game id each
    also carry that ``game_id``. Columns: game_id, capture_id,
    status, outcome ('game' or 'reject'), error_class (unexpected: no
    capture or no status; http: status other than 200; parse: a 200 page
    that any extraction rejects, an empty or missing body included),
    detail, player_lines and team_lines.
    """
    keys = ["capture_id", "game_id"] if "game_id" in checked.columns else ["capture_id"]
    verdicts = checked.withColumn("capture_id", F.col("page_key")).select(
        *keys,
        F.lit(True).alias("_parsed"),
        "teams_ok",
        F.col("detail").alias("parse_detail"),
        F.when(F.col("teams_ok"), player_line_count(checked)).otherwise(0).alias("_players"),
        F.when(F.col("teams_ok"), F.size("totals_values")).otherwise(0).alias("_teams"),
    )
    joined = heads.join(verdicts, keys, "left")
    error = (
        F.when(F.col("capture_id").isNull() | F.col("status").isNull(), F.lit("unexpected"))
        .when(F.col("status") != 200, F.lit("http"))
        .when(~F.coalesce(F.col("teams_ok"), F.lit(False)), F.lit("parse"))
    )
    detail = (
        F.when(F.col("capture_id").isNull(), F.lit("no capture of the page URL"))
        .when(F.col("status").isNull(), F.lit("the fetch got no response"))
        .when(F.col("status") != 200, F.concat(F.lit("HTTP status "), F.col("status").cast("string")))
        .when(F.col("_parsed").isNull(), F.lit("the page has no body"))
        .when(~F.coalesce(F.col("teams_ok"), F.lit(False)), F.col("parse_detail"))
    )
    is_game = error.isNull()
    return joined.select(
        "game_id",
        "capture_id",
        "status",
        F.when(is_game, F.lit("game")).otherwise(F.lit("reject")).alias("outcome"),
        error.alias("error_class"),
        detail.alias("detail"),
        F.when(is_game, F.col("_players")).otherwise(0).cast("int").alias("player_lines"),
        F.when(is_game, F.col("_teams")).otherwise(0).cast("int").alias("team_lines"),
    )


def reject_games(outcomes: DataFrame) -> DataFrame:
    """(game_id, valid, error_class) of classified frontier ids."""
    return outcomes.select(
        "game_id", (F.col("outcome") == "game").alias("valid"), "error_class"
    )


def crawl_coverage(ranges: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per crawl range: ids listed and their outcomes (games, http, parse, unexpected).

    An id listed by two ranges counts in both; an empty range has zeros.
    """
    ids = listed_ids(ranges).select("range_id", "game_id")
    classes = outcomes.select("game_id", "error_class")
    counts = ids.join(classes, "game_id", "left").groupBy("range_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("error_class").isNull(), 1)).alias("games"),
        F.count(F.when(F.col("error_class") == "http", 1)).alias("http"),
        F.count(F.when(F.col("error_class") == "parse", 1)).alias("parse"),
        F.count(F.when(F.col("error_class") == "unexpected", 1)).alias("unexpected"),
    )
    names = ["listed", "games", "http", "parse", "unexpected"]
    return ranges.select("range_id").join(counts, "range_id", "left").select(
        "range_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def capture_retry_list(heads: DataFrame, captures: DataFrame) -> DataFrame:
    """Frontier pages to fetch again: latest capture failed (http) or none usable.

    Parse failures are not listed, so no page needs parsing here. attempts
    counts the captures of exactly that URL.
    """
    failed = heads.where(
        F.col("capture_id").isNull() | F.col("status").isNull() | (F.col("status") != 200)
    )
    attempts = captures.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    return failed.join(attempts, "url", "left").select(
        "game_id",
        "url",
        F.col("status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
    )


# The same results stated in SQL over views of the stored tables, for tests.
_LISTED_SQL = """
SELECT range_id, url_base, unnest(range(first_id, end_id)) AS game_id
FROM crawl_ranges WHERE end_id > first_id
"""

GAME_FRONTIER_SQL = f"""
SELECT game_id, url_base || CAST(game_id AS VARCHAR) AS url
FROM (SELECT game_id, arg_min(url_base, range_id) AS url_base FROM ({_LISTED_SQL}) GROUP BY game_id)
"""

LATEST_CAPTURE_SQL = """
SELECT url, capture_id, status, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS n
  FROM page_captures
) WHERE n = 1
"""

FRONTIER_LOOKUP_SQL = f"""
SELECT f.game_id, f.url, c.capture_id, c.status, c.html
FROM ({GAME_FRONTIER_SQL}) f LEFT JOIN ({LATEST_CAPTURE_SQL}) c ON f.url = c.url
"""

STATUS_GATE_SQL = f"""
SELECT game_id, status, coalesce(capture_id IS NOT NULL AND status = 200, false) AS accepted
FROM ({FRONTIER_LOOKUP_SQL})
"""

CAPTURE_RETRY_LIST_SQL = f"""
SELECT l.game_id, l.url, l.status AS last_status, coalesce(a.n, 0) AS attempts
FROM ({FRONTIER_LOOKUP_SQL}) l
LEFT JOIN (SELECT url, count(*) AS n FROM page_captures GROUP BY url) a ON l.url = a.url
WHERE l.capture_id IS NULL OR l.status IS NULL OR l.status <> 200
"""

PAGE_SCAN_SQL = "SELECT capture_id, url, status, fetched_at, html FROM page_captures"


def competition_coverage(competitions: DataFrame, ranges: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per competition: its crawl ranges and their summed coverage counts.

    ``coverage`` is ``crawl_coverage`` of the same ranges. An id listed by
    two ranges counts in both, as there. Competitions without ranges show
    zeros. Columns: competition_id, code, name, ranges, listed, games, http,
    parse, unexpected.
    """
    counts = ["listed", "games", "http", "parse", "unexpected"]
    per_range = coverage.join(ranges.select("range_id", "competition_id"), "range_id")
    summed = per_range.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("ranges"), *[F.sum(c).alias(c) for c in counts]
    )
    return competitions.select("competition_id", "code", "name").join(
        summed, "competition_id", "left"
    ).select(
        "competition_id",
        "code",
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["ranges"] + counts],
    )
