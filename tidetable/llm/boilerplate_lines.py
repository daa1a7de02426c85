"""Remove boilerplate lines repeated across a site's pages, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from tidetable.llm.lookups import lookup_join, unpack_struct
from tidetable.scratch import materialize

MAX_PAGE_FRACTION = 0.02
MIN_PAGES = 3

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Number of hash buckets per site, so each line is compared with only a few boilerplate hashes.
_NUM_SLOTS = 256


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def find_boilerplate_lines(
    pages_df: DataFrame,
    site: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return one row per site and boilerplate line.

    The output has ``site.name``, ``line_hash``, ``n_pages`` and ``site_pages``.

    A line is boilerplate if it appears on more than ``max_share`` of its site's pages and on at
    least ``min_pages``, which keeps small sites from losing all their content. Only hashes are
    shuffled, pre-aggregated per task and keyed by line, so large sites don't cause skew.
    """
    keyed_df = pages_df.select(_site_key(site), "text")
    page_counts_df = keyed_df.groupBy("site").agg(count("*").alias("site_pages"))
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    repeated_lines_df = (
        keyed_df.select("site", explode(hashes).alias("line_hash"))
        .filter("line_hash IS NOT NULL")
        .groupBy("site", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    eligible_sites_df = page_counts_df.filter(col("site_pages") >= min_pages)
    line_counts_df = lookup_join(
        materialize(repeated_lines_df),
        eligible_sites_df,
        ["site"],
        "inner",
        ["line_hash"],
    )
    return line_counts_df.filter(col("n_pages") / col("site_pages") > max_share)


def drop_boilerplate_lines(
    pages_df: DataFrame,
    site: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove boilerplate from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    Boilerplate is detected by ``find_boilerplate_lines``. Lines are split on line feeds and trimmed
    for comparison. Blank lines are kept, and kept lines are not modified. A line is counted once
    per page, but every occurrence is removed.

    Every row, including duplicates, counts as a page, and rows with a null site are grouped as one
    site. Null text stays null and has zero lines. Other columns are preserved unless their names
    collide with the added ones. ``id_column`` is only used to distribute large sites across tasks.
    """
    # A site has at most (mean lines per page) / max_share boilerplate lines, regardless of size.
    boilerplate_df = (
        find_boilerplate_lines(pages_df, site, max_share, min_pages)
        .groupBy("site", pmod("line_hash", lit(_NUM_SLOTS)).alias("slot"))
        .agg(collect_list("line_hash").alias("hashes"))
        .groupBy("site")
        .agg(
            map_from_entries(collect_list(struct("slot", "hashes"))).alias(
                "boilerplate"
            )
        )
    )

    def should_keep_line(line: Column) -> Column:
        bucket = try_element_at("boilerplate", pmod(_line_hash(line), lit(_NUM_SLOTS)))
        return ~array_contains(bucket, _line_hash(line)).eqNullSafe(True)

    keyed_df = pages_df.select(
        _site_key(site), col(id_column).alias("id"), struct("*").alias("page")
    )
    joined_df = lookup_join(keyed_df, boilerplate_df, ["site"], "left", ["id"])
    split_df = joined_df.withColumn("lines", split("page.text", "\n"))
    n_lines = zeroifnull(array_size("lines")).cast("long")
    return unpack_struct(
        split_df.withColumn("kept", F.filter("lines", should_keep_line)),
        "page",
        text=array_join("kept", "\n"),
        n_lines=n_lines,
        n_dropped=n_lines - zeroifnull(array_size("kept")),
    )


def _site_key(site: Column) -> Column:
    """Wrap the site in a struct to make it a null-safe join key."""
    return struct(site.alias("name")).alias("site")


def _line_hash(line: Column) -> Column:
    content = btrim(line, lit(_WHITESPACE_CHARS))
    return when(content != "", xxhash64(content))
