"""Remove boilerplate: lines that appear on a large fraction of a site's pages.

Line frequency is computed per site, so text removed as a menu on one site is preserved as content on another.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from takthouse.errors import InvalidArgumentError
from takthouse.session import materialize, ship_package

# Patterns for non-rendered markup, inline tags, and all other tags along with their trailing whitespace.
HIDDEN_MARKUP = r"<(?is:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
INLINE_TAG = r"</?(?i:a|abbr|b|code|em|font|i|small|span|strong|sub|sup|u)\b[^<>]*+>"
BLOCK_TAGS = r"(?:<[a-zA-Z/!][^<>]*+>\s*+)++"


def drop_boilerplate(
    pages_df: DataFrame,
    site: Column | str,
    *,
    max_ratio: float = 0.05,
    min_pages: int = 5,
    count_as: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines from `text`, preserving all rows and columns.

    A line is boilerplate if it appears on more than `max_ratio` of its site's pages and on at least `min_pages` pages,
    which protects small sites. Lines are split on line feeds and compared by a 64-bit hash of their trimmed text.
    Blank lines are preserved. Every row counts as a page, including duplicates. Null sites are grouped as one site.
    Null text stays null, and text containing only boilerplate becomes empty. If set, `count_as` names a column to add
    or overwrite with the number of lines removed.
    """
    if not 0 < max_ratio <= 1:
        raise InvalidArgumentError("The ratio must be above 0 and at most 1.")
    ship_package(pages_df.sparkSession)
    keyed_df = pages_df.select(xxhash64(site).alias("site"), struct("*").alias("page"))
    lines = split("page.text", "\n")
    boilerplate_df = _boilerplate_by_site(
        keyed_df.withColumn("lines", lines), max_ratio, min_pages
    )

    @pandas_udf("array<boolean>")
    def flag_boilerplate(
        line_hashes: pd.Series, matched_hashes: pd.Series
    ) -> pd.Series:
        flags = [
            None if matches is None else np.isin(hashes, matches)
            for hashes, matches in zip(line_hashes, matched_hashes)
        ]
        return pd.Series(flags, dtype=object)

    # If the boilerplate table is too large to broadcast, AQE skew join handling splits large sites across tasks.
    flagged_df = keyed_df.join(boilerplate_df, "site", "left").withColumn(
        "lines", lines
    )
    flagged_df = flagged_df.withColumn("keys", transform("lines", _line_hash))
    flagged_df = flagged_df.withColumn(
        "dropped", flag_boilerplate("keys", array_intersect("boilerplate", "keys"))
    )
    content_lines = F.filter("lines", lambda _, index: ~col("dropped")[index])
    text = when(col("dropped").isNull(), col("page.text")).otherwise(
        array_join(content_lines, "\n")
    )
    page = col("page").withField("text", text)
    if count_as:
        page = page.withField(
            count_as, coalesce(array_size(array_remove("dropped", False)), lit(0))
        )
    return flagged_df.select(page.alias("page")).select("page.*")


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, excluding user info and port. Return null if there is no host."""
    host = regexp_extract(
        url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def visible_lines(html: Column | str) -> Column:
    """Extract visible text, splitting on block tags since HTML newlines are insignificant. Entities are not decoded."""
    visible_html = regexp_replace(html, f"{HIDDEN_MARKUP}|{INLINE_TAG}", "")
    return btrim(regexp_replace(visible_html, BLOCK_TAGS, "\n"), lit("\n"))


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _boilerplate_by_site(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Collect each site's boilerplate line hashes: fewer than lines per page / `max_ratio`, regardless of site size."""
    # Add a blank sentinel line to every page, so that its count equals the site's page count.
    blank_hash = _line_hash(lit(""))
    line_hashes = array_union(
        coalesce(transform("lines", _line_hash), array()), array(blank_hash)
    )
    occurrences_df = pages_df.select("site", explode(line_hashes).alias("line"))
    counts_df = occurrences_df.groupBy("site", "line").agg(count("*").alias("pages"))
    frequent_df = materialize(
        counts_df.where(col("pages") >= min_pages), "common-lines"
    )
    site_totals_df = frequent_df.where(col("line") == blank_hash).select(
        "site", col("pages").alias("site_pages")
    )
    candidates_df = frequent_df.where(col("line") != blank_hash).join(
        site_totals_df, "site"
    )
    boilerplate_df = candidates_df.where(col("pages") / col("site_pages") > max_ratio)
    return materialize(
        boilerplate_df.groupBy("site").agg(collect_list("line").alias("boilerplate")),
        "boilerplate",
    )
