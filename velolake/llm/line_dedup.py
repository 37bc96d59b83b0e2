"""Removal of lines that recur on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.common import read_table, staged

#: Markup whose content is never shown.
HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>"
#: Tags that stay within a line; all others end it.
INLINE = r"(?i)</?(?:a|abbr|b|cite|code|em|i|q|s|small|span|strong|sub|sup|time|u)\b[^>]*>"


def shown_lines(html: Column) -> Column:
    """The lines of text that a page shows, without markup; none for a null page."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, ""), INLINE, "")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", "\n"), r"\s*\n\s*")
    return F.filter(F.transform(lines, F.trim), lambda line: line != "")


def without_boilerplate(pages: DataFrame, max_ratio: float = 0.3, least_pages: int = 3) -> DataFrame:
    """page_id, host, text without boilerplate, lines and dropped_lines for every page (page_id, url, html).

    A line is boilerplate on a host where more than ``max_ratio`` of the pages, and at least ``least_pages``,
    contain it.  Pages without a recognisable host form a group of their own.  Repeated rows count as pages.
    A host has no more boilerplate lines than its pages have lines on average, divided by ``max_ratio``,
    so its list stays short however many pages it has.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    stored = staged(pages.select("page_id", host.alias("host"), shown_lines(F.col("html")).alias("lines")), "page-lines")
    totals = stored.groupBy("host").agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    boilerplate = (
        stored.select("host", F.explode(hashes).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("on_pages")).where(F.col("on_pages") >= least_pages)
        .join(totals, "host").where(F.col("on_pages") > max_ratio * F.col("pages"))
        .groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
    )
    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    return (
        stored.join(boilerplate, "host", "left")
        .withColumn("kept", F.filter("lines", lambda line: ~F.array_contains(known, F.xxhash64(line))))
        .select(
            "page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"),
            (F.size("lines") - F.size("kept")).alias("dropped_lines"),
        )
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own text of every page."""
    return without_boilerplate(read_table(spark, data_dir, "pages"))
