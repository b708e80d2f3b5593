"""Crawled data-catalogue pages to data-access links, as joins level by level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Anchor tags in any case and quote style: href value and anchor text.
ANCHOR_RE = r"""(?is)<a\s[^>]*?href\s*=\s*(["'])(.*?)\1[^>]*>(.*?)</a>"""
ROOT_RE = r"gridarchive/batch[0-9]{3}/catalog\.html$"
# Anchor text patterns of the walk: variable, ensemble member, year, month, file.
LEVEL_TEXT = [r"^(RR|TG)/$", r"^mem[0-9]{3}/$", r"^[0-9]{4}/$", r"^[0-9]{2}/$", r"\.nc$"]
DATA_TEXT = r"^/thredds/dodsC/"


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch."""
    w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return pages.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def resolve(base, href) -> F.Column:
    """Resolve ``href`` against page url ``base`` (absolute, root-relative or
    relative with ./ and ../ segments)."""
    origin = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)", 1)
    base_dir = F.regexp_replace(F.regexp_replace(base, r"[?#].*$", ""), r"[^/]*$", "")
    raw = (F.when(href.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), href)
           .when(href.startswith("/"), F.concat(origin, href))
           .otherwise(F.concat(base_dir, href)))
    root = F.regexp_extract(raw, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
    path = F.regexp_extract(F.substr(raw, F.length(root) + 1), r"^/?([^?#]*)", 1)
    query = F.regexp_extract(raw, r"([?#].*)$", 1)
    # Walk the segments: ".." takes back the one before, "." nothing.
    kept = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.array_append(done, part))))
    return F.concat(root, F.lit("/"), F.array_join(kept, "/"), query)


def extract_links(pages: DataFrame) -> DataFrame:
    """(url, target, text) for every anchor of every page; text trimmed."""
    hrefs = F.regexp_extract_all("html", F.lit(ANCHOR_RE), 2)
    texts = F.regexp_extract_all("html", F.lit(ANCHOR_RE), 3)
    a = pages.select("url", F.explode(F.arrays_zip(hrefs.alias("href"), texts.alias("text"))).alias("_a"))
    return a.select("url", resolve(F.col("url"), F.trim(F.col("_a.href"))).alias("target"),
                    F.trim(F.col("_a.text")).alias("text"))


def catalog_files(pages: DataFrame, levels: Sequence[str] = LEVEL_TEXT) -> DataFrame:
    """Walk from batch roots through the level patterns; returns the data
    links found on the file pages (final '.html' removed)."""
    latest = latest_pages(pages).select("url", "html")
    links = extract_links(latest).cache()
    fetched = latest.select(F.col("url").alias("target"))
    frontier = latest.filter(F.col("url").rlike(ROOT_RE)).select("url")
    for pattern in levels:
        frontier = (links.join(frontier, "url", "left_semi").filter(F.col("text").rlike(pattern))
                    .join(fetched, "target", "left_semi").select(F.col("target").alias("url")).distinct())
    data = (links.join(frontier, "url", "left_semi").filter(F.col("text").rlike(DATA_TEXT))
            .select(F.regexp_replace("target", r"\.html$", "").alias("url")).distinct())
    return data


def catalog_data_links(pages: DataFrame, first_year: int = 1970, last_year: int = 2019) -> DataFrame:
    """Data-access URLs of daily files with variable, member and year taken
    from the path after gridarchive/batchNNN/, within the year range."""
    files = catalog_files(pages)
    seg = r"gridarchive/batch[0-9]{3}/([^/]+)/([^/]+)/([0-9]{4})/"
    out = files.select("url", F.regexp_extract("url", seg, 1).alias("variable"),
                       F.regexp_extract("url", seg, 2).alias("member"),
                       F.regexp_extract("url", seg, 3).alias("_y"))
    year = F.regexp_extract("url", r"/([0-9]{4})/", 1).cast("int")
    return (out.filter((F.col("_y") != "") & year.between(first_year, last_year))
            .select("url", "variable", "member", F.col("_y").cast("int").alias("year")))
