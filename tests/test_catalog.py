"""Catalogue walk against a brute-force crawl with the standard library."""

import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd

from limnoframe.sources.catalog import catalog_data_links


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.links, self._href, self._text = [], None, []

    def handle_starttag(self, tag, attrs):
        if tag.lower() == "a":
            self._href = dict((k.lower(), v) for k, v in attrs).get("href")
            self._text = []

    def handle_data(self, data):
        if self._href is not None:
            self._text.append(data)

    def handle_endtag(self, tag):
        if tag.lower() == "a" and self._href is not None:
            self.links.append((self._href.strip(), "".join(self._text).strip()))
            self._href = None


def brute_force(pages: pd.DataFrame):
    latest = pages.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    html = dict(zip(latest["url"], latest["html"]))
    def links(url):
        p = _Anchors()
        p.feed(html[url])
        return [(urljoin(url, h), t) for h, t in p.links]
    level = [u for u in html if re.search(r"gridarchive/batch[0-9]{3}/catalog\.html$", u)]
    for pat in [r"^(RR|TG)/$", r"^mem[0-9]{3}/$", r"^[0-9]{4}/$", r"^[0-9]{2}/$", r"\.nc$"]:
        level = sorted({t for u in level for t, txt in links(u) if re.search(pat, txt) and t in html})
    out = set()
    for u in level:
        for t, txt in links(u):
            if txt.startswith("/thredds/dodsC/"):
                t = re.sub(r"\.html$", "", t)
                m = re.search(r"gridarchive/batch[0-9]{3}/([^/]+)/([^/]+)/([0-9]{4})/", t)
                if m and 1970 <= int(m.group(3)) <= 2019:
                    out.add((t, m.group(1), m.group(2), int(m.group(3))))
    return out


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_walk_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "catalog_pages.parquet")
    if not os.path.exists(path):
        pytest.skip("no catalogue pages in this folder")
    pages = spark.read.parquet(path)
    got = {(r["url"], r["variable"], r["member"], r["year"]) for r in catalog_data_links(pages).collect()}
    want = brute_force(pd.read_parquet(path))
    assert got == want and len(got) > 0
