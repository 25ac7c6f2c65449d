"""Main text of web pages, without what a site repeats on its pages.

Markup alone settles most of a page (menus, forms, footers, comments). What remains
is checked against the site: subtrees of elements are hashed, counted per host, and
deleted where they recur on enough of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.page_tree import main_blocks, read_page, template_candidates
from feeledger.llm.storage import broadcast_if_small, stored

#: A subtree is site furniture if at least LEAST_PAGES different pages of a host have it, and a share of SMALL_SHARE
#: of them. On larger hosts ENOUGH_PAGES do, as long as they are a share of LARGE_SHARE.
LEAST_PAGES, SMALL_SHARE, ENOUGH_PAGES, LARGE_SHARE = 5, 0.2, 10, 0.05
ROWS_AT_ONCE = 256


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages to the subtrees that may be site furniture, after one row without subtree for the page itself.

    ``content`` is a hash of the page's text: copies of a page count once.
    """
    for batch in batches:
        pages, hosts, contents, subtrees = [], [], [], []
        for page, host, source in zip(*(batch.column(k).to_pylist() for k in ("page_id", "host", "html")), strict=True):
            top, blocks = main_blocks(*read_page(source or ""))
            content = xxhash.xxh3_64_intdigest("\n".join(text for _, text in blocks).encode("utf-8", "replace")) >> 1
            for subtree in (None, *template_candidates(top, blocks)):
                pages.append(page)
                hosts.append(host)
                contents.append(content)
                subtrees.append(subtree)
        arrays = [pa.array(pages, pa.int64()), pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(subtrees, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["page_id", "host", "content", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages to their main text, without the subtrees listed in ``furniture``."""
    for batch in (part.slice(i, ROWS_AT_ONCE) for part in batches for i in range(0, part.num_rows, ROWS_AT_ONCE)):
        texts = []
        for source, furniture in zip(batch.column("html").to_pylist(), batch.column("furniture").to_pylist(), strict=True):
            top, blocks = main_blocks(*read_page(source or ""))
            if furniture:
                gone = template_candidates(top, blocks).keys() & set(furniture)
                blocks = [(element, text) for element, text in blocks if not any(x.subtree in gone for x in element.up())]
            texts.append("\n".join(text for _, text in blocks))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages``, which needs page_id, url and html.

    Text blocks stand in page order, one per line, with character references decoded
    and white space turned into single spaces. A null or empty page, and one without
    main text, has an empty text. Pages without a url count as one host of their own.
    Repeated rows get equal texts.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    found = stored(rows.select("page_id", "host", "html").mapInArrow(_subtrees, "page_id long, host string, content long, subtree long"), "subtrees")
    seen = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("seen"))
    sizes = seen.where("subtree is null").select("host", F.col("seen").alias("pages"))
    enough = F.greatest(F.lit(LEAST_PAGES), F.least(F.greatest(F.lit(ENOUGH_PAGES), LARGE_SHARE * F.col("pages")), SMALL_SHARE * F.col("pages")))
    recurring = seen.where((F.col("seen") >= LEAST_PAGES) & F.col("subtree").isNotNull()).join(sizes, "host").where(F.col("seen") >= enough).select("host", "subtree")
    furniture = found.join(recurring, ["host", "subtree"]).groupBy(F.col("page_id").alias("marked_page")).agg(F.collect_set("subtree").alias("furniture"))
    furniture = broadcast_if_small(stored(furniture, "furniture"))
    marked = rows.join(furniture, F.col("page_id").eqNullSafe(F.col("marked_page")), "left")
    return marked.select("page_id", "url", "html", "furniture").mapInArrow(_texts, "page_id long, url string, text string")
