"""Parse and crawl the listing pages of measurement archives, and catalogue the files they link to.

Pages are represented as a DataFrame with ``url``, ``status_code`` and ``html`` columns.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from html.parser import HTMLParser
from http.client import HTTPException
from itertools import count
from typing import BinaryIO
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    current_timestamp,
    datediff,
    element_at,
    greatest,
    inline,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    split,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)

from zonesift.functions.expressions import storage_name
from zonesift.operators.sizes import Size, checkpointed, measure_size, write_and_measure
from zonesift.operators.skew import (
    fits_broadcast,
    with_join_hint,
    skew_join,
    get_task_count,
    with_group_size,
)
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.schemas import DATE_PARTITION_PATTERN, PARTITION_COLUMNS

log = logging.getLogger(__name__)

# URL suffixes of an archive's start page and of the page that lists its sources.
START_PAGE = "/archive"
ZONE_PAGE = "/archive/dns/zones"
# HTML id of the listing table, and CSS class of the cells that hold entry names.
LISTING_TABLE_ID = "index_table"
NAME_CELL_CLASS = "ellipsis"
# URL suffix of a measurement file, and a regex that captures the dataset and date parts of a day page URL.
FILE_ENDING = ".parquet"
DAY_PAGE = rf"(?s)\A(.*){DATE_PARTITION_PATTERN.removesuffix('/')}\z"
# Captures the scheme, authority, path and query/fragment of a URL, including delimiters (see RFC 3986, appendix B).
URL_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)"


# Link extraction


class _ListingParser(HTMLParser):
    """Collects the anchors that have an ``href`` in the first listing table of a page.

    ``position`` is the 1-based index among all collected anchors, and ``cell_position`` among those that are the first
    anchor of a name cell. ``_depth`` is the table nesting depth, starting at the listing table, and
    ``_empty_cell_depth`` is the depth of an open name cell that has no anchor yet.
    """

    def __init__(self):
        super().__init__()
        self.anchors: list[dict] = []
        self._depth = 0
        self._finished = False
        self._empty_cell_depth = 0
        self._cells = 0
        self._open_anchor: dict | None = None
        self._text = ""

    def handle_starttag(self, tag, attrs):
        self._on_tag(tag)
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if not self._depth:
            self._depth = int(
                tag == "table"
                and not self._finished
                and attributes.get("id") == LISTING_TABLE_ID
            )
        elif tag == "table":
            self._depth += 1
        elif tag == "td" and NAME_CELL_CLASS in attributes.get("class", "").split():
            self._empty_cell_depth = self._depth
        elif tag == "a":
            is_first_in_cell = bool(self._empty_cell_depth)
            self._empty_cell_depth = 0
            if "href" in attributes:
                self._cells += is_first_in_cell
                self._open_anchor = {
                    "position": len(self.anchors) + 1,
                    "cell_position": self._cells if is_first_in_cell else None,
                    "link_text": "",
                    "href": attributes["href"],
                }
                self.anchors.append(self._open_anchor)

    def handle_endtag(self, tag):
        self._on_tag(tag)
        if tag == "table" and self._depth:
            self._depth -= 1
            self._finished = not self._depth

    def handle_data(self, data):
        if self._open_anchor:
            self._text += data

    def handle_comment(self, data):
        self._on_tag("")

    def _on_tag(self, tag: str) -> None:
        """Flush buffered link text at any markup, and close cells and anchors even if their end tags are missing."""
        if self._open_anchor:
            self._open_anchor["link_text"] += self._text.strip()
            self._text = ""
            if tag in ("a", "td", "th", "tr", "table"):
                self._open_anchor = None
        if tag in ("td", "th", "tr") and self._empty_cell_depth >= self._depth:
            self._empty_cell_depth = 0


def _parse_listing_anchors(html: Column) -> Column:
    """Parse an HTML column into an array of anchors using :class:`_ListingParser`."""
    fields = {
        "position": pa.int32(),
        "cell_position": pa.int32(),
        "link_text": pa.utf8(),
        "href": pa.utf8(),
    }

    @arrow_udf(
        "array<struct<position: int, cell_position: int, link_text: string, href: string>>"
    )
    def parse(pages: pa.Array) -> pa.Array:
        anchors = []
        for page in pages.to_pylist():
            parser = _ListingParser()
            # HTMLParser raises on a malformed declaration; keep the links parsed up to that point.
            with suppress(AssertionError):
                parser.feed(page or "")
                parser.close()
            parser.handle_endtag("a")
            anchors.append(parser.anchors)
        return pa.array(anchors, pa.list_(pa.struct(fields)))

    return parse(html)


def extract_table_links(pages: DataFrame, *keep: str) -> DataFrame:
    """Extract all listing table links from pages with status below 400, numbered in page order.

    The ``keep`` columns are passed through. Relative links are appended to the site root without normalization.
    """
    href = col("href")
    site_root = regexp_extract("url", "(?s)^.*?://[^/]*", 0)
    return (
        pages.where(col("status_code") < 400)
        .select(*keep, "url", inline(_parse_listing_anchors(col("html"))))
        .withColumn(
            "link_url",
            when(href.startswith("http"), href).otherwise(concat(site_root, href)),
        )
        .drop("cell_position")
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing table links of all pages, parsed the same way as in the fetch job."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    # HTML compresses well and yields few input splits, so repartition to parallelize parsing.
    return extract_table_links(pages.repartition(get_task_count(spark), "url"))


def resolve_against_root(page_url: Column, href: Column) -> Column:
    """Resolve ``href`` per RFC 3986, using the page's scheme and host as the base and ignoring its path."""
    scheme, authority, path, suffix = (
        regexp_extract(href, URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    page_scheme, page_authority = (
        regexp_extract(page_url, URL_PARTS, group) for group in (1, 2)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(F.size(acc) - 1, lit(0)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    # A path that ends in a dot segment refers to a folder, so add a trailing slash.
    segments = split(
        regexp_replace(regexp_replace(path, "^/", ""), r"(^|/)\.\.?\z", "$0/"), "/"
    )
    normalized_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    resolved = concat(
        when(scheme == "", page_scheme).otherwise(scheme),
        when((scheme == "") & (authority == ""), page_authority).otherwise(authority),
        when(path == "", "").otherwise(
            concat(lit("/"), array_join(normalized_segments, "/"))
        ),
        suffix,
    )
    is_plain_path = href.startswith("/") & ~href.startswith("//") & ~href.contains("/.")
    is_opaque = (scheme != "") & (authority == "") & ~path.startswith("/")
    return (
        when(is_plain_path, concat(page_scheme, page_authority, href))
        .when(is_opaque, href)
        .otherwise(resolved)
    )


def extract_entry_links(pages: DataFrame) -> DataFrame:
    """Extract the first link of each name cell from pages with status 200, resolved against the site root."""
    link_url = resolve_against_root(col("url"), col("href"))
    return (
        pages.where(col("status_code") == 200)
        .select("url", inline(_parse_listing_anchors(col("html"))))
        .where(col("cell_position").isNotNull())
        .select(
            "url", col("cell_position").alias("position"), link_url.alias("link_url")
        )
    )


def crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link graph used by the crawler, with one link per listing entry."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    return extract_entry_links(pages.repartition(get_task_count(spark), "url"))


# File discovery: from the zone page through the source, year, month and day partitions


@dataclass(frozen=True)
class Selection:
    """Filters for the listed day partitions. The defaults select all days.

    ``date`` is a string like ``2025-01-02``; year and month folders are matched by suffix, while the day must match
    exactly. ``sources`` are full folder names like ``source=com``. ``max_days`` keeps the first N day links of each
    month page, in page order; zero means no limit. ``start`` is the URL suffix that identifies a zone page.
    """

    date: str | None = None
    sources: Sequence[str] = ()
    max_days: int | None = None
    start: str = ZONE_PAGE

    def __post_init__(self):
        if isinstance(self.sources, str):
            raise TypeError("sources must be a list of folder names, not one text")
        if self.date and self.date.count("-") != 2:
            raise ValueError(f"A date looks like 2025-01-02, not {self.date!r}")
        if self.max_days and self.max_days < 0:
            raise ValueError(f"max_days must not be negative, but is {self.max_days}")

    def follows(self, level: str) -> Column:
        """Return a predicate for the links to follow at partition ``level``, whose column holds the link text."""
        link_text = col(level)
        is_folder = link_text.startswith(f"{level}=")
        if level == "source":
            return (
                is_folder & link_text.isin(*self.sources) if self.sources else is_folder
            )
        if not self.date:
            return is_folder
        date_part = self.date.split("-")[PARTITION_COLUMNS.index(level) - 1]
        return (
            link_text == f"day={date_part}"
            if level == "day"
            else is_folder & link_text.endswith(date_part)
        )


def _follow_links(
    links: DataFrame, pages: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Extract the links from the pages referenced by ``link_url``, passing ``partition_cols`` through.

    Only referenced pages are parsed. If the URLs fit in a broadcast, all other pages are dropped in the scan stage.
    """
    target_urls, size = checkpointed(
        links.select(*partition_cols, col("link_url").alias("url")).distinct()
    )
    return extract_table_links(
        pages.join(with_join_hint(target_urls, size), "url"), *partition_cols
    )


def get_day_links(pages: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return the day links for the selected sources and date, with the folder names of all four partition levels."""
    links = extract_table_links(pages.where(col("url").endswith(selection.start)))
    for depth, level in enumerate(PARTITION_COLUMNS):
        if depth:
            links = _follow_links(links, pages, PARTITION_COLUMNS[:depth])
        links = links.withColumnRenamed("link_text", level).where(
            selection.follows(level)
        )
    return links


def limit_days_per_month(days: DataFrame, max_days: int | None) -> DataFrame:
    """Keep the first ``max_days`` rows of :func:`get_day_links` per month page, in page order; 0 or None keeps all."""
    if not max_days:
        return days
    row_number = F.row_number().over(
        Window.partitionBy("source", "year", "month", "url").orderBy("position")
    )
    return (
        days.withColumn("place", row_number)
        .where(col("place") <= max_days)
        .drop("place")
    )


def build_catalogue(pages: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return the partition columns and ``file_url`` of each distinct measurement file for the selected days."""
    days = limit_days_per_month(get_day_links(pages, selection), selection.max_days)
    return (
        _follow_links(days, pages, PARTITION_COLUMNS)
        .where(col("href").endswith(FILE_ENDING))
        .select(*PARTITION_COLUMNS, col("link_url").alias("file_url"))
        .distinct()
    )


def listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed measurement file with its partition columns and file name."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    file_name = substring_index("file_url", "/", -1)
    base_name = replace(file_name, lit(FILE_ENDING))
    return build_catalogue(pages).withColumns(
        {"file_name": file_name, "base_name": base_name}
    )


def select_listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that each of four typical selections would fetch, with the day count per selection."""
    ensure_checkpoint_dir(spark)
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    selections = {
        "all": Selection(),
        "date": Selection(date="2025-1-02"),
        "sources": Selection(sources=("source=test", "source=qm")),
        "first_two": Selection(max_days=2),
    }

    all_days = get_day_links(pages).checkpoint()
    dfs = []
    for name, selection in selections.items():
        days = all_days
        for level in PARTITION_COLUMNS:
            days = days.where(selection.follows(level))
        days = limit_days_per_month(days, selection.max_days)
        dfs.append(
            days.select(
                lit(name).alias("selection"),
                *PARTITION_COLUMNS,
                col("link_url").alias("day_url"),
            )
        )
    selected = reduce(DataFrame.unionByName, dfs).distinct().checkpoint()
    return with_group_size(selected, "selection", "selected_days", salt_by="day_url")


# Breadth-first crawling. Each start URL is crawled independently, and all crawls advance one level per iteration.


def build_page_edges(pages: DataFrame) -> DataFrame:
    """Build distinct ``(url, child_url)`` edges, each with the ``position`` of its first occurrence on the page."""
    links = extract_entry_links(
        pages.repartition(get_task_count(pages.sparkSession), "url")
    )
    return links.groupBy("url", col("link_url").alias("child_url")).agg(
        F.min("position").alias("position")
    )


def traverse_breadth_first(
    start_urls: DataFrame,
    get_edges: Callable[[DataFrame], DataFrame],
    max_depth: int | None,
) -> tuple[DataFrame, Size]:
    """Return ``(start_url, url, depth)`` for all URLs within ``max_depth`` of each ``start_url``, and the result size.

    Start URLs have depth 1. ``get_edges`` is called with each level and must return at least the
    :func:`build_page_edges` rows for its URLs. Each level is measured as it is appended to a scratch table, so the
    query plan does not grow with depth.
    """
    if max_depth is not None and max_depth < 1:
        raise ValueError(f"max_depth must be at least 1, not {max_depth}")
    spark = start_urls.sparkSession
    visited_path = make_scratch_path(spark, "visited")
    total_size = Size(0, 0)
    frontier = start_urls.select("start_url", col("start_url").alias("url"))
    for depth in count(1):
        visited, level_size = write_and_measure(
            frontier.withColumn("depth", lit(depth)), visited_path, "append"
        )
        total_size += level_size
        log.info("%d new URLs at depth %d", level_size.rows, depth)
        if not level_size.rows or depth == max_depth:
            return visited, total_size

        parents = visited.where(col("depth") == depth)
        if fits_broadcast(spark, level_size):
            parents = broadcast(parents)
        frontier = (
            get_edges(parents)
            .join(parents, "url")
            .select("start_url", col("child_url").alias("url"))
            .distinct()
            .join(visited.hint("merge"), ["start_url", "url"], "left_anti")
        )


def find_reachable_urls(pages: DataFrame, start: str = START_PAGE) -> DataFrame:
    """Find every URL reachable from each page whose URL ends in ``start``, with its minimum ``depth``."""
    ensure_checkpoint_dir(pages.sparkSession)
    start_urls = pages.where(col("url").endswith(start)).select(
        col("url").alias("start_url")
    )
    edges = build_page_edges(pages).drop("position").checkpoint()
    stored_pages = pages.select("url", lit(True).alias("is_stored"), "status_code")
    child_counts = edges.groupBy("url").agg(F.count("*").alias("child_count"))
    visited, _ = traverse_breadth_first(start_urls, lambda _: edges, max_depth=None)
    return (
        visited.join(stored_pages.hint("merge"), "url", "left")
        .join(child_counts.hint("merge"), "url", "left")
        .fillna({"is_stored": False, "child_count": 0})
        .select("start_url", "url", "depth", "is_stored", "status_code", "child_count")
    )


def crawl_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each archive with no depth limit and return every URL with its depth, status code and child count."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    return find_reachable_urls(pages)


def _to_nested_json_lines(tree: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Serialize each start URL's tree as one nested JSON document, one ``line`` per row, to be sorted by ``path``.

    A URL is expanded once, under the shallowest parent (ties broken by URL); elsewhere it is an empty object. Emitting
    lines instead of nested values avoids having to fit a whole tree into a single row.
    """
    sibling_window = Window.partitionBy("start_url", "parent_url").orderBy("position")
    ranked_edges = tree.withColumn("place", F.row_number().over(sibling_window))
    spanning_edges = (
        ranked_edges.where(col("child_depth") == col("parent_depth") + 1)
        .groupBy("start_url", "child_url", "child_depth")
        .agg(
            F.min("parent_url").alias("parent_url"),
            min_by("place", "parent_url").alias("place"),
        )
        .checkpoint()
    )

    # A node's path holds the sibling index of each of its ancestors, followed by its own.
    path = col("path")
    child_path = array_append("path", col("place")).alias("path")
    levels = [
        start_urls.select(
            "start_url",
            col("start_url").alias("parent_url"),
            array(lit(1)).alias("path"),
        )
    ]
    max_parent_depth = tree.agg(zeroifnull(F.max("parent_depth"))).first()[0]
    for depth in range(2, max_parent_depth + 1):
        level = spanning_edges.where(col("child_depth") == depth).join(
            levels[-1], ["start_url", "parent_url"]
        )
        levels.append(
            level.select(
                "start_url", col("child_url").alias("parent_url"), child_path
            ).checkpoint()
        )
    nodes = (
        ranked_edges.join(
            reduce(DataFrame.unionByName, levels), ["start_url", "parent_url"]
        )
        .select("start_url", col("child_url").alias("url"), child_path)
        .unionByName(levels[0].withColumnRenamed("parent_url", "url"))
    )

    is_root = F.size(path) == 1
    indent = repeat(lit("  "), F.size(path) - 1)
    separator = when(is_root, "{").when(element_at(path, -1) > 1, ",").otherwise("")
    quoted_url = regexp_extract(to_json(array("url")), r"(?s)^\[(.*)\]", 1)
    opening_line = concat(indent, separator, quoted_url, lit(": {"))
    closing_line = concat(indent, when(is_root, "}}").otherwise("}"))
    closing_path = array_append(path, 2**31 - 1)
    lines = array(
        struct(path, opening_line.alias("line")),
        struct(closing_path.alias("path"), closing_line.alias("line")),
    )
    return nodes.select("start_url", inline(lines))


def save_site_trees(
    pages: DataFrame, folder: str, start: str = START_PAGE, max_depth: int | None = None
) -> DataFrame:
    """Crawl from each page whose URL is or ends in ``start``, and return the links of all pages within ``max_depth``.

    Only visited pages are parsed; failed or missing pages yield no links. Each start URL's tree is written as one
    nested JSON document, the only file in ``folder/start=NAME``.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)

    def get_edges(parents: DataFrame) -> DataFrame:
        return build_page_edges(pages.join(parents, "url", "left_semi"))

    start_urls = pages.where(col("url").endswith(start)).select(
        col("url").alias("start_url")
    )
    visited, size = traverse_breadth_first(start_urls, get_edges, max_depth)
    parents = broadcast(visited) if fits_broadcast(spark, size) else visited
    links = get_edges(parents).join(parents, "url").checkpoint()

    children = visited.toDF("start_url", "child_url", "child_depth")
    visited_counts = visited.groupBy("start_url").agg(
        F.count("*").alias("visited_count")
    )
    links = skew_join(
        links,
        children,
        ["start_url", "child_url"],
        "left",
        salt_by="url",
        table_size=size,
    )
    links = skew_join(
        links, visited_counts, ["start_url"], salt_by="url", table_size=size
    )
    tree = links.select(
        "start_url",
        col("url").alias("parent_url"),
        "child_url",
        col("depth").alias("parent_depth"),
        coalesce("child_depth", col("depth") + 1).alias("child_depth"),
        "visited_count",
        "position",
    ).checkpoint()

    documents = (
        _to_nested_json_lines(tree, start_urls)
        .withColumn("start", storage_name("start_url"))
        .repartition("start")
        .sortWithinPartitions("start", "path")
        .select("start", "line")
    )
    documents.write.option("maxRecordsPerFile", 0).partitionBy("start").text(folder)
    return tree.drop("position")


def crawl_site_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each archive to depth 2, write the site trees as nested JSON, and return their edges."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    return save_site_trees(pages, make_scratch_path(spark, "site-trees"), max_depth=2)


# Page fetching and snapshots

# Maps a DataFrame of distinct ``url`` values to pages, with nulls where there was no response.
PageFetcher = Callable[[DataFrame], DataFrame]


def web_replies(
    urls: DataFrame,
    open_url: Callable[[str], BinaryIO],
    connections: int = 10,
    delay: float = 0,
) -> DataFrame:
    """Fetch ``urls`` over HTTP in ``connections`` partitions, each waiting ``delay`` seconds before every request."""
    page_schema = pa.schema(
        {"url": pa.utf8(), "status_code": pa.int32(), "html": pa.utf8()}
    )

    def fetch(url: str) -> dict:
        time.sleep(delay)
        try:
            with open_url(url) as response:
                return {
                    "url": url,
                    "status_code": response.status,
                    "html": response.read().decode(errors="replace"),
                }
        except HTTPError as error:
            return {"url": url, "status_code": error.code}
        except (OSError, HTTPException, ValueError):
            return {"url": url}

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fetch, batch["url"].to_pylist())), page_schema
            )

    return urls.repartition(connections, "url").mapInArrow(
        fetch_pages, "url string, status_code int, html string"
    )


def snapshot_zones(start_urls: DataFrame, replies: PageFetcher, path: str) -> None:
    """Fetch each ``url`` in ``start_urls`` and its source, year, month and day pages, and write them to Parquet.

    Partition folders are identified by link text only. Each page is requested once, at the first ``level`` that
    reaches it, but its links are followed at every level that does. Failed requests are recorded too.
    """
    ensure_checkpoint_dir(start_urls.sparkSession)
    frontier = start_urls.select("url").distinct()
    pages = None
    for level, partition_col in enumerate([*PARTITION_COLUMNS, None]):
        unseen = (
            frontier
            if pages is None
            else frontier.join(pages.select("url"), "url", "left_anti")
        )
        fetched = (
            replies(unseen)
            .withColumns({"fetched_at": current_timestamp(), "level": lit(level)})
            .checkpoint()
        )
        pages = fetched if pages is None else pages.unionByName(fetched)
        if partition_col:
            links = _follow_links(frontier.toDF("link_url"), pages, ())
            partition_links = links.where(
                col("link_text").startswith(f"{partition_col}=")
            )
            frontier = (
                partition_links.select(col("link_url").alias("url"))
                .distinct()
                .checkpoint()
            )
    pages.select("url", "fetched_at", "status_code", "html", "level").write.parquet(
        path
    )


def snapshot_archives(
    start_urls: DataFrame,
    replies: PageFetcher,
    path: str,
    max_depth: int | None = None,
    below: str = "",
) -> int:
    """Crawl from each ``url`` in ``start_urls``, write the fetched pages to Parquet, and return the request count.

    Every entry whose URL starts with ``below`` is fetched regardless of its name, except measurement files. URLs are
    deduplicated across start URLs and links, so each is requested once. Failed requests are recorded too.
    """
    staging_path = make_scratch_path(start_urls.sparkSession, "fetched")
    frontier = start_urls.select("url").distinct().checkpoint()
    request_count = 0
    for depth in count(1):
        fetched = replies(frontier).select(
            "url", current_timestamp().alias("fetched_at"), "status_code", "html"
        )
        pages, size = write_and_measure(
            fetched.withColumn("depth", lit(depth)), staging_path, "append"
        )
        request_count += size.rows
        if depth == max_depth:
            break
        entries = extract_entry_links(pages.where(col("depth") == depth)).select(
            col("link_url").alias("url")
        )
        folder_urls = entries.where(
            col("url").startswith(below) & ~col("url").endswith(FILE_ENDING)
        )
        # Unlike an anti-join, counting requests per URL partially aggregates heavily linked URLs before the shuffle.
        url_groups = folder_urls.unionByName(
            pages.select("url", "depth"), allowMissingColumns=True
        ).groupBy("url")
        frontier, size = checkpointed(
            url_groups.agg(F.count("depth").alias("sent"))
            .where("sent = 0")
            .select("url")
        )
        if not size.rows:
            break
    pages.drop("depth").write.parquet(path)
    return request_count


def snapshot_site(
    spark: SparkSession,
    start_url: str,
    replies: PageFetcher,
    path: str,
    max_depth: int | None = None,
) -> int:
    """Run :func:`snapshot_archives` for a single ``start_url``, restricted to the pages under it."""
    start_urls = spark.range(1).select(lit(start_url).alias("url"))
    return snapshot_archives(
        start_urls, replies, path, max_depth, below=start_url.rstrip("/") + "/"
    )


def stored_replies(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Look up the stored response for each URL in ``pages``. Missing URLs get nulls, meaning no response."""
    hits = pages.select("url", "status_code", "html").join(
        with_join_hint(urls, measure_size(urls)), "url", "left_semi"
    )
    return urls.repartition(get_task_count(urls.sparkSession), "url").join(
        hits.hint("merge"), "url", "left"
    )


def snapshot_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the zone listings using stored responses, then read back every requested page."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    path = make_scratch_path(spark, "snapshot")
    snapshot_zones(
        pages.where(col("url").endswith(ZONE_PAGE)),
        partial(stored_replies, pages=pages),
        path,
    )
    snapshot = spark.read.schema(f"{schemas.INDEX_PAGES}, level int").parquet(path)
    return snapshot.select("url", "level", "status_code", "html")


# Dataset coverage


def compute_dataset_coverage(snapshot: DataFrame) -> DataFrame:
    """Compute the date range, the listed, failed and missing day counts, and the distinct measurement file count per
    ``dataset``. A dataset is identified by the URL prefix before the date partitions of a day page.
    """
    dataset, *date_parts = (
        regexp_extract("url", DAY_PAGE, group) for group in (1, 2, 3, 4)
    )
    day = concat_ws("-", *date_parts).try_cast("date")
    day_pages = snapshot.where(day.isNotNull())
    stats = day_pages.groupBy(dataset.alias("dataset")).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count("*").alias("listed_days"),
        count_if(~col("status_code").eqNullSafe(200)).alias("failed_days"),
    )
    file_counts = (
        extract_entry_links(day_pages)
        .where(col("link_url").endswith(FILE_ENDING))
        .groupBy(dataset.alias("dataset"))
        .agg(count_distinct("link_url").alias("file_count"))
    )
    missing_days = datediff("last_day", "first_day") + 1 - col("listed_days")
    return (
        stats.withColumn("missing_days", missing_days)
        .join(file_counts.hint("merge"), "dataset", "left")
        .fillna(0)
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every archive in full using stored responses, and return the date coverage of each dataset."""
    pages = spark.read.schema(schemas.INDEX_PAGES).parquet(
        f"{data_dir}/index_pages.parquet"
    )
    path = make_scratch_path(spark, "snapshot")
    start_pages = pages.where(col("url").endswith(START_PAGE))
    request_count = snapshot_archives(
        start_pages, partial(stored_replies, pages=pages), path
    )
    coverage = compute_dataset_coverage(
        spark.read.schema(schemas.INDEX_PAGES).parquet(path)
    )
    return coverage.withColumn("requested_total", lit(request_count).cast("long"))
