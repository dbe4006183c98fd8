"""Tests for parsing and crawling archive index pages and downloading the listed files."""

import io
import json
import random
from datetime import date
from functools import partial
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.support import table, to_sorted_tuples
from zonesift.plans import archive
from zonesift.plans.archive import (
    Selection,
    save_site_trees,
    snapshot_site,
    snapshot_zones,
    web_replies,
)
from zonesift.plans.ingest import ChunkStore, download_files, ingest_from_archive
from zonesift.sources.files import ensure_checkpoint_dir, glob_paths
from zonesift.sources.network import STOP_FILE, Downloader, WebAccess

BASE_URL = "https://mirror.test"
PAGES_SCHEMA = "url string, status_code int, html string"


def listing_html(*hrefs: str) -> str:
    cells = "".join(
        f'<tr><td class="ellipsis"><a href="{href}">{href.rpartition("/")[2]}</a></td></tr>'
        for href in hrefs
    )
    return f'<table id="index_table">{cells}</table>'


def make_index_pages(spark, children: dict[str, list[str]]):
    return table(
        spark,
        PAGES_SCHEMA,
        [
            (BASE_URL + path, 200, listing_html(*hrefs))
            for path, hrefs in children.items()
        ],
    )


ZONES = "/archive/dns/zones"
MONTH = f"{ZONES}/source=a/year=2025/month=03"
ARCHIVE = {
    ZONES: [f"{ZONES}/source=a", f"{ZONES}/source=gone", "/archive"],
    f"{ZONES}/source=a": [f"{ZONES}/source=a/year=2025"],
    f"{ZONES}/source=a/year=2025": [MONTH, MONTH],
    MONTH: [f"{MONTH}/day={day}" for day in ("09", "09", "08")],
    f"{MONTH}/day=09": [
        "/09/good.parquet",
        "/09/absent.parquet",
        "/09/junk.parquet",
        "/09/notes.txt",
    ],
    f"{MONTH}/day=08": ["/08/good.parquet"],
}

# Intentionally malformed HTML.
MALFORMED_PAGE = """
<table id=menu><td class=ellipsis><a href=/menu>menu</a></table>
<!-- <table id="index_table"><td class=ellipsis><a href=/hidden>hidden</a></table> -->
<script>"<table id='index_table'>"</script>
<TABLE ID='index_table'>
<tr><th><a href="?sort">Name</a>
<tr><TD CLASS="wide ellipsis"><A title="a > b" data-href=/wrong
    HREF='/x?a=1&amp;b=2'> <b> day </b>&#x3D; 0<!-- -->1 </A>
    <a href=/second>second</a>
<tr><td class=ellipsis><a name=top></a><a href=/after-bare>1 < 2</a>
<tr><td class=ellipsis>empty<td><a href=/plain-cell>plain
<tr><td class=no-ellipsis><a href=http://else.test/y>else</a>
<tr><td class=ellipsis><table><tr><td><a href=../nested>nested</a></table>
<tr><td class=ellipsis><a href>blank</a>
</TABLE>
<table id="index_table"><td class=ellipsis><a href=/late>late</a></table>
"""


def test_extracts_links_from_malformed_html(spark):
    pages_df = table(spark, PAGES_SCHEMA, [(f"{BASE_URL}/a/b", 200, MALFORMED_PAGE)])
    assert to_sorted_tuples(
        archive.extract_table_links(pages_df), "position", "link_text", "link_url"
    ) == [
        (1, "Name", f"{BASE_URL}?sort"),
        (2, "day= 01", f"{BASE_URL}/x?a=1&b=2"),
        (3, "second", f"{BASE_URL}/second"),
        (4, "1 < 2", f"{BASE_URL}/after-bare"),
        (5, "plain", f"{BASE_URL}/plain-cell"),
        (6, "else", "http://else.test/y"),
        (7, "nested", f"{BASE_URL}../nested"),
        (8, "blank", BASE_URL),
    ]
    assert to_sorted_tuples(
        archive.extract_entry_links(pages_df), "position", "link_url"
    ) == [
        (1, f"{BASE_URL}/x?a=1&b=2"),
        (2, f"{BASE_URL}/nested"),
        (3, BASE_URL),
    ]


def test_extracts_links_only_from_successful_responses(spark):
    html = listing_html("/x")
    rows = [(f"{BASE_URL}/{status}", status, html) for status in (200, 203, 404, None)]
    # The last page is truncated inside a malformed declaration.
    rows += [
        (f"{BASE_URL}/none", 200, None),
        (f"{BASE_URL}/bare", 200, "<p>"),
        (f"{BASE_URL}/broken", 200, html + "<![ x"),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)
    assert to_sorted_tuples(archive.extract_table_links(pages_df), "url") == [
        (f"{BASE_URL}/200",),
        (f"{BASE_URL}/203",),
        (f"{BASE_URL}/broken",),
    ]
    assert to_sorted_tuples(archive.extract_entry_links(pages_df), "url") == [
        (f"{BASE_URL}/200",),
        (f"{BASE_URL}/broken",),
    ]


@pytest.mark.parametrize(
    ("selection", "days"),
    [
        (Selection(max_days=0), ["day=08", "day=09"]),
        (Selection(max_days=2), ["day=09"]),
        (Selection(date="2025-3-08", max_days=1), ["day=08"]),
        (Selection(date="2025-03-8"), []),
        (Selection(sources=["source=b"]), []),
    ],
)
def test_catalogue_is_filtered_by_selection(spark, selection, days):
    assert (
        sorted(
            {
                file.day
                for file in archive.build_catalogue(
                    make_index_pages(spark, ARCHIVE), selection
                ).collect()
            }
        )
        == days
    )


@pytest.mark.parametrize(
    "settings", [{"sources": "source=a"}, {"date": "20250308"}, {"max_days": -1}]
)
def test_selection_rejects_invalid_settings(settings):
    with pytest.raises((TypeError, ValueError)):
        Selection(**settings)


def test_crawl_finds_minimum_depths_with_cycles_and_long_paths(spark):
    rng = random.Random(5)
    children = {
        f"/{page}": [f"/{rng.randrange(45)}" for _ in range(2)] for page in range(40)
    }
    children |= {
        f"/chain{step}": [f"/chain{step + 1}", "/archive"] for step in range(18)
    }
    children |= {"/archive": ["/0", "/chain0"], "/other/archive": ["/1"]}
    expected = []
    for start in ("/archive", "/other/archive"):
        depths, queue = {start: 1}, [start]
        for page in queue:
            for child in set(children.get(page, ())) - set(depths):
                depths[child] = depths[page] + 1
                queue.append(child)
        expected += [
            (BASE_URL + start, BASE_URL + page, depth, page in children)
            for page, depth in depths.items()
        ]
    pages_df = make_index_pages(spark, children)
    reachable_df = archive.find_reachable_urls(pages_df)
    assert to_sorted_tuples(
        reachable_df, "start_url", "url", "depth", "is_stored"
    ) == sorted(expected, key=repr)


def test_site_tree_expands_each_page_once(spark, tmp_path, either_join):
    children = {
        "/s": ["/b", "/a", "/s"],
        "/a": ["/c", "/b"],
        "/b": ["/c", "/q\\uote"],
        "/c": ["/d"],
        "/d": ["/too-deep"],
    }
    tree_df = save_site_trees(
        make_index_pages(spark, children),
        str(tmp_path / "trees"),
        start=f"{BASE_URL}/s",
        max_depth=3,
    )
    (tree_file,) = (tmp_path / "trees").glob("start=*/part-*")
    assert json.loads(tree_file.read_text().replace(BASE_URL, "")) == {
        "/s": {
            "/b": {"/c": {}, "/q\\uote": {}},
            "/a": {"/c": {"/d": {}}, "/b": {}},
            "/s": {},
        }
    }
    assert to_sorted_tuples(tree_df.select("visited_count").distinct()) == [(5,)]


def fake_archive_server(log_path):
    """Return a fake URL opener that serves ``ARCHIVE`` and logs each request to ``log_path``."""
    buffer = io.BytesIO()
    parquet.write_table(pa.table({"query_name": ["a.test.", "b.test."]}), buffer)
    bodies = {
        BASE_URL + path: listing_html(*hrefs).encode()
        for path, hrefs in ARCHIVE.items()
    }
    bodies |= {
        f"{BASE_URL}/{day}/good.parquet": buffer.getvalue() for day in ("08", "09")
    }
    bodies[f"{BASE_URL}/09/junk.parquet"] = b"<html>an error page</html>"

    def open_url(url: str):
        with open(log_path, "a") as request_log:
            request_log.write(f"{url}\n")
        if url not in bodies:
            raise HTTPError(url, 404, "Not Found", None, None)
        response = io.BytesIO(bodies[url])
        response.status = 200
        return response

    return open_url


def test_crawl_and_ingest_end_to_end(spark, tmp_path):
    open_url = fake_archive_server(tmp_path / "requests")
    snapshot_site(
        spark,
        BASE_URL + ZONES,
        partial(web_replies, open_url=open_url, connections=2),
        str(tmp_path / "pages"),
    )
    pages_df = spark.read.parquet(str(tmp_path / "pages"))
    assert dict(to_sorted_tuples(pages_df, "url", "status_code")) == {
        BASE_URL + path: 200 for path in ARCHIVE
    } | {f"{BASE_URL}{ZONES}/source=gone": 404}

    store = ChunkStore(spark, str(tmp_path / "store"))
    temp_dirs_before = glob_paths(
        spark, f"{ensure_checkpoint_dir(spark)}/zonesift/landing-*"
    )
    for landing_dir in (None, str(tmp_path / "kept")):
        results_df = ingest_from_archive(
            pages_df, Downloader(open_url), store, landing=landing_dir
        )
        assert to_sorted_tuples(results_df, "file_url", "status", "total_rows") == [
            (f"{BASE_URL}/08/good.parquet", "ingested", 2),
            (f"{BASE_URL}/09/absent.parquet", "failed", 0),
            (f"{BASE_URL}/09/good.parquet", "ingested", 2),
            (f"{BASE_URL}/09/junk.parquet", "failed", 0),
        ]
    assert (
        glob_paths(spark, f"{ensure_checkpoint_dir(spark)}/zonesift/landing-*")
        == temp_dirs_before
    )
    assert [path.name[:4] for path in (tmp_path / "kept").iterdir()] == ["junk"]
    requests = (tmp_path / "requests").read_text()
    assert (
        requests.count("good.parquet"),
        requests.count("absent.parquet"),
        requests.count("notes.txt"),
    ) == (2, 2, 0)


def test_zone_snapshot_follows_directories_by_link_text(spark, tmp_path):
    children = {
        "/z": ["/source=co.uk", "/source=gone", "/about"],
        "/source=co.uk": ["/year=2025", "/source=other"],
    }
    pages_df = make_index_pages(
        spark, children | {"/about": ["/year=1999"], "/year=2025": []}
    )
    start_urls_df = table(spark, "url string", [(f"{BASE_URL}/z",)])
    snapshot_zones(
        start_urls_df,
        lambda urls_df: urls_df.join(pages_df, "url", "left"),
        str(tmp_path / "pages"),
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "pages")), "level", "url", "status_code"
    ) == [
        (0, f"{BASE_URL}/z", 200),
        (1, f"{BASE_URL}/source=co.uk", 200),
        (1, f"{BASE_URL}/source=gone", None),
        (2, f"{BASE_URL}/year=2025", 200),
    ]


def test_truncated_downloads_are_retried_and_leave_no_partial_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def open_url(url: str):
        attempt_marker = tmp_path / url
        response = io.BytesIO(
            b"whole" if url == "flaky" and attempt_marker.exists() else b"wh"
        )
        response.headers = {"Content-Length": "5"}
        attempt_marker.touch()
        return response

    urls_df = table(spark, "file_url string", [("flaky",), ("flaky",), ("hopeless",)])
    for status in ("downloaded", "present"):
        results_df = download_files(
            urls_df, str(landing_dir), Downloader(open_url, first_pause=0)
        )
        assert to_sorted_tuples(results_df, "file_url", "status", "bytes") == [
            ("flaky", status, 5),
            ("hopeless", "failed", None),
        ]
        assert [path.read_bytes() for path in landing_dir.iterdir()] == [b"whole"]


def test_stop_file_cancels_active_and_queued_downloads(spark, tmp_path):
    def open_url(url: str):
        (tmp_path / STOP_FILE).touch()
        return io.BytesIO(b"content")

    urls_df = table(spark, "file_url string", [("one",), ("two",)])
    results_df = download_files(
        urls_df, str(tmp_path), Downloader(open_url, connections=1)
    )
    assert to_sorted_tuples(results_df, "status") == [("stopped",), ("stopped",)]
    assert [path.name for path in tmp_path.iterdir()] == [STOP_FILE]


def test_web_access_rejects_local_file_urls():
    with pytest.raises(ValueError, match="Not a web URL"):
        WebAccess()("file:///etc/hostname")


def test_site_snapshot_fetches_each_directory_once_and_coverage_reports_gaps(
    spark, tmp_path
):
    day_paths = [
        f"/a/co.uk/year=2025/month=02/day={day}" for day in ("01", "03", "06", "30")
    ]
    children = {
        "/a": ["/a/co.uk", "/a/co.uk", "/a"],
        "/a/co.uk": [*day_paths, "/a"],
        day_paths[0]: ["/f/1.parquet", "/f/2.parquet", "/a/notes.txt"],
        day_paths[1]: ["/f/2.parquet"],
    }
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (BASE_URL + path, 200, listing_html(*links))
            for path, links in children.items()
        ],
    )
    request_count = snapshot_site(
        spark,
        f"{BASE_URL}/a",
        partial(archive.stored_replies, pages=pages_df),
        f"{tmp_path}/pages",
    )
    snapshot_df = spark.read.parquet(f"{tmp_path}/pages")
    expected = sorted(
        BASE_URL + path for path in ["/a", "/a/co.uk", *day_paths, "/a/notes.txt"]
    )
    assert (sorted(row.url for row in snapshot_df.collect()), request_count) == (
        expected,
        7,
    )
    assert to_sorted_tuples(archive.compute_dataset_coverage(snapshot_df)) == [
        (f"{BASE_URL}/a/co.uk", date(2025, 2, 1), date(2025, 2, 6), 3, 1, 3, 2)
    ]
