"""Tests for the CLI, run against the sample tables."""

import json

import pytest
from pyarrow import parquet

from tests.support import arrow_table, read_json_lines
from zonesift import cli
from zonesift.sources.network import Network


def run(*args) -> int:
    return cli.main(list(map(str, args)))


def test_named_queries_have_docstrings():
    queries = cli.named_queries()
    assert {"score_pairs", "domain_report", "stream_found_domains"} <= queries.keys()
    assert all(query.__doc__ for query in queries.values())


def test_ingest_with_all_options(data_dir, tmp_path):
    path_args = [
        f"{data_dir}/index_pages.parquet",
        tmp_path,
        "--records",
        f"{data_dir}/dns_records.parquet",
    ]
    options = [
        "--date",
        "2024-12-29",
        "--sources",
        "source=test",
        "--max-days",
        1,
        "--csv",
        "--chunk-size",
        400,
    ]
    assert run("ingest", *path_args, *options) == 0
    manifests = [
        json.loads(path.read_text()) for path in tmp_path.glob("*/manifest*.json")
    ]
    assert {(manifest["format"], manifest["chunksize"]) for manifest in manifests} == {
        ("parquet", 400),
        ("csv", 400),
    }
    assert all(
        "/source=test/year=2024/month=12/day=29/" in manifest["source_url"]
        for manifest in manifests
    )


def test_ingest_scan_and_unify_downloads_end_to_end(data_dir, tmp_path):
    path_args = [
        f"{data_dir}/index_pages.parquet",
        tmp_path / "store",
        "--downloads",
        f"{data_dir}/raw_files.parquet",
    ]
    # Some downloads are corrupt, so the command exits with 1 after processing all the others.
    assert (
        run("ingest", *path_args, "--scan", tmp_path / "reports", "--tables", data_dir)
        == 1
    )
    manifests = {
        path.parent.name: json.loads(path.read_text())
        for path in tmp_path.glob("store/*/manifest.json")
    }
    for name, manifest in manifests.items():
        (summary,) = read_json_lines(tmp_path / f"reports/summaries/file={name}")
        assert (summary["file_url"], summary["total_rows"]) == (
            manifest["source_url"],
            manifest["total_rows"],
        )
        assert (
            len(read_json_lines(tmp_path / f"reports/matches/file={name}"))
            == summary["matched_pairs"]
        )
    assert run("unify", tmp_path / "store", tmp_path / "table") == 0
    assert len(parquet.read_table(tmp_path / "table")) == sum(
        manifest["total_rows"] for manifest in manifests.values()
    )


def test_download_requires_accept_terms_flag(data_dir, tmp_path, caplog):
    assert (
        run(
            "ingest",
            f"{data_dir}/index_pages.parquet",
            tmp_path / "store",
            "--landing",
            tmp_path / "landing",
        )
        == 1
    )
    assert "--accept-terms" in caplog.text
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("observations", "addresses"), [("stored", []), ("live", ["192.0.2.7"])]
)
def test_scan_requires_only_measurements_watch_list_and_suffix_list(
    spark, tmp_path, monkeypatch, observations, addresses
):
    class FakeNetwork(Network):
        """Offline stub that returns a fixed IP address and raises a connection error for all other lookups."""

        def addresses(self, name):
            return ["192.0.2.7"]

        def refuse(self, target):
            raise ConnectionRefusedError

        registration = certificate = page = location = refuse

    monkeypatch.setattr(cli, "Network", FakeNetwork)
    parquet.write_table(
        arrow_table("query_name string", [("porta1.com.",)]), tmp_path / "zone.parquet"
    )
    (tmp_path / "watch.json").write_text('{"domains": ["portal.com"]}')
    (tmp_path / "suffixes.dat").write_text("com\n")
    options = [
        "--tables",
        tmp_path,
        "--domains",
        tmp_path / "watch.json",
        "--suffix-list",
        tmp_path / "suffixes.dat",
    ]
    options += ["--roles", "found_as_suspect", "--high-risk", observations]

    assert run("scan", tmp_path / "absent", tmp_path / "report", *options) == 1
    assert run("convert", tmp_path / "zone.parquet", tmp_path / "store") == 0
    assert run("scan", tmp_path / "store", tmp_path / "report", *options) == 0
    (alert,) = read_json_lines(tmp_path / "report" / "high_risk")
    assert (alert["watch_entry"], alert["domain"]) == ("portal.com", "porta1.com")
    assert alert["detailed_analysis"]["dns_records"]["A"] == addresses


@pytest.mark.parametrize(
    ("command", "column", "value", "fact", "expected"),
    [
        ("domain-report", "domain", "MOVES.test.", "age_days", 9),
        ("ip-report", "ip", "0x7f.1", "hostname", "nowhere.test"),
    ],
)
def test_report_commands_accept_custom_input_table(
    data_dir, tmp_path, command, column, value, fact, expected
):
    parquet.write_table(
        arrow_table(f"{column} string", [(value,), (value,), (None,)]),
        tmp_path / "in.parquet",
    )
    now_args = ["--now", "2025-01-15"] if command == "domain-report" else []
    assert (
        run(
            command,
            tmp_path / "in.parquet",
            tmp_path / "out",
            "--tables",
            data_dir,
            *now_args,
        )
        == 0
    )
    assert parquet.read_table(tmp_path / "out")[fact].to_pylist() == [expected]


@pytest.mark.parametrize(
    "command",
    [
        "query whois_age --out",
        "daily inventory 2025-01-02",
        "stream hours",
        "rescore",
        "feed --now 2025-01-03",
    ],
    ids=lambda command: command.split()[0],
)
def test_commands_on_tables_directory(data_dir, tmp_path, command):
    assert run(*command.split(), tmp_path / "out", "--tables", data_dir) == 0
    assert (
        sum(
            parquet.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet")
        )
        > 0
    )


@pytest.mark.parametrize(
    ("command", "source"),
    [("validate", "dns_records"), ("crawl --max-depth 1", "index_pages")],
)
def test_commands_on_single_table(data_dir, tmp_path, command, source):
    assert run(*command.split(), f"{data_dir}/{source}.parquet", tmp_path / "out") == 0
    assert any(tmp_path.rglob("part-*"))


def test_commands_on_landing_directory_and_chunk_store(data_dir, tmp_path):
    (partition_dir := tmp_path / "landing/source=com/year=2025/month=01/day=02").mkdir(
        parents=True
    )
    parquet.write_table(
        arrow_table("query_name string", [("a.test.",)]), partition_dir / "zone.parquet"
    )
    assert (
        run("watch", tmp_path / "landing", tmp_path / "watched", "--tables", data_dir)
        == 0
    )
    assert (
        run("scan-store", tmp_path / "store", tmp_path / "scans", "--tables", data_dir)
        == 1
    )
    assert run("convert", tmp_path / "landing", tmp_path / "store") == 0
    options = ["--tables", data_dir, "--date", "2025-01-02", "--sources", "com"]
    assert run("scan-store", tmp_path / "store", tmp_path / "scans", *options) == 0
    (report_dir,) = tmp_path.glob("scans/data/*/summaries/scan_date=2025-01-02")
    assert [
        record["total_domains"]
        for record in read_json_lines(report_dir)
        if "analysis_date" in record
    ] == [1]


@pytest.mark.parametrize("command", ["registrations", "due-lookups"])
def test_commands_on_domain_table(data_dir, tmp_path, command):
    parquet.write_table(
        arrow_table("domain string", [("unheard-of.test",)]), tmp_path / "in.parquet"
    )
    assert (
        run(command, tmp_path / "in.parquet", tmp_path / "out", "--tables", data_dir)
        == 0
    )
    assert set(parquet.read_table(tmp_path / "out")["domain"].to_pylist()) == {
        "unheard-of.test"
    }
