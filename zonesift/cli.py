"""Command-line interface. Run ``python -m zonesift COMMAND --help`` for a description of each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from zonesift.operators.chunking import DEFAULT_CHUNK_SIZE
from zonesift.operators.names import NAME_COLUMNS, QUERY_NAME_ONLY
from zonesift.operators.sizes import measure_size
from zonesift.plans import (
    archive,
    audits,
    casework,
    daily_scan,
    detection,
    estimates,
    history,
    hosting,
    infrastructure,
    ingest,
    international,
    learning,
    lookups,
    observations,
    portfolio,
    raw_files,
    reports,
    scans,
    storage,
)
from zonesift.plans.detection import HIGH_RISK_SCORE, Roles, RuleTables
from zonesift.sources import schemas
from zonesift.sources.characters import default_char_pairs
from zonesift.sources.files import glob_escaped, glob_paths
from zonesift.sources.measurements import (
    MAX_BYTES_PER_BATCH,
    read_measurements,
    stream_measurements,
)
from zonesift.sources.network import Downloader, Network, WebAccess
from zonesift.streaming import arrivals, feeds

log = logging.getLogger("zonesift")

JSON_LISTS = ("domains", "keywords", "tlds")
QUERY_MODULES = (
    archive,
    audits,
    casework,
    daily_scan,
    detection,
    estimates,
    feeds,
    history,
    hosting,
    infrastructure,
    ingest,
    learning,
    observations,
    portfolio,
    raw_files,
    reports,
    scans,
    storage,
)

# Spark configuration tuned for these jobs. The library does not require it.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Spark badly underestimates narrow projections of wide, sparse tables, so only broadcast on AQE runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Domain names are small but expensive to compare, so even a megabyte is worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``QUERY_MODULES`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _load_suffix_rules(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.suffix_list:
        return scans.read_suffix_list(spark, options.suffix_list)
    return spark.read.parquet(f"{options.tables}/suffix_rules.parquet")


def _load_rule_tables(spark: SparkSession, options: argparse.Namespace) -> RuleTables:
    """Load rules from the files in ``options`` or the tables directory, falling back to built-in character pairs."""
    if json_paths := {
        name: path for name in JSON_LISTS if (path := getattr(options, name))
    }:
        config_lists = scans.read_json_lists(spark, json_paths)
    else:
        config_lists = spark.read.parquet(f"{options.tables}/config_lists.parquet")
    char_pair_paths = glob_paths(spark, f"{options.tables}/char_pairs.parquet")
    char_pairs = (
        spark.read.parquet(*char_pair_paths)
        if char_pair_paths
        else default_char_pairs(spark)
    )
    return RuleTables(config_lists, char_pairs, _load_suffix_rules(spark, options))


def _load_evidence(
    spark: SparkSession, options: argparse.Namespace, columns: Sequence[str]
) -> reports.Evidence:
    return reports.Evidence(
        read_measurements(spark, f"{options.tables}/dns_records.parquet", columns),
        spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
            f"{options.tables}/whois_lookups.parquet"
        ),
        spark.read.schema(schemas.TLS_PROBES).parquet(
            f"{options.tables}/tls_probes.parquet"
        ),
        spark.read.schema(schemas.HTTP_PROBES).parquet(
            f"{options.tables}/http_probes.parquet"
        ),
    )


def _build_web_access(options: argparse.Namespace) -> WebAccess:
    if not options.accept_terms:
        raise ValueError(
            "Fetching from an archive needs --accept-terms, to confirm that you accept its terms of use"
        )
    headers = (header.partition(":") for header in options.header)
    return WebAccess({name.strip(): value.strip() for name, _, value in headers})


def _check_ingest_outcomes(outcomes: DataFrame) -> None:
    status_counts = dict(outcomes.groupBy("status").count().collect())
    log.info("Files by status: %s", status_counts)
    if "failed" in status_counts:
        failure = outcomes.where(col("status") == "failed").first()
        raise OSError(
            f"Failed files are tried again by the next run. One is {failure.file_url}: {failure.error}"
        )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch an archive's listing pages into a table."""
    fetch_pages = partial(
        archive.web_replies, open_url=_build_web_access(options), delay=options.delay
    )
    if options.whole_site:
        archive.snapshot_site(
            spark, options.url, fetch_pages, options.pages, options.max_depth
        )
    else:
        archive.snapshot_zones(
            spark.range(1).select(lit(options.url).alias("url")),
            fetch_pages,
            options.pages,
        )


def _crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Crawl stored listing pages and save the URL tree of each start page as JSON."""
    tree = archive.save_site_trees(
        spark.read.parquet(options.pages), options.out, options.start, options.max_depth
    )
    log.info("%d links on the visited pages", tree.count())


def _coverage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report date coverage and gaps for each dataset in the stored listing pages."""
    archive.compute_dataset_coverage(spark.read.parquet(options.pages)).write.parquet(
        options.out
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the listed measurement files as chunks with manifests."""
    selection = archive.Selection(
        options.date, options.sources, options.max_days, options.start
    )
    layout = ingest.Layout(
        ("parquet", "csv") if options.csv else ("parquet",), options.chunk_size
    )
    is_offline = options.records or options.downloads
    downloader = (
        None
        if is_offline
        else Downloader(_build_web_access(options), connections=options.connections)
    )

    pages = spark.read.parquet(options.pages)
    store = ingest.ChunkStore(spark, options.store)
    if downloader:
        outcomes = ingest.ingest_from_archive(
            pages, downloader, store, selection, layout, options.landing
        )
    elif options.downloads:
        catalogue = archive.build_catalogue(pages, selection)
        outcomes = ingest.ingest_contents(
            spark.read.parquet(options.downloads), store, layout, catalogue
        )
    else:
        outcomes = ingest.ingest_from_table(
            pages, spark.read.parquet(options.records), store, selection, layout
        )
    if options.scan:
        raw_files.scan_each_file(
            outcomes,
            store,
            _load_rule_tables(spark, options),
            options.scan,
            options.now,
        )
    _check_ingest_outcomes(outcomes)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split Parquet files that are already on disk into chunks, or convert them to CSV."""
    store = ingest.ChunkStore(spark, options.store)
    layout = ingest.Layout(options.formats, options.chunk_size)
    _check_ingest_outcomes(ingest.ingest_from_disk(options.measurements, store, layout))


def _to_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert one Parquet file to one CSV file."""
    log.info(
        "The CSV is at %s", ingest.convert_to_csv(spark, options.file, options.out)
    )


def _unify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the files of a chunk store into one measurement table, the fastest layout to query."""
    incomplete_files = raw_files.unify_store(
        ingest.ChunkStore(spark, options.store), options.out
    )
    log.info(
        "%d files lack some columns, which are null in their rows",
        incomplete_files.count(),
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate measurements, writing valid and quarantined records separately."""
    rejected = storage.validate_and_quarantine(
        read_measurements(spark, options.measurements), options.out
    )
    reason_counts = (
        rejected.select(explode("reasons").alias("reason")).groupBy("reason").count()
    )
    log.info("Quarantined records by reason: %s", dict(reason_counts.collect()))


def _scan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match all measured domain names against the watchlist and write the reports."""
    tables = _load_rule_tables(spark, options)
    roles = Roles(options.roles)
    strip_dots = NAME_COLUMNS if options.strip_all_dots else QUERY_NAME_ONLY
    scan = scans.scan_measurements(
        spark, options.measurements, tables, options.out, options.now, roles, strip_dots
    )
    suspicious = scan.results.where(col("is_suspicious"))
    log.info(
        "%d distinct names, %d suspicious results",
        scan.total_domains,
        suspicious.count(),
    )
    if not options.high_risk:
        return

    if options.high_risk == "live":
        high_risk = scan.pairs.where(
            col("similarity_score") >= HIGH_RISK_SCORE
        ).withColumnRenamed(roles.found, "domain")
        evidence = lookups.look_up(
            high_risk, tables.suffix_rules, Network(), f"{options.out}/observations"
        ).as_evidence()
    else:
        # Treat missing measurement columns as null and missing log tables as empty.
        empty_records = spark.createDataFrame([], schemas.DNS_RECORDS)
        records = read_measurements(spark, options.measurements, reports.ANSWER_COLUMNS)
        log_schemas = {
            "whois_lookups": schemas.WHOIS_LOOKUPS,
            "tls_probes": schemas.TLS_PROBES,
            "http_probes": schemas.HTTP_PROBES,
        }
        logs = {
            name: spark.read.schema(schema).parquet(
                *glob_paths(spark, f"{options.tables}/{name}.parquet")
            )
            for name, schema in log_schemas.items()
        }
        evidence = reports.Evidence(
            records.unionByName(empty_records, allowMissingColumns=True), **logs
        )
    report_dir = f"{options.out}/high_risk"
    report = scans.write_high_risk_report(
        scan.pairs, evidence, tables.suffix_rules, report_dir, options.now, roles
    )
    log.info("%d high-risk pairs", report.count())


def _scan_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scan a chunk store for the given date or, by default, for each date with new files."""
    if not glob_paths(spark, f"{glob_escaped(options.store)}/{schemas.BEGUN_FOLDER}"):
        raise FileNotFoundError(f"No chunk store at {options.store}")
    scanner = daily_scan.DailyScans(
        ingest.ChunkStore(spark, options.store), options.state, options.sources
    )
    if options.date:
        scanner.analyse([options.date], _load_rule_tables(spark, options), options.now)
    else:
        log.info(
            "%d dates were analysed",
            len(scanner.catch_up(_load_rule_tables(spark, options), options.now)),
        )


def _rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update stored pair scores after a watchlist change."""
    changes = scans.rescore(
        detection.found_domains(spark, options.tables),
        _load_rule_tables(spark, options),
        options.state,
    )
    log.info("Pairs by change: %s", dict(changes.groupBy("change").count().collect()))


def _domain_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on the names in the 'domain' column of any Parquet table."""
    domains = spark.read.parquet(options.names)
    suffix_rules = spark.read.parquet(f"{options.tables}/suffix_rules.parquet")
    if options.current:
        evidence = observations.CurrentObservations(spark, options.current).evidence()
    else:
        evidence = _load_evidence(
            spark,
            options,
            reports.ANSWER_COLUMNS if options.dossiers else reports.FACT_COLUMNS,
        )
    evidence = evidence.about(domains, measure_size(domains.select("domain")))
    if options.dossiers:
        documents = reports.dossiers(
            domains, evidence, suffix_rules, options.now
        ).select("dossier.*")
        documents.write.json(options.out, ignoreNullFields=False)
    else:
        facts = reports.build_domain_facts(domains, evidence, suffix_rules, options.now)
        facts.select(*reports.REPORT_COLUMNS).write.parquet(options.out)


def _observe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add measurements and logs to the current observation tables, which reports can use without a shuffle."""
    evidence = _load_evidence(spark, options, reports.ANSWER_COLUMNS)
    observations.CurrentObservations(spark, options.state).add(evidence, options.batch)


def _registrations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Normalize the names in a table's 'domain' column to ASCII and extract their registered domains."""
    domains = spark.read.parquet(options.names)
    international.get_ascii_registrations(
        domains, _load_suffix_rules(spark, options)
    ).write.parquet(options.out)


def _due_lookups(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the lookups that are due for a refresh for the names in a table's 'domain' column."""
    evidence = _load_evidence(
        spark, options, ["query_name", "timestamp_ms", "status_code"]
    )
    max_age = timedelta(hours=options.max_age)
    casework.due_lookups(
        spark.read.parquet(options.names), evidence, options.now, max_age
    ).write.parquet(options.out)


def _ip_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on the addresses in the 'ip' column of any Parquet table."""
    geo_ranges = spark.read.schema(schemas.GEO_RANGES).parquet(
        f"{options.tables}/geo_ranges.parquet"
    )
    records = read_measurements(
        spark, f"{options.tables}/dns_records.parquet", ["query_name", "ptr_name"]
    )
    hosting.build_address_report(
        spark.read.parquet(options.addresses), geo_ranges, records
    ).write.parquet(options.out)


def _look_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run network lookups for the names in a table's 'domain' column and append to the observation logs."""
    domains = spark.read.parquet(options.names)
    suffix_rules = spark.read.parquet(f"{options.tables}/suffix_rules.parquet")
    results = lookups.look_up(
        domains,
        suffix_rules,
        Network(options.timeout, options.location_url),
        options.out,
    )
    failure_counts = results.outcomes().groupBy("source").agg(count("error_text"))
    log.info("Failures by source: %s", dict(failure_counts.collect()))


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the alert table, inventory or record history from one date partition."""
    job_columns = {
        "alerts": history.ALERT_COLUMNS,
        "inventory": history.INVENTORY_COLUMNS,
    }
    path = f"{options.tables}/dns_records.parquet"
    records = read_measurements(
        spark,
        path,
        job_columns.get(options.job, history.HISTORY_COLUMNS),
        dates=[options.date],
    )
    if options.job == "alerts":
        history.raise_daily_alerts(
            records, [options.date], _load_rule_tables(spark, options), options.state
        )
    elif options.job == "inventory":
        history.merge_into_inventory(records, options.date, options.state)
    else:
        history.merge_into_history(records, options.date, options.state)


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add domains that are newly registered as of the analysis time to the stored feed."""
    registrations = spark.read.schema(schemas.WHOIS_LOOKUPS).parquet(
        f"{options.tables}/whois_lookups.parquet"
    )
    history.publish_feeds(registrations, options.state, [options.now])


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the input table directories."""
    start_query = {
        "ingest": feeds.start_ingest,
        "names": feeds.start_name_feed,
        "alerts": feeds.start_alert_feed,
        "hours": feeds.start_hourly_activity,
        "registrations": feeds.start_registration_table,
        "live": feeds.start_live_new_domains,
    }[options.job]
    whois = ("whois_lookups", schemas.WHOIS_LOOKUPS)
    probes = ("http_probes", schemas.HTTP_PROBES)
    if logs := {"registrations": [whois], "live": [whois, probes]}.get(options.job):
        reader = spark.readStream.option("maxBytesPerTrigger", options.batch_bytes)
        inputs = [
            reader.schema(ddl).parquet(f"{options.tables}/{{{name}.parquet}}")
            for name, ddl in logs
        ]
    else:
        job_columns = {
            "ingest": None,
            "hours": ("timestamp_ms", "query_type", "status_code"),
        }
        columns = job_columns.get(options.job, NAME_COLUMNS)
        inputs = [
            stream_measurements(
                spark,
                f"{options.tables}/{{dns_records.parquet}}",
                columns,
                options.batch_bytes,
            )
        ]
    if options.job == "alerts":
        inputs.append(_load_rule_tables(spark, options))
    trigger = (
        {"processingTime": options.every}
        if options.every
        else feeds.AVAILABLE_NOW_TRIGGER
    )
    start_query(*inputs, options.state, trigger).awaitTermination()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw files from a landing directory, quarantine corrupt files and raise alerts on new domain names."""
    trigger = (
        {"processingTime": options.every}
        if options.every
        else feeds.AVAILABLE_NOW_TRIGGER
    )
    store = arrivals.ArrivalStore(spark, options.state)
    tables = _load_rule_tables(spark, options)
    store.start(
        options.landing, tables, trigger=trigger, batch_bytes=options.batch_bytes
    ).awaitTermination()
    log.info(
        "%d files are stored and %d rejected",
        store.manifest().count(),
        store.rejected().count(),
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against the tables directory."""
    query = named_queries()[options.name]
    query_kwargs = (
        {"now": options.now} if "now" in inspect.signature(query).parameters else {}
    )
    result = query(spark, options.tables, **query_kwargs)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    tables, rules, web, chunks, as_of, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    tables.add_argument(
        "--tables", default=".", help="folder with the input tables as NAME.parquet"
    )
    for name in JSON_LISTS:
        rules.add_argument(
            f"--{name}",
            metavar="JSON",
            help=f"document with the key '{name}'; replaces config_lists",
        )
    rules.add_argument(
        "--suffix-list",
        metavar="FILE",
        help="Public Suffix List file; replaces suffix_rules",
    )
    web.add_argument(
        "--accept-terms",
        action="store_true",
        help="confirm that you accept the archive's terms of use",
    )
    web.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="NAME:VALUE",
        help="send with every request",
    )
    chunks.add_argument(
        "--chunk-size", type=int, default=DEFAULT_CHUNK_SIZE, help="rows per chunk"
    )
    chunks.add_argument(
        "--no-chunking",
        action="store_const",
        dest="chunk_size",
        const=ingest.WHOLE_FILE,
        help="store each file in one piece",
    )
    as_of.add_argument(
        "--now",
        type=_parse_utc_time,
        default=datetime.now(timezone.utc),
        help="time of the analysis",
    )
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    streaming.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_BATCH,
        help="how much of a backlog one batch takes",
    )

    parser = argparse.ArgumentParser(
        prog="zonesift", description="Domain-abuse analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
        **positional_args: str,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument, help_text in positional_args.items():
            command.add_argument(argument, help=help_text)
        return command

    pages_help = "table of listing pages"
    store_help = "folder of the chunk store"
    out_help = "new folder for the output"
    measurements_help = "Parquet file, or folder of them"
    state_help = "folder in which the job keeps its tables"

    command = add_command(
        "snapshot",
        _snapshot,
        web,
        url="page that lists the sources",
        pages="new table of pages",
    )
    command.add_argument(
        "--whole-site",
        action="store_true",
        help="start anywhere and follow every kind of folder",
    )
    command.add_argument(
        "--max-depth", type=int, help="of the whole site; the start page has depth 1"
    )
    command.add_argument(
        "--delay",
        type=float,
        default=0,
        help="seconds between the requests of one connection",
    )

    command = add_command("crawl", _crawl, pages=pages_help, out=out_help)
    command.add_argument(
        "--start", default=archive.START_PAGE, help="URL of the start page, or its end"
    )
    command.add_argument("--max-depth", type=int, help="the start page has depth 1")

    add_command("coverage", _coverage, pages=pages_help, out=out_help)

    command = add_command(
        "ingest",
        _ingest,
        web,
        chunks,
        tables,
        rules,
        as_of,
        pages=pages_help,
        store=store_help,
    )
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing", help="keep the downloaded files in this folder"
    )
    source_group.add_argument(
        "--records",
        help="take the files' rows from this table instead of downloading them",
    )
    source_group.add_argument(
        "--downloads",
        help="take the files' bytes from this table instead of downloading them",
    )
    command.add_argument(
        "--scan",
        metavar="FOLDER",
        help="also scan each stored file, and write its report here",
    )
    command.add_argument(
        "--start",
        default=archive.ZONE_PAGE,
        help="URL of the list of sources, or its end",
    )
    command.add_argument("--date", help="only this day, as YYYY-MM-DD")
    command.add_argument(
        "--sources",
        nargs="+",
        default=(),
        help="only these folders, such as source=com",
    )
    command.add_argument(
        "--max-days", type=int, help="only the first listed days of each month"
    )
    command.add_argument("--csv", action="store_true", help="write CSV chunks as well")
    command.add_argument(
        "--connections", type=int, default=10, help="downloads at a time"
    )

    command = add_command(
        "convert", _convert, chunks, measurements=measurements_help, store=store_help
    )
    command.add_argument(
        "--formats", nargs="+", choices=("parquet", "csv"), default=["parquet"]
    )

    command = add_command("to-csv", _to_csv, file="Parquet file")
    command.add_argument(
        "--out", help="path of the CSV file; by default it lies beside the Parquet file"
    )

    add_command("unify", _unify, store=store_help, out=out_help)

    add_command("validate", _validate, measurements=measurements_help, out=out_help)

    command = add_command(
        "scan",
        _scan,
        tables,
        rules,
        as_of,
        measurements=measurements_help,
        out=out_help,
    )
    command.add_argument(
        "--roles",
        choices=[roles.value for roles in Roles],
        default=Roles.WATCH_AS_SUSPECT.value,
    )
    command.add_argument(
        "--strip-all-dots",
        action="store_true",
        help="remove trailing dots in all name columns",
    )
    command.add_argument(
        "--high-risk",
        choices=("stored", "live"),
        help="add dossiers, from the stored logs or from new lookups",
    )

    command = add_command(
        "scan-store",
        _scan_store,
        tables,
        rules,
        as_of,
        store=store_help,
        state=state_help,
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        help="analyse this date, even if it has no new file",
    )
    command.add_argument("--sources", nargs="+", help="only these sources, such as com")

    add_command("rescore", _rescore, tables, rules, state=state_help)

    command = add_command(
        "domain-report",
        _domain_report,
        tables,
        as_of,
        names="table of names",
        out=out_help,
    )
    command.add_argument(
        "--dossiers",
        action="store_true",
        help="write nested JSON documents instead of a flat table",
    )
    command.add_argument(
        "--current",
        metavar="STATE",
        help="use the tables that 'observe' keeps, and not the logs",
    )

    add_command(
        "observe",
        _observe,
        tables,
        batch="name under which these observations are taken once",
        state=state_help,
    )

    add_command(
        "registrations",
        _registrations,
        tables,
        rules,
        names="table of names",
        out=out_help,
    )

    command = add_command(
        "due-lookups", _due_lookups, tables, as_of, names="table of names", out=out_help
    )
    command.add_argument(
        "--max-age", type=float, default=72, help="hours after which an answer is stale"
    )

    add_command(
        "ip-report", _ip_report, tables, addresses="table of addresses", out=out_help
    )

    command = add_command(
        "look-up",
        _look_up,
        tables,
        names="table of names",
        out="folder of the observation logs",
    )
    command.add_argument(
        "--timeout",
        type=float,
        default=Network.timeout,
        help="seconds to wait for an answer",
    )
    command.add_argument(
        "--location-url", help="URL of a JSON location service, with {ip} in it"
    )

    command = add_command("daily", _daily, tables, rules)
    command.add_argument("job", choices=("alerts", "inventory", "history"))
    command.add_argument(
        "date", type=date.fromisoformat, help="folder date, as YYYY-MM-DD"
    )
    command.add_argument("state", help=state_help)

    add_command("feed", _feed, tables, as_of, state=state_help)

    command = add_command("stream", _stream, tables, rules, streaming)
    command.add_argument(
        "job", choices=("ingest", "names", "alerts", "hours", "registrations", "live")
    )
    command.add_argument("state", help=state_help)

    add_command(
        "watch",
        _watch,
        tables,
        rules,
        streaming,
        landing="folder in which raw files arrive",
        state=state_help,
    )

    command = add_command("query", _query, tables, as_of)
    command.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    command.add_argument(
        "--out",
        help="write the result here as Parquet instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName("zonesift")
            .config(map=SESSION_SETTINGS)
            .getOrCreate()
        )
    try:
        options.run(spark, options)
    except (OSError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
