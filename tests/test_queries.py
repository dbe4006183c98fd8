"""Compare each named query with its reference SQL, using the sample tables plus edge-case rows."""

import pytest
from pyarrow import parquet

from tests.support import TABLE_SCHEMAS, arrow_table, assert_same_table, connect
from zonesift.plans import (
    archive,
    archive_sql,
    audits,
    audits_sql,
    casework,
    casework_sql,
    detection,
    detection_sql,
    history,
    history_sql,
    hosting,
    hosting_sql,
    infrastructure,
    infrastructure_sql,
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    observations,
    portfolio,
    portfolio_sql,
    reports,
    reports_sql,
    scans,
    scans_sql,
    storage,
    storage_sql,
)
from zonesift.streaming import feeds, feeds_sql

REFERENCE_SQL = {
    ingest.ingest_zone_files: ingest_sql.INGESTED_FILES,
    ingest.ingest_day_with_csv: ingest_sql.ONE_DAY_CHUNKS,
    ingest.ingest_first_days_unchunked: ingest_sql.FIRST_DAYS_FILES,
    ingest.rechunk_stored_files: ingest_sql.THOUSAND_ROW_CHUNKS,
    ingest.export_csv_chunks: ingest_sql.CSV_CHUNK_STATS,
    ingest.export_csv_whole: ingest_sql.CSV_RECORDS,
    storage.partitioned_store_read: storage_sql.ONE_DAY_RECORD_COUNTS,
    storage.validate_dns_records: storage_sql.QUARANTINED_RECORDS,
    storage.batch_domain_counts: storage_sql.BATCH_NAME_COUNTS,
    archive.archive_coverage: archive_sql.DATASET_COVERAGE,
    archive.listing_links: archive_sql.TABLE_LINKS,
    archive.crawl_links: archive_sql.ENTRY_LINKS,
    archive.listed_files: archive_sql.CATALOGUE,
    archive.select_listing_days: archive_sql.SELECTED_DAYS,
    storage.listing_store_audit: storage_sql.STORE_AUDIT,
    archive.crawl_site_tree: archive_sql.SITE_TREES,
    archive.snapshot_listing: archive_sql.REQUESTED_PAGES,
    archive.crawl_reachable: archive_sql.REACHABLE_URLS,
    detection.found_domains: detection_sql.FOUND_NAMES,
    detection.domain_label_parts: detection_sql.LABEL_PARTS,
    detection.domain_suffix_parts: detection_sql.SUFFIX_PARTS,
    detection.name_risk_flags: detection_sql.NAME_FLAGS,
    detection.char_substitution: detection_sql.CHAR_SUBSTITUTIONS,
    detection.typosquatting: detection_sql.TYPOSQUATS,
    detection.combo_squatting: detection_sql.COMBO_SQUATS,
    detection.subdomain_impersonation: detection_sql.SUBDOMAIN_IMPERSONATIONS,
    detection.brand_impersonation: detection_sql.BRAND_IMPERSONATIONS,
    detection.score_pairs: detection_sql.SCORED_PAIRS,
    scans.phishing_scan: scans_sql.WATCH_LIST_RESULTS,
    scans.lookalike_scan: scans_sql.FOUND_NAME_RESULTS,
    scans.high_risk_report: scans_sql.HIGH_RISK_REPORTS,
    scans.top_lookalikes: scans_sql.TOP_LOOKALIKES,
    scans.brand_exposure_rollup: scans_sql.EXPOSURE_BY_RULE,
    scans.score_threshold_quality: scans_sql.THRESHOLD_METRICS,
    scans.fresh_lookalike_triage: scans_sql.NEWLY_REGISTERED_LOOKALIKES,
    scans.certificate_name_lookalikes: scans_sql.LOOKALIKES_WITH_CERTIFICATES,
    portfolio.portfolio_typosquats: portfolio_sql.PORTFOLIO_TYPOSQUATS,
    portfolio.portfolio_combo_squats: portfolio_sql.PORTFOLIO_COMBO_SQUATS,
    portfolio.domain_typo_candidates: portfolio_sql.ONE_ERROR_VARIANTS,
    portfolio.portfolio_weak_spots: portfolio_sql.WEAK_SPOTS,
    portfolio.approx_similar_portfolio_names: portfolio_sql.SIMILAR_LABELS,
    portfolio.typo_families: portfolio_sql.SINGLE_ERROR_FAMILIES,
    reports.domain_report: reports_sql.DOMAIN_REPORTS,
    observations.incremental_domain_report: reports_sql.DOMAIN_REPORTS,
    reports.security_checks: reports_sql.SECURITY_FLAGS,
    reports.record_profile: reports_sql.RECORD_PROFILES,
    reports.whois_age: reports_sql.CURRENT_REGISTRATIONS,
    reports.tls_certificates: reports_sql.CURRENT_CERTIFICATES,
    reports.http_summary: reports_sql.CURRENT_RESPONSES,
    audits.certificate_audit: audits_sql.AUDITED_CERTIFICATES,
    audits.cross_domain_redirects: audits_sql.OFFSITE_REDIRECTS,
    audits.brand_in_page_title: audits_sql.BRANDS_IN_TITLES,
    audits.registrar_abuse_share: audits_sql.ABUSE_BY_REGISTRAR,
    audits.name_server_abuse_share: audits_sql.ABUSE_BY_NAME_SERVER,
    audits.dangling_targets: audits_sql.DANGLING_TARGETS,
    audits.whois_name_server_mismatch: audits_sql.NAME_SERVER_MISMATCHES,
    audits.mail_policy_profile: audits_sql.MAIL_POLICIES,
    audits.dnssec_adoption: audits_sql.DNSSEC_BY_SUFFIX,
    hosting.ip_report: hosting_sql.ADDRESS_REPORTS,
    hosting.private_address_exposure: hosting_sql.PRIVATE_EXPOSURES,
    hosting.reverse_dns_confirmation: hosting_sql.REVERSE_CONFIRMATIONS,
    hosting.connected_domains: hosting_sql.NAMES_BY_ADDRESS,
    infrastructure.related_domains: infrastructure_sql.PHISHING_NEIGHBOURS,
    hosting.hosting_geography: hosting_sql.GEOGRAPHY,
    hosting.network_abuse_share: hosting_sql.RISK_BY_NETWORK,
    hosting.address_churn: hosting_sql.ADDRESS_CHURN,
    infrastructure.cname_chain_resolution: infrastructure_sql.ALIAS_RESOLUTIONS,
    infrastructure.infrastructure_clusters: infrastructure_sql.SHARED_ADDRESS_CLUSTERS,
    infrastructure.risk_propagation: infrastructure_sql.PROPAGATED_RISK,
    history.daily_domain_changes: history_sql.PRESENCE_CHANGES,
    history.name_server_history: history_sql.NAME_SERVER_VERSIONS,
    history.daily_new_domain_alerts: history_sql.FIRST_DAY_ALERTS,
    history.domain_inventory_upsert: history_sql.INVENTORY,
    history.record_history_merge: history_sql.RECORD_HISTORY,
    history.newly_registered_feed: history_sql.NEW_REGISTRATIONS,
    casework.phishing_lifecycle: casework_sql.CASE_TIMELINES,
    casework.lookup_refresh_queue: casework_sql.DUE_LOOKUPS,
    feeds.stream_found_domains: detection_sql.FOUND_NAMES,
    feeds.stream_lookalike_alerts: detection_sql.HIGH_RISK_PAIRS,
    feeds.stream_hourly_activity: feeds_sql.HOURLY_ACTIVITY,
    feeds.stream_whois_upsert: feeds_sql.LATEST_SUCCESSFUL_LOOKUPS,
    feeds.stream_new_domains_live: feeds_sql.LIVE_NEW_DOMAINS,
    learning.random_name_score: learning_sql.LABEL_SURPRISE,
}

# Together, these cover the broadcast-or-shuffle decisions that no other test exercises both ways.
SIZE_DEPENDENT = [
    ingest.rechunk_stored_files,
    scans.lookalike_scan,
    scans.high_risk_report,
    portfolio.portfolio_combo_squats,
    portfolio.domain_typo_candidates,
    audits.brand_in_page_title,
    audits.dangling_targets,
    hosting.ip_report,
    hosting.reverse_dns_confirmation,
    infrastructure.risk_propagation,
    learning.random_name_score,
]


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=_name)
def test_query_matches_reference_sql(query, spark, data_dir, duck):
    expected = duck.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=_name)
def test_query_matches_reference_sql_without_broadcast(
    query, spark, data_dir, duck, without_broadcast
):
    assert_same_table(
        query(spark, data_dir).toArrow(),
        duck.sql(REFERENCE_SQL[query]).to_arrow_table(),
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        parquet.write_table(arrow_table(name, []), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query",
    [
        scans.phishing_scan,
        hosting.hosting_geography,
        ingest.export_csv_chunks,
        history.record_history_merge,
    ],
    ids=_name,
)
def test_query_handles_empty_tables(query, spark, empty_tables):
    expected = connect(empty_tables).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_table(query(spark, empty_tables).toArrow(), expected)


def test_stream_reads_multi_file_table(spark, data_dir, duck, tmp_path):
    records = spark.read.parquet(f"{data_dir}/dns_records.parquet")
    records.repartition(3).write.parquet(f"{tmp_path}/dns_records.parquet")
    expected = duck.sql(feeds_sql.HOURLY_ACTIVITY).to_arrow_table()
    assert_same_table(
        feeds.stream_hourly_activity(spark, str(tmp_path)).toArrow(), expected
    )
