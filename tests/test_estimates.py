"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect, to_sorted_tuples
from zonesift.plans import estimates
from zonesift.plans.shared_sql import PARTITION_DATE, ROW_NAMES, canonical_name_sql


@pytest.fixture(params=["odd", "large"])
def folder(request, data_dir, samples) -> str:
    """Return the path to the edge-case dataset or to one large enough that the sketches become approximate."""
    return data_dir if request.param == "odd" else str(samples / "sf0.1")


def test_approx_domain_counts_are_within_five_percent(spark, folder):
    exact = connect(folder).sql(
        f"""
        SELECT ['source_day', 'source', 'day', 'all'][grouping(source, day) + 1], source, day, count(DISTINCT name)
        FROM (SELECT regexp_extract(file_url, '/source=([^/]+)/year=', 1) AS source, {PARTITION_DATE} AS day,
                     unnest({ROW_NAMES}) AS name FROM dns_records)
        WHERE source <> '' AND day IS NOT NULL AND name IS NOT NULL GROUP BY CUBE (source, day)"""
    )
    exact_counts = {row[:3]: row[3] for row in exact.fetchall()}
    approx_counts = {
        row[:3]: row[3]
        for row in to_sorted_tuples(estimates.approx_domain_counts(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    valid_filter = "worker_id IS NOT NULL AND isfinite(rtt) AND rtt >= 0"
    rtts_sql = f"SELECT worker_id, list(rtt ORDER BY rtt) FROM dns_records WHERE {valid_filter} GROUP BY 1"
    rtts = dict(connect(folder).sql(rtts_sql).fetchall())
    rows = to_sorted_tuples(estimates.approx_rtt_quantiles(spark, folder))
    assert {worker: count for worker, count, *_ in rows} == {
        worker: len(values) for worker, values in rtts.items()
    }
    for worker, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            lower_rank = bisect_left(rtts[worker], value)
            upper_rank = bisect_right(rtts[worker], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def test_heavy_hitters_include_all_frequent_hosts_and_exclude_rare_hosts(spark, folder):
    rows = to_sorted_tuples(estimates.approx_heavy_hosts(spark, folder))
    for column in estimates.HOST_COLUMNS:
        hosts_sql = f"SELECT {canonical_name_sql(column)} AS host, count(*) FROM dns_records WHERE host IS NOT NULL GROUP BY 1"
        exact_counts = dict(connect(folder).sql(hosts_sql).fetchall())
        total = sum(exact_counts.values())
        heavy_hitters = {
            host: (estimate, column_total)
            for name, host, estimate, column_total in rows
            if name == column
        }
        assert {
            host for host, count in exact_counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for host, (estimate, column_total) in heavy_hitters.items():
            assert (
                exact_counts[host]
                >= 0.005 * total
                >= abs(estimate - exact_counts[host])
                and column_total == total
            )
