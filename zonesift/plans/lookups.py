"""Collect live DNS, WHOIS, TLS, HTTP and geolocation observations for a table of domains."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    explode_outer,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesift.functions.expressions import canonical
from zonesift.operators.names import with_suffix_parts
from zonesift.operators.skew import skew_join, get_task_count
from zonesift.plans.reports import Evidence
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir
from zonesift.sources.network import Network

# Lookups are I/O-bound, so each task runs several concurrently.
LOOKUPS_PER_TASK = 16
ANSWERS_PER_BATCH = 64


class Observations(NamedTuple):
    """One DataFrame per source. A failed lookup is a row with ``error_text`` set and does not affect other sources."""

    dns_answers: DataFrame
    whois_lookups: DataFrame
    tls_probes: DataFrame
    http_probes: DataFrame
    locations: DataFrame

    def as_evidence(self) -> Evidence:
        """Build the ``Evidence`` input for domain reports from these observations only."""
        ip = col("ip")
        is_ipv6 = col("ip").contains(":")
        record_type = when(is_ipv6, "AAAA").otherwise("A")
        records = self.dns_answers.withColumn("ip", explode_outer("ips")).select(
            col("domain_name").alias("query_name"),
            record_type.alias("query_type"),
            when(ip.isNotNull(), record_type).alias("response_type"),
            when(col("error_text").isNull(), schemas.RCODE_NOERROR).alias(
                "status_code"
            ),
            "error_text",
            when(~is_ipv6, ip).alias("ip4_address"),
            when(is_ipv6, ip).alias("ip6_address"),
        )
        return Evidence(records, self.whois_lookups, self.tls_probes, self.http_probes)

    def outcomes(self) -> DataFrame:
        """Return the ``domain``, ``source``, target (``asked``) and ``error_text``, if any, of each lookup."""
        domain = col("domain_name")
        targets = {
            "http_probes": concat_ws("://", "protocol", domain),
            "locations": col("ip"),
        }
        source_dfs = [
            df.select(domain, lit(source), targets.get(source, domain), "error_text")
            for source, df in self._asdict().items()
        ]
        return reduce(DataFrame.union, source_dfs).toDF(
            "domain", "source", "asked", "error_text"
        )


def _run_lookups(
    keys_df: DataFrame, lookup_fn: Callable[[str], dict], result_ddl: str
) -> DataFrame:
    """Call ``lookup_fn`` on each key in the single-column ``keys_df`` and add the columns defined by ``result_ddl``.

    Failures are recorded in ``error_text``. The result is checkpointed so that reusing it does not repeat the lookups.
    """
    (key_column,) = keys_df.columns
    schema = StructType.fromDDL(
        f"{key_column} string, observed_at timestamp, {result_ddl}, error_text string"
    )
    arrow_schema = to_arrow_schema(schema)

    def look_up_key(key: str) -> pa.RecordBatch:
        row = {key_column: key, "observed_at": datetime.now(timezone.utc)}
        try:
            return pa.RecordBatch.from_pylist([row | lookup_fn(key)], arrow_schema)
        except (
            OSError,
            HTTPException,
            ValueError,
            LookupError,
            pa.ArrowException,
        ) as error:
            return pa.RecordBatch.from_pylist(
                [row | {"error_text": str(error) or type(error).__name__}], arrow_schema
            )

    def look_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(LOOKUPS_PER_TASK) as pool:
            for batch in batches:
                for keys in batched(batch[key_column].to_pylist(), ANSWERS_PER_BATCH):
                    yield pa.concat_batches(list(pool.map(look_up_key, keys)))

    return (
        keys_df.repartition(get_task_count(keys_df.sparkSession))
        .mapInArrow(look_up_partition, schema)
        .checkpoint()
    )


def look_up(
    names: DataFrame, suffix_rules: DataFrame, network: Network, folder: str
) -> Observations:
    """Look up each ``domain`` in ``names`` and append the results to the ``<source>.parquet`` tables in ``folder``.

    Lookups are deduplicated: one WHOIS lookup per registered domain and one geolocation lookup per IP address. HTTP is
    only used as a fallback when HTTPS fails.
    """
    ensure_checkpoint_dir(names.sparkSession)
    names = (
        names.select(canonical("domain").alias("domain_name"))
        .dropna()
        .distinct()
        .checkpoint()
    )

    dns_answers = _run_lookups(
        names, lambda name: {"ips": network.addresses(name)}, "ips array<string>"
    )
    domain_ips = dns_answers.select("domain_name", explode("ips").alias("ip"))
    locations = _run_lookups(
        domain_ips.select("ip").distinct(), network.location, schemas.LOCATION_FIELDS
    )

    registered = col("registered_domain")
    whois_keys = with_suffix_parts(names, "domain_name", suffix_rules).select(
        "domain_name",
        when(registered != "", registered)
        .otherwise(col("domain_name"))
        .alias("registration"),
    )
    registrations = _run_lookups(
        whois_keys.select("registration").distinct(),
        network.registration,
        schemas.REGISTRATION_FIELDS,
    )
    whois_lookups = skew_join(
        whois_keys, registrations, ["registration"], salt_by="domain_name"
    ).drop("registration")

    certificates = _run_lookups(names, network.certificate, schemas.CERTIFICATE_FIELDS)

    https_df = _run_lookups(
        names, lambda name: network.page(f"https://{name}/"), schemas.RESPONSE_FIELDS
    )
    https_failures = https_df.where(col("error_text").isNotNull()).select("domain_name")
    http_df = _run_lookups(
        https_failures,
        lambda name: network.page(f"http://{name}/"),
        schemas.RESPONSE_FIELDS,
    )
    pages = https_df.withColumn("protocol", lit("https")).unionByName(
        http_df.withColumn("protocol", lit("http"))
    )

    observation_id = xxhash64("domain_name", "observed_at")
    observations = Observations(
        dns_answers=dns_answers,
        whois_lookups=whois_lookups.select(observation_id.alias("lookup_id"), "*"),
        tls_probes=certificates.select(observation_id.alias("probe_id"), "*"),
        http_probes=pages.select(observation_id.alias("probe_id"), "*"),
        locations=skew_join(domain_ips, locations, ["ip"], salt_by="domain_name"),
    )
    for source, df in observations._asdict().items():
        df.write.parquet(f"{folder}/{source}.parquet", mode="append")
    return observations
