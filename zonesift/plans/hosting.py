"""IP address and network analysis: validation, geolocation and IP-to-domain mappings."""

from collections.abc import Sequence
from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    reverse,
    right,
    sequence,
    shiftleft,
    shiftright,
    split,
    split_part,
    struct,
    timestamp_millis,
    transform,
    when,
)

from zonesift.functions.expressions import IPV4_PATTERN, canonical, utc_date
from zonesift.operators.names import NAME_COLUMNS, explode_names
from zonesift.operators.sizes import checkpointed, measure_size
from zonesift.operators.skew import skew_join, with_group_size
from zonesift.plans.detection import RuleTables, find_high_risk_pairs
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir
from zonesift.sources.measurements import read_measurements

# Address ranges that are not publicly routable: the three private blocks, loopback and link-local.
PRIVATE_RANGES = (
    "10.0.0.0/8",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "127.0.0.0/8",
    "169.254.0.0/16",
)
LAST_ADDRESS = 2**32 - 1
INVALID_ADDRESS = "Invalid IP address format"

LOCATION_COLUMNS = (
    "country",
    "country_code",
    "region_name",
    "city",
    "latitude",
    "longitude",
    "time_zone",
    "org",
    "asn",
)

# Ranges are indexed in grids with cells of 2**8, 2**16, 2**24 or 2**32 addresses. Each range uses the finest grid in
# which it spans few cells. This bounds both the replication of wide ranges and the number of disjoint ranges per cell.
CELL_BITS = (8, 16, 24, 32)
MAX_CELLS_PER_RANGE = 16


# IP address parsing and enrichment


def parse_dotted_quad(text: Column) -> Column:
    """Parse a strict dotted-quad IPv4 address into an unsigned integer, or null if invalid."""
    octets = (
        split_part(text, lit("."), lit(position)).try_cast("long")
        for position in (1, 2, 3, 4)
    )
    ip_number = sum(
        shiftleft(octet, bits) for octet, bits in zip(octets, (24, 16, 8, 0))
    )
    return when(text.rlike(IPV4_PATTERN), ip_number)


def parse_ipv4_address(text: Column) -> Column:
    """Parse an IPv4 address in any notation that resolvers accept into an unsigned integer, or null if invalid.

    An address has one to four parts, each decimal, octal (``017``) or hexadecimal (``0xf``). Each part is one byte
    except the last, which fills the remaining bytes: ``127.1`` is ``127.0.0.1``.
    """
    last_index = length(text) - length(replace(text, lit(".")))

    def parse_weighted_part(part: Column, index: Column) -> Column:
        digits = (
            when(part.rlike(r"\A[1-9][0-9]{0,9}\z"), part)
            .when(part.rlike(r"\A0+[0-7]{0,11}\z"), conv(right(part, lit(11)), 8, 10))
            .when(
                part.rlike(r"\A0[xX]0*[0-9a-fA-F]{1,8}\z"),
                conv(regexp_extract(part, "[^xX]{1,8}$", 0), 16, 10),
            )
        )
        value = digits.cast("long")
        is_last = index == last_index
        limit = when(is_last, F.pow(lit(256), 4 - index)).otherwise(256)
        weight = when(is_last, 1).otherwise(F.pow(lit(256), 3 - index)).cast("long")
        return when((index < 4) & (value < limit), value * weight)

    weighted_parts = transform(split(text, r"\."), parse_weighted_part)
    return aggregate(weighted_parts, lit(0).cast("long"), lambda acc, x: acc + x)


def private_range(ip_number: Column) -> Column:
    """Return the CIDR block in :data:`PRIVATE_RANGES` that contains the address, or null if it is public."""
    blocks = map(IPv4Network, PRIVATE_RANGES)
    return coalesce(
        *(
            when(ip_number.between(int(block[0]), int(block[-1])), str(block))
            for block in blocks
        )
    )


def reverse_name(ip_number: Column) -> Column:
    """Return the ``in-addr.arpa`` name of the address's PTR record."""
    reversed_octets = (
        shiftright(ip_number, bits).bitwiseAND(255).cast("string")
        for bits in (0, 8, 16, 24)
    )
    return when(
        ip_number.isNotNull(), concat_ws(".", *reversed_octets, lit("in-addr.arpa"))
    )


def with_location(
    addresses: DataFrame, ranges: DataFrame, columns: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Enrich each distinct row with ``columns`` from the narrowest range containing its ``ip_number``, or nulls.

    The range join runs as an equi-join on grid cells. Ties on range width are broken by the lowest ``range_id``.
    """
    clamped_start = greatest("range_start", lit(0))
    clamped_end = least("range_end", lit(LAST_ADDRESS))
    candidate_grids = []
    for bits in CELL_BITS:
        first_cell = shiftright(clamped_start, bits)
        last_cell = shiftright(clamped_end, bits)
        grid = struct(
            lit(bits).alias("bits"),
            first_cell.alias("first_cell"),
            last_cell.alias("last_cell"),
        )
        candidate_grids.append(when(last_cell - first_cell < MAX_CELLS_PER_RANGE, grid))
    width = col("range_end").cast("decimal(20, 0)") - col("range_start")
    range_cells = (
        ranges.where(
            (col("range_start") <= col("range_end")) & (clamped_start <= clamped_end)
        )
        .withColumn("grid", coalesce(*candidate_grids))
        .select(
            "range_start",
            "range_end",
            struct(width.alias("width"), "range_id", *columns).alias("place"),
            "grid.bits",
            explode(sequence("grid.first_cell", "grid.last_cell")).alias("cell"),
        )
    )

    address_cells = [
        struct(lit(bits).alias("bits"), shiftright("ip_number", bits).alias("cell"))
        for bits in CELL_BITS
    ]
    candidates = skew_join(
        addresses.select("*", inline(array(*address_cells))),
        range_cells,
        ["bits", "cell"],
        "left",
        salt_by=struct(*addresses.columns),
        table_size=measure_size(ranges).wider(2) * MAX_CELLS_PER_RANGE,
    )
    in_range = col("ip_number").between(col("range_start"), col("range_end"))
    return (
        # Always keep the coarsest grid's row to preserve addresses with no matching range.
        candidates.where(in_range | (col("bits") == CELL_BITS[-1]))
        .groupBy(*addresses.columns)
        .agg(F.min(when(in_range, col("place"))).alias("place"))
        .select(*addresses.columns, *(f"place.{column}" for column in columns))
    )


def build_address_report(
    addresses: DataFrame, ranges: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the classification, geolocation and reverse DNS hostname of each distinct non-empty ``ip``.

    Values that are not valid IPv4 addresses, including IPv6 addresses, get an ``error`` and no enrichment.
    """
    ip, ip_number = col("ip"), col("ip_number")
    parsed_addresses = (
        addresses.where(ip != "")
        .select(ip)
        .distinct()
        .withColumn("ip_number", parse_ipv4_address(ip))
    )
    hostnames = (
        records.where(col("ptr_name").isNotNull())
        .groupBy(canonical("query_name").alias("reverse_name"))
        .agg(F.min(canonical("ptr_name")).alias("hostname"))
    )
    is_valid = ip_number.isNotNull()
    return (
        with_location(parsed_addresses, ranges)
        # Avoid null-key skew by giving each invalid address a unique join key that matches no canonical name.
        .withColumn(
            "reverse_name", coalesce(reverse_name(ip_number), concat(ip, lit(".")))
        )
        .join(hostnames.hint("merge"), "reverse_name", "left")
        .select(
            "ip",
            is_valid.alias("is_valid"),
            when(~is_valid, INVALID_ADDRESS).alias("error"),
            when(is_valid, "IPv4").alias("ip_type"),
            "ip_number",
            when(is_valid, private_range(ip_number).isNotNull()).alias("is_private"),
            *LOCATION_COLUMNS,
            "hostname",
        )
    )


def ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measured IP address with its validity, geolocation and reverse DNS hostname."""
    columns = ["query_name", "ip4_address", "ip6_address", "ptr_name"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)
    ranges = spark.read.schema(schemas.GEO_RANGES).parquet(
        f"{data_dir}/geo_ranges.parquet"
    )
    addresses = records.select(explode(array("ip4_address", "ip6_address")).alias("ip"))
    return build_address_report(addresses, ranges, records)


def reverse_dns_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each PTR hostname resolves back to its IP address, resolves elsewhere, or was never resolved."""
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark,
        f"{data_dir}/dns_records.parquet",
        ["query_name", "ip4_address", "ptr_name"],
    )

    a_records, size = checkpointed(
        records.where(col("ip4_address").isNotNull())
        .select(
            canonical("query_name").alias("hostname"), col("ip4_address").alias("ip")
        )
        .distinct()
    )
    addresses = (
        a_records.where(col("ip").rlike(IPV4_PATTERN))
        .select("ip")
        .distinct()
        .withColumn(
            "reverse_name",
            concat_ws(".", reverse(split("ip", r"\.")), lit("in-addr.arpa")),
        )
    )
    ptr_records = (
        records.where(col("ptr_name").isNotNull())
        .select(
            canonical("query_name").alias("reverse_name"),
            canonical("ptr_name").alias("hostname"),
        )
        .dropna()
        .distinct()
    )
    resolved_hosts = (
        a_records.select("hostname").distinct().withColumn("is_resolved", lit(True))
    )

    mappings = skew_join(
        ptr_records,
        addresses,
        ["reverse_name"],
        salt_by="hostname",
        table_size=size.wider(2),
    )
    mappings = skew_join(
        mappings, resolved_hosts, ["hostname"], "left", salt_by="ip", table_size=size
    )
    mappings = mappings.join(
        a_records.withColumn("leads_back", lit(True)).hint("merge"),
        ["hostname", "ip"],
        "left",
    )
    outcome = (
        when(col("leads_back"), "confirmed")
        .when(col("is_resolved"), "mismatch")
        .otherwise("unmeasured")
    )
    return mappings.select("ip", "hostname", outcome.alias("outcome"))


# Domain-to-IP mappings


def private_address_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that resolve to private, loopback or link-local IPs and flag those that also have a public IP."""
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name", "ip4_address"]
    )

    domain_ips = (
        records.select(
            canonical("query_name").alias("domain"), col("ip4_address").alias("ip")
        )
        .where(col("ip").rlike(IPV4_PATTERN) & col("domain").isNotNull())
        .distinct()
        .withColumn("ip_number", parse_dotted_quad(col("ip")))
        .select("domain", "ip", private_range(col("ip_number")).alias("private_range"))
        .checkpoint()
    )
    is_public = col("private_range").isNull()
    private_ips = domain_ips.where(~is_public)
    exposed_domains = (
        domain_ips.groupBy("domain")
        .agg(
            bool_or(is_public).alias("also_public"),
            bool_or(~is_public).alias("is_exposed"),
        )
        .where(col("is_exposed"))
        .drop("is_exposed")
    )
    return skew_join(
        private_ips,
        exposed_domains,
        ["domain"],
        salt_by="ip",
        table_size=measure_size(private_ips),
    )


def connected_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IP-to-domain reverse index with first and last seen timestamps and the domain count per IP."""
    ensure_checkpoint_dir(spark)
    columns = ["query_name", "ip4_address", "ip6_address", "timestamp_ms"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)

    domain_ips = (
        records.where((col("ip4_address") != "") | (col("ip6_address") != ""))
        .withColumn("domain", canonical("query_name"))
        .select(
            "domain",
            "timestamp_ms",
            explode(array("ip4_address", "ip6_address")).alias("ip"),
        )
        .where((col("ip") != "") & col("domain").isNotNull())
        .groupBy("ip", "domain")
        .agg(
            timestamp_millis(F.min("timestamp_ms")).alias("first_seen"),
            timestamp_millis(F.max("timestamp_ms")).alias("last_seen"),
        )
        .checkpoint()
    )
    return with_group_size(domain_ips, "ip", "names_on_ip", salt_by="domain")


def hosting_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct IP addresses and domains per network, per country and overall."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", ["query_name", "ip4_address"]
    )
    ranges = spark.read.schema(schemas.GEO_RANGES).parquet(
        f"{data_dir}/geo_ranges.parquet"
    )

    domain_ips = (
        records.select(canonical("query_name").alias("domain"), "ip4_address")
        .where(col("ip4_address").rlike(IPV4_PATTERN) & col("domain").isNotNull())
        .distinct()
        .select("domain", parse_dotted_quad(col("ip4_address")).alias("ip_number"))
    )
    totals = (
        with_location(domain_ips, ranges, ["country_code", "asn"])
        # A rollup of empty input has no grand total row, so add an all-null row that does not affect the counts.
        .unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
        .fillna("unknown", ["country_code", "asn"])
        .rollup("country_code", "asn")
        .agg(
            count_distinct("ip_number").alias("address_count"),
            count_distinct("domain").alias("domain_count"),
        )
    )
    is_grand_total = col("country_code").isNull()
    level = (
        when(is_grand_total, "all")
        .when(col("asn").isNull(), "country")
        .otherwise("network")
    )
    return totals.where(is_grand_total | (col("address_count") > 0)).select(
        level.alias("level"), "*"
    )


def network_abuse_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of domains that are high-risk lookalikes for each hosting network (ASN)."""
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", [*NAME_COLUMNS, "asn"]
    )
    config_lists = spark.read.schema(schemas.CONFIG_LISTS).parquet(
        f"{data_dir}/config_lists.parquet"
    )
    char_pairs = spark.read.schema(schemas.CHAR_PAIRS).parquet(
        f"{data_dir}/char_pairs.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    pairs = find_high_risk_pairs(
        explode_names(records).distinct(),
        RuleTables(config_lists, char_pairs, suffix_rules),
    )
    risky_domains = (
        pairs.select(canonical("suspect").alias("domain"), lit(True).alias("is_risky"))
        .distinct()
        .checkpoint()
    )
    domain_asns = (
        records.select(canonical("query_name").alias("domain"), "asn")
        .where(col("asn").isNotNull() & col("domain").isNotNull())
        .distinct()
    )
    return (
        skew_join(
            domain_asns,
            risky_domains,
            ["domain"],
            "left",
            salt_by="asn",
            table_size=measure_size(risky_domains),
        )
        .groupBy("asn")
        .agg(
            count("*").alias("domain_count"), count("is_risky").alias("high_risk_count")
        )
        .withColumn("high_risk_share", col("high_risk_count") / col("domain_count"))
    )


def address_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast-flux indicators per domain: distinct IP, network and country counts, and how often IPs change.

    Daily IP sets are compared without collecting them. A set is unchanged if it has the same size as on the previous
    observed day and every IP in it was last seen on that day.
    """
    ensure_checkpoint_dir(spark)
    columns = [
        "query_name",
        "ip4_address",
        "asn",
        "country",
        "response_ttl",
        "timestamp_ms",
    ]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)

    observations = (
        records.withColumns(
            {"domain": canonical("query_name"), "day": utc_date(col("timestamp_ms"))}
        )
        .where(
            (col("ip4_address") != "")
            & col("timestamp_ms").isNotNull()
            & col("domain").isNotNull()
        )
        .groupBy("domain", "ip4_address", "day", "asn", "country")
        .agg(
            F.min(when(col("response_ttl") >= 0, col("response_ttl"))).alias("min_ttl")
        )
        .checkpoint()
    )
    hosting_stats = observations.groupBy("domain").agg(
        count_distinct("asn").alias("network_count"),
        count_distinct("country").alias("country_count"),
        F.min("min_ttl").alias("min_ttl"),
    )

    # Both windows have one row per day, so their partition sizes are bounded by the number of days.
    previous_seen_day = lag("day").over(
        Window.partitionBy("domain", "ip4_address").orderBy("day")
    )
    daily_stats = (
        observations.select("domain", "ip4_address", "day")
        .distinct()
        .withColumn("last_visit", previous_seen_day)
        .groupBy("domain", "day")
        .agg(
            count("*").alias("addresses"),
            count_if(col("last_visit").isNull()).alias("new_addresses"),
            F.min("last_visit").alias("oldest_visit"),
        )
        .withColumn(
            "before",
            lag(struct("day", "addresses")).over(
                Window.partitionBy("domain").orderBy("day")
            ),
        )
    )
    ip_set_changed = (
        (col("new_addresses") > 0)
        | (col("addresses") != col("before.addresses"))
        | (col("oldest_visit") < col("before.day"))
    )
    churn_stats = daily_stats.groupBy("domain").agg(
        F.sum("new_addresses").alias("address_count"),
        count("*").alias("days_seen"),
        count_if(col("before").isNotNull() & ip_set_changed).alias("change_days"),
    )
    return (
        churn_stats.where(col("address_count") >= 2)
        .join(hosting_stats.hint("merge"), "domain")
        .select(
            "domain",
            "address_count",
            "network_count",
            "country_count",
            "min_ttl",
            "days_seen",
            "change_days",
        )
    )
