"""Graph analyses that reveal common operators: domains linked by shared IP addresses, and CNAME chains.

A single hot IP may host a third of all domains, so no job here enumerates all domain pairs on an IP.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from zonesift.functions.expressions import canonical
from zonesift.operators.chunking import ROWS_PER_TASK
from zonesift.operators.components import connected_components
from zonesift.operators.sizes import (
    SLOT_BYTES,
    Size,
    checkpointed,
    build_size_aggregates,
    measure_size,
)
from zonesift.operators.skew import NARROW_ROW_BYTES, skew_join, with_group_size
from zonesift.plans.reports import get_latest_verdicts
from zonesift.sources import schemas
from zonesift.sources.files import ensure_checkpoint_dir, make_scratch_path
from zonesift.sources.measurements import read_measurements

PROPAGATION_STEPS = 10
RISK_DAMPING = 0.85
# Maximum number of IPs collected into an array per domain. Domains with more are joined with one row per IP.
MAX_LISTED_ADDRESSES = 64
HOSTING_COLUMNS = ("query_name", "ip4_address", "ip_prefix")
# Number of 64-bit words per bitmap. Each is a column, so building and merging bitmaps stays in generated code.
BITMAP_WORDS = 16
COUNT_COLUMNS = ("names", "phishing", "unreviewed")


def get_routed_addresses(records: DataFrame) -> DataFrame:
    """Return the distinct ``(domain, ip)`` pairs for IPv4 addresses in a routed prefix."""
    return (
        records.where(col("ip4_address").isNotNull() & col("ip_prefix").isNotNull())
        .select(canonical("query_name").alias("domain"), col("ip4_address").alias("ip"))
        .where(col("domain").isNotNull())
        .distinct()
    )


# Neighbours of confirmed phishing domains


def _weighted_counts() -> list[Column]:
    """Build the aggregates for :data:`COUNT_COLUMNS`, counting each row as ``weight`` domains."""
    weight = col("weight")
    return [
        F.sum(weight).alias("names"),
        F.sum(when(col("is_phishing"), weight).otherwise(0)).alias("phishing"),
        F.sum(when(col("is_phishing").isNull(), weight).otherwise(0)).alias(
            "unreviewed"
        ),
    ]


def _count_low_degree_neighbours(
    edges: DataFrame, size: Size, ip_pairs_size: Size
) -> DataFrame:
    """Count neighbours per phishing domain and IP, attributing each neighbour to the largest IP the two share.

    IPs are ranked by domain count. On a given IP, attribution depends only on which of a domain's other IPs are larger
    (``busier``), so domains with the same list are grouped. The larger an IP, the fewer IPs outrank it and the fewer
    groups it has.
    """
    ip_counts = edges.groupBy("ip").agg(*_weighted_counts())
    ips_by_count_desc = sort_array(
        collect_list(struct("names", "ip", "phishing", "unreviewed")), asc=False
    )
    ranked_edges = (
        skew_join(edges, ip_counts, ["ip"], salt_by="domain", table_size=size)
        .groupBy("domain", "is_phishing", "address_count", "weight")
        .agg(ips_by_count_desc.alias("homes"))
        .select("*", posexplode("homes").alias("place", "home"))
        .withColumn("busier", F.slice("homes.ip", 1, "place"))
        .select("domain", "is_phishing", "address_count", "weight", "home.*", "busier")
        .checkpoint()
    )
    overlap_counts = _count_overlap_at_larger_addresses(ranked_edges)
    phishing_edges = ranked_edges.where(col("is_phishing"))
    with_overlap = skew_join(
        phishing_edges,
        overlap_counts,
        ["ip", "busier"],
        "left",
        salt_by="domain",
        table_size=ip_pairs_size,
    )
    net_counts = [
        (col(column) - zeroifnull(f"repeated_{column}")).alias(column)
        for column in COUNT_COLUMNS
    ]
    return with_overlap.select("domain", "address_count", *net_counts)


def _count_overlap_at_larger_addresses(ranked_edges: DataFrame) -> DataFrame:
    """For each phishing group on an IP, count the domains on that IP that also share a larger IP with the group.

    In an IP pool nearly all groups overlap, so bitmaps are used instead of a pairwise join. Each group sets bits in the
    bitmaps of its larger IPs, and its overlap is the popcount of their union. One joined row thus covers up to 1,024
    groups. A group's domain count is split into base-32 digits, with one weighted bit per unit of each digit, so even a
    large group needs few bits.
    """
    # Salt the row-number window so that no single task sorts all the groups of a hot IP.
    salt = pmod(xxhash64("busier"), ceil(col("names") / ROWS_PER_TASK)).alias("lane")
    weights_sql = "transform(sequence(0, 55, 5), place -> array_repeat(shiftleft(1L, place), int((weight >> place) & 31)))"
    bitmap_keys = ("lane", "is_phishing", "weight")
    groups = (
        ranked_edges.where(F.size("busier") > 0)
        .groupBy("ip", "busier", salt, "is_phishing")
        .agg(F.sum("weight").alias("weight"))
    )
    bit_positions = (
        groups.withColumn("weight", explode(flatten(F.expr(weights_sql))))
        .withColumn(
            "number",
            row_number().over(Window.partitionBy("ip", *bitmap_keys).orderBy("busier"))
            - 1,
        )
        .withColumn("second_ip", explode("busier"))
    )
    words = {
        f"word_{word}": F.expr(
            f"bit_or(if(number div 64 % {BITMAP_WORDS} = {word}, shiftleft(1L, number % 64), 0L))"
        )
        for word in range(BITMAP_WORDS)
    }
    block = F.expr(f"number div {64 * BITMAP_WORDS}").alias("block")
    bitmaps, size = checkpointed(
        bit_positions.groupBy("ip", "second_ip", *bitmap_keys, block).agg(
            *(expr.alias(word) for word, expr in words.items())
        )
    )
    phishing_groups = groups.where(col("is_phishing")).select(
        "ip", "busier", explode("busier").alias("second_ip")
    )
    popcount = F.expr(" + ".join(f"bit_count(bit_or({word}))" for word in words))
    return (
        skew_join(
            phishing_groups,
            bitmaps,
            ["ip", "second_ip"],
            salt_by="busier",
            table_size=size,
        )
        .groupBy("ip", "busier", *bitmap_keys, "block")
        .agg(popcount.alias("members"))
        .withColumn("weight", col("weight") * col("members"))
        .groupBy("ip", "busier")
        .agg(*_weighted_counts())
        .withColumnsRenamed({column: f"repeated_{column}" for column in COUNT_COLUMNS})
    )


def _count_high_degree_neighbours(
    edges: DataFrame, is_high_degree: Column, size: Size
) -> DataFrame:
    """Count neighbours per phishing domain where either side is one of the rare domains with very many IPs.

    Most domains on a hot IP have no other IP and cannot be double-counted, so per-IP counts suffice for them. Only
    multi-IP domains are paired with the high-degree ones, and the pairs are deduplicated to count each neighbour once.
    """
    is_single_ip = col("address_count") == 1
    phishing_edges = edges.where(col("is_phishing")).drop("is_phishing", "weight")
    high_degree_phishing = phishing_edges.where(is_high_degree)

    single_ip_counts = edges.where(is_single_ip).groupBy("ip").agg(*_weighted_counts())
    high_degree_counts = (
        edges.where(is_high_degree).groupBy("ip").agg(*_weighted_counts())
    )
    to_single_ip = skew_join(
        high_degree_phishing,
        single_ip_counts,
        ["ip"],
        salt_by="domain",
        table_size=size,
    )
    from_single_ip = skew_join(
        phishing_edges.where(is_single_ip),
        high_degree_counts,
        ["ip"],
        salt_by="domain",
        table_size=size,
    )

    neighbours = edges.withColumnRenamed("domain", "neighbour")
    multi_ip_neighbours = neighbours.where(~is_single_ip).drop("address_count")
    high_degree_neighbours = neighbours.where(is_high_degree).drop("address_count")
    from_high_degree = skew_join(
        multi_ip_neighbours,
        high_degree_phishing,
        ["ip"],
        salt_by="neighbour",
        table_size=size,
    )
    to_high_degree = skew_join(
        phishing_edges.where(~is_single_ip),
        high_degree_neighbours,
        ["ip"],
        salt_by="domain",
        table_size=size,
    )
    pairs = from_high_degree.unionByName(to_high_degree).drop("ip").distinct()
    return (
        pairs.groupBy("domain", "address_count")
        .agg(*_weighted_counts())
        .unionByName(to_single_ip.drop("ip"))
        .unionByName(from_single_ip.drop("ip"))
    )


def count_phishing_neighbours(
    domain_ips: DataFrame, verdicts: DataFrame, max_listed: int = MAX_LISTED_ADDRESSES
) -> DataFrame:
    """Count each confirmed phishing domain's IPs and the other domains on them (total, phishing and unreviewed).

    ``domain_ips`` holds distinct ``(domain, ip)`` pairs and ``verdicts`` one ``is_phishing`` per ``domain``. Domain
    counts are summed over each domain's IPs, then double-counted neighbours are subtracted.

    Domains with the same IPs and verdict, as in a fast-flux pool, have the same neighbours and are collapsed into one
    weighted representative. IP sets are compared by a 128-bit digest to avoid collecting them.
    """
    ensure_checkpoint_dir(domain_ips.sparkSession)
    verdicts = verdicts.select("domain", "is_phishing")
    domain_ips = domain_ips.checkpoint()
    digest = struct(
        *(bit_xor(xxhash64(lit(half), "ip")).alias(half) for half in ("high", "low"))
    )
    domains = (
        domain_ips.groupBy("domain")
        .agg(F.count("*").alias("address_count"), digest.alias("addresses"))
        .join(verdicts.hint("merge"), "domain", "full")
        .checkpoint()
    )
    representatives, representatives_size = checkpointed(
        domains.where(col("addresses").isNotNull())
        .groupBy("addresses", "address_count", "is_phishing")
        .agg(F.min("domain").alias("domain"), F.count("*").alias("weight"))
    )
    edges = skew_join(
        domain_ips,
        representatives.drop("addresses"),
        ["domain"],
        salt_by="ip",
        table_size=representatives_size,
    )
    edges = edges.checkpoint()

    is_high_degree = col("address_count") > max_listed
    # Size estimate: each pair of a domain's IPs yields a row with a few numbers and an array of at most all its IPs.
    other_ip_count = when(~is_high_degree, col("address_count") - 1).otherwise(0)
    pair_bytes = other_ip_count * (
        col("address_count") * (octet_length("ip") + SLOT_BYTES) + NARROW_ROW_BYTES
    )
    stats_exprs = (
        count_if(is_high_degree),
        zeroifnull(F.sum(other_ip_count)),
        zeroifnull(F.sum(pair_bytes)),
    )
    high_degree_count, ordered_pair_count, list_bytes, *size = edges.agg(
        *stats_exprs, *build_size_aggregates(edges)
    ).first()
    counts = _count_low_degree_neighbours(
        edges.where(~is_high_degree),
        Size(*size),
        Size(ordered_pair_count // 2, list_bytes),
    )
    if high_degree_count:
        counts = counts.unionByName(
            _count_high_degree_neighbours(edges, is_high_degree, Size(*size))
        )

    # Subtract the domain itself, which the counts include once.
    totals = counts.groupBy("domain", "address_count").agg(
        (F.sum("names") - 1).alias("related_count"),
        (F.sum("phishing") - 1).alias("related_phishing"),
        F.sum("unreviewed").alias("related_unreviewed"),
    )
    totals_by_digest = totals.join(
        representatives.select("domain", "addresses").hint("merge"), "domain"
    ).drop("domain")
    phishing_domains = domains.where(col("is_phishing")).select("domain", "addresses")
    enriched = skew_join(
        phishing_domains,
        totals_by_digest,
        ["addresses"],
        "left",
        salt_by="domain",
        table_size=representatives_size,
    )
    return enriched.drop("addresses").fillna(0)


def related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains that share an IP with each confirmed phishing domain (total, phishing and unreviewed)."""
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", HOSTING_COLUMNS
    )
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )
    return count_phishing_neighbours(
        get_routed_addresses(records), get_latest_verdicts(verdicts)
    )


# Clustering and risk propagation


def infrastructure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into connected components over shared IPs, labelling each cluster with its minimum domain.

    The graph is bipartite, so it has one edge per ``(domain, ip)`` pair regardless of how many domains share an IP.
    """
    ensure_checkpoint_dir(spark)
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", HOSTING_COLUMNS
    )

    edges = get_routed_addresses(records).select(
        concat(lit("a"), "ip").alias("a"), concat(lit("n"), "domain").alias("b")
    )
    node_domain = when(col("node").startswith("n"), substr("node", lit(2)))
    nodes = (
        connected_components(edges)
        .select("component", node_domain.alias("domain"))
        .checkpoint()
    )
    clusters = nodes.groupBy("component").agg(
        F.min("domain").alias("cluster"),
        F.count("domain").alias("cluster_names"),
        count_if(col("domain").isNull()).alias("cluster_addresses"),
    )
    domains = nodes.where(col("domain").isNotNull())
    sizes = clusters.withColumn("count", col("cluster_names"))
    labelled = skew_join(
        domains,
        clusters,
        ["component"],
        salt_by="domain",
        table_rows=nodes.count(),
        key_counts=sizes,
    )
    return labelled.drop("component")


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each domain by propagating risk from confirmed phishing domains through shared IPs.

    In each iteration an IP gets the mean risk of its domains, so one phishing domain among thousands has little effect.
    Each unconfirmed domain then gets the damped mean risk of its IPs, while confirmed domains stay at 1.

    Most domains have a single IP and only feed its own damped risk back to it, so they are pre-aggregated into a count
    per IP. Only multi-IP domains take part in the iterations, and only once their risk is nonzero.
    """
    records = read_measurements(
        spark, f"{data_dir}/dns_records.parquet", HOSTING_COLUMNS
    )
    verdicts = spark.read.schema(schemas.DOMAIN_VERDICTS).parquet(
        f"{data_dir}/domain_verdicts.parquet"
    )
    scratch_dir = make_scratch_path(spark, "risk")

    is_confirmed = col("is_confirmed")
    ip_count = col("homes")
    ip_risk = col("value")
    confirmed = get_latest_verdicts(verdicts).select(
        "domain", col("is_phishing").alias("is_confirmed")
    )
    domain_ips = with_group_size(
        get_routed_addresses(records), "domain", "homes", salt_by="ip"
    )
    confirmed = confirmed.where(is_confirmed)
    edges = (
        skew_join(
            domain_ips,
            confirmed,
            ["domain"],
            "left",
            salt_by="ip",
            table_size=measure_size(verdicts),
        )
        .fillna(False, ["is_confirmed"])
        .checkpoint()
    )
    multi_ip_edges, multi_ip_size = checkpointed(
        edges.where((ip_count > 1) & ~is_confirmed)
    )
    addresses, address_size = checkpointed(
        edges.groupBy("ip")
        .agg(
            F.count("*").alias("names"),
            count_if(is_confirmed).alias("confirmed"),
            count_if((ip_count == 1) & ~is_confirmed).alias("echoes"),
        )
        .withColumn("value", col("confirmed") / col("names"))
    )

    propagated_risk = RISK_DAMPING * F.sum(ip_risk / ip_count)
    total_risk = (
        col("confirmed")
        + RISK_DAMPING * col("echoes") * ip_risk
        + zeroifnull("carried")
    )
    for step in range(1, PROPAGATION_STEPS):
        active_edges = skew_join(
            multi_ip_edges,
            addresses.where(ip_risk > 0),
            ["ip"],
            salt_by="domain",
            table_size=address_size,
        )
        domain_risks = active_edges.groupBy("domain").agg(propagated_risk.alias("risk"))
        contributions = (
            skew_join(
                multi_ip_edges,
                domain_risks,
                ["domain"],
                salt_by="ip",
                table_size=multi_ip_size,
            )
            .groupBy("ip")
            .agg(F.sum("risk").alias("carried"))
        )
        updated = addresses.join(contributions.hint("merge"), "ip", "left").withColumn(
            "value", total_risk / col("names")
        )
        updated.drop("carried").write.parquet(f"{scratch_dir}/step-{step}")
        addresses = spark.read.schema(addresses.schema).parquet(
            f"{scratch_dir}/step-{step}"
        )

    return (
        skew_join(edges, addresses, ["ip"], salt_by="domain", table_size=address_size)
        .groupBy("domain", "is_confirmed")
        .agg(when(is_confirmed, 1.0).otherwise(propagated_risk).alias("risk"))
    )


# CNAME chain resolution


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each ``(alias, target)`` to its ``final_name`` and count the ``hops``; both are null if it hits a cycle.

    Uses pointer jumping: each iteration points every unresolved alias at its target's target, doubling the distance
    covered. Every unfinished acyclic chain resolves at least one alias per iteration, so once an iteration resolves
    none, all remaining aliases lead to a cycle.
    """
    spark = aliases.sparkSession
    scratch_dir = make_scratch_path(spark, "aliases")
    is_resolved = col("is_closed")
    chains = aliases.select(
        "alias",
        "target",
        lit(1).cast("long").alias("hops"),
        lit(False).alias("is_closed"),
    )
    prev_unresolved_count = None
    for step in count():
        chains.write.parquet(f"{scratch_dir}/step-{step}")
        chains = spark.read.schema(chains.schema).parquet(f"{scratch_dir}/step-{step}")
        unresolved_count, *size = chains.agg(
            count_if(~is_resolved), *build_size_aggregates(chains)
        ).first()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

        successors = chains.toDF("target", "next_target", "next_hops", "next_is_closed")
        joined = skew_join(
            chains.where(~is_resolved),
            successors,
            ["target"],
            "left",
            salt_by="alias",
            table_size=Size(*size),
        )
        extended = joined.select(
            "alias",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_is_closed", lit(True)).alias("is_closed"),
        )
        chains = chains.where(is_resolved).unionByName(extended)

    return chains.select(
        "alias",
        when(is_resolved, col("target")).alias("final_name"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )


def cname_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every alias to its final name and that name's IPs, flagging CNAME loops.

    Each alias uses the target of its latest CNAME record, with ties broken by the smallest target.
    """
    columns = ["response_name", "cname_name", "ip4_address", "timestamp_ms"]
    records = read_measurements(spark, f"{data_dir}/dns_records.parquet", columns)

    latest_first = struct(
        col("timestamp_ms").isNull(), bitwise_not("timestamp_ms"), "target"
    )
    aliases = (
        records.where(col("cname_name").isNotNull())
        .select(
            canonical("response_name").alias("alias"),
            canonical("cname_name").alias("target"),
            "timestamp_ms",
        )
        .dropna(subset=["alias", "target"])
        .groupBy("alias")
        .agg(min_by("target", latest_first).alias("target"))
    )
    resolved = resolve_aliases(aliases)

    addresses = (
        records.where(col("ip4_address").isNotNull())
        .select(canonical("response_name").alias("final_name"), "ip4_address")
        .distinct()
    )
    final_names = resolved.select("final_name").distinct()
    address_lists, size = checkpointed(
        skew_join(
            addresses,
            final_names,
            ["final_name"],
            salt_by="ip4_address",
            table_size=measure_size(resolved),
        )
        .groupBy("final_name")
        .agg(sort_array(collect_list("ip4_address")).alias("ip_addresses"))
    )
    is_loop = col("final_name").isNull()
    return skew_join(
        resolved,
        address_lists,
        ["final_name"],
        "left",
        salt_by="alias",
        table_size=size,
    ).select(
        "alias",
        "final_name",
        "hops",
        when(~is_loop, coalesce("ip_addresses", array())).alias("ip_addresses"),
        is_loop.alias("is_loop"),
    )
