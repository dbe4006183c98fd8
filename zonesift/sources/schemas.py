"""DDL schemas for the input tables, and related constants."""

from collections.abc import Collection

# DNS response codes for a successful query and a non-existent domain.
RCODE_NOERROR = 0
RCODE_NXDOMAIN = 3

# Partition directories in a measurement file's URL. The patterns have one capture group per partition value.
PARTITION_COLUMNS = ("source", "year", "month", "day")
DATE_PARTITION_PATTERN = "/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"
SOURCE_PARTITION_PATTERN = "/source=([^/]+)(?=/)"
SOURCE_DATE_PARTITION_PATTERN = SOURCE_PARTITION_PATTERN + DATE_PARTITION_PATTERN

ROW_KEY = ("file_url", "row_no")
# Maps table column names to raw column names for the three raw columns that clash with SQL keywords.
RAW_COLUMN_NAMES = {"timestamp_ms": "timestamp", "section_code": "section", "asn": "as"}


def _prefix_columns(prefix: str, columns: str) -> str:
    return ", ".join(f"{prefix}_{column}" for column in columns.split(", "))


_DS_FIELDS = "key_tag int, algorithm int, digest_type int, digest string"
_DNSKEY_FIELDS = (
    "flags int, protocol int, algorithm int, pk_rsa_n string, pk_rsa_e string, pk_rsa_bitsize int, "
    "pk_eccgost_x string, pk_eccgost_y string, pk_dsa_t string, pk_dsa_q string, pk_dsa_p string, "
    "pk_dsa_g string, pk_dsa_y string, pk_eddsa_a string, pk_wire string"
)
_NSEC3_HASH_FIELDS = "hash_algorithm int, flags int, iterations int, salt string"
_SOA_FIELDS = "mname string, rname string, serial bigint, refresh bigint, retry bigint, expire bigint, minimum bigint"
_RRSIG_FIELDS = (
    "type_covered string, algorithm int, labels int, original_ttl bigint, signature_inception bigint, "
    "signature_expiration bigint, key_tag int, signer_name string, signature string"
)

DNS_RECORDS = ", ".join(
    [
        "file_url string, row_no bigint",
        "query_type string, query_name string, response_type string, response_name string, response_ttl bigint",
        "timestamp_ms bigint, rtt float, worker_id int, status_code int, ad_flag smallint, section_code smallint",
        "ip4_address string, ip6_address string, country string, asn string, as_full string, ip_prefix string",
        "cname_name string, dname_name string, mx_address string, mx_preference int, ns_address string",
        "txt_text string",
        _prefix_columns("ds", _DS_FIELDS),
        _prefix_columns("dnskey", _DNSKEY_FIELDS),
        _prefix_columns("nsec", "next_domain_name string, owner_rrset_types string"),
        _prefix_columns(
            "nsec3",
            f"{_NSEC3_HASH_FIELDS}, next_domain_name_hash string, owner_rrset_types string",
        ),
        _prefix_columns("nsec3param", _NSEC3_HASH_FIELDS),
        "spf_text string",
        _prefix_columns("soa", _SOA_FIELDS),
        _prefix_columns("rrsig", _RRSIG_FIELDS),
        _prefix_columns("cds", _DS_FIELDS),
        _prefix_columns("cdnskey", _DNSKEY_FIELDS),
        _prefix_columns("caa", "flags int, tag string, value string"),
        _prefix_columns(
            "tlsa", "usage int, selector int, matchtype int, certdata string"
        ),
        "ptr_name string",
    ]
)

# Fields derived from the partition directories in a file's URL.
PARTITION_FIELDS = "source string, file_date date"

_OBSERVATION_FIELDS = "domain_name string, observed_at timestamp"
_ATTRIBUTE_PAIRS_TYPE = "array<struct<attr: string, val: string>>"

# Fields returned by WHOIS lookups, TLS handshakes, HTTP requests and geolocation lookups.
REGISTRATION_FIELDS = (
    "registrar string, creation_date array<timestamp>, expiration_date timestamp, updated_date timestamp, "
    "name_servers array<string>"
)
CERTIFICATE_FIELDS = (
    f"subject array<{_ATTRIBUTE_PAIRS_TYPE}>, issuer array<{_ATTRIBUTE_PAIRS_TYPE}>, cert_version int, serial_number string, "
    "not_before string, not_after string, san array<struct<kind: string, val: string>>"
)
# For oversized pages, ``body`` is truncated to the beginning and title, and ``omitted_chars`` counts what was dropped.
RESPONSE_FIELDS = (
    f"status_code int, headers {_ATTRIBUTE_PAIRS_TYPE}, history array<struct<url: string, status_code: int>>, "
    "final_url string, body string, omitted_chars bigint"
)
LOCATION_FIELDS = (
    "country string, country_code string, region_name string, city string, latitude double, longitude double, "
    "time_zone string, org string, asn string"
)

WHOIS_LOOKUPS = (
    f"lookup_id bigint, {_OBSERVATION_FIELDS}, {REGISTRATION_FIELDS}, error_text string"
)
TLS_PROBES = (
    f"probe_id bigint, {_OBSERVATION_FIELDS}, {CERTIFICATE_FIELDS}, error_text string"
)
HTTP_PROBES = f"probe_id bigint, {_OBSERVATION_FIELDS}, protocol string, {RESPONSE_FIELDS}, error_text string"
DOMAIN_VERDICTS = f"verdict_id bigint, {_OBSERVATION_FIELDS}, is_phishing boolean"

INDEX_PAGES = "url string, fetched_at timestamp, status_code int, html string"
RAW_FILES = "file_url string, fetched_at timestamp, content binary"
BRAND_PORTFOLIO = "owner_id bigint, domain_name string"
CONFIG_LISTS = "list_name string, entry string"
SUFFIX_RULES = "rule_text string, kind string"
CHAR_PAIRS = "kind string, original string, substitute string"
GEO_RANGES = f"range_id bigint, range_start bigint, range_end bigint, {LOCATION_FIELDS}"

# Schema of the JSON manifest that a chunk store writes for each file and format.
MANIFEST = (
    "source_url string, original_file string, format string, total_rows bigint, chunk_count bigint, "
    "chunk_paths array<string>, created_at string, chunksize bigint, columns array<string>, is_raw boolean, "
    "run_id string"
)
MANIFEST_NAMES = {"parquet": "manifest.json", "csv": "manifest-csv.json"}
# Manifest metadata as a table, partitioned by source and date.
MANIFEST_INDEX = (
    f"{PARTITION_FIELDS}, file_url string, folder string, format string, total_rows bigint, chunk_count bigint, "
    "chunksize bigint, columns array<string>, is_raw boolean, created_at string, run_id string"
)
# The directory that tracks started files and identifies a chunk store; the index directory; and the marker file inside
# the index directory indicating that no manifest predates the index.
BEGUN_FOLDER = "_begun"
INDEX_FOLDER = "_index"
INDEX_MARKER = "_complete"


def build_measurement_schema(
    columns: Collection[str] | None = None, with_place: bool = False
) -> str:
    """Build a DDL schema from some or all columns of :data:`DNS_RECORDS`, preserving their declared order.

    If ``with_place`` is true, the columns of :data:`PARTITION_FIELDS` are also available.
    """
    full_schema = f"{DNS_RECORDS}, {PARTITION_FIELDS}" if with_place else DNS_RECORDS
    fields = {field.split()[0]: field for field in full_schema.split(", ")}
    if unknown_columns := set(columns or ()) - set(fields):
        raise ValueError(f"Measurements have no columns {sorted(unknown_columns)}")
    return ", ".join(
        field for name, field in fields.items() if columns is None or name in columns
    )
