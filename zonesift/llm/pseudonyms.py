"""Format-preserving pseudonymisation of PII in text, using only Column expressions.

Each valid value is ranked among all valid values of its type, and the rank is encoded as a pair ``(left, right)``
bounded by two moduli. A keyed Feistel network (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002)
permutes the pair, which is then unranked to give the pseudonym. For a given key, the mapping is deterministic and
collision-free across documents and runs, and needs no lookup table or shuffle.
"""

import datetime
import hashlib
import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    instr,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.zonesift.pseudonymSecret"
KEY_VARIABLE = "ZONESIFT_PSEUDONYM_SECRET"
FEISTEL_ROUNDS = 10

# Dates are permuted within the years 1900 to 2099, which span 17 * 4297 days.
MIN_DATE = datetime.date(1900, 1, 1)
DAY_MODULI = 17, 4297
MONTHS = "January February March April May June July August September October November December".split()
_MONTH = f"(?:{'|'.join(MONTHS)})"
_SHORT_MONTH = f"(?:{'|'.join(name[:3] for name in MONTHS)})"
# Supported date formats and their regexes. The first match takes precedence.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
    "dd-MMM-yyyy": rf"\d\d-{_SHORT_MONTH}-\d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
}

# IBAN length (ISO 13616) -> countries that use it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}

# Phone number length including the country code (E.164) -> country codes where nearly all numbers have that length.
PHONE_COUNTRIES = {
    10: "45 47 65",
    11: "7 27 31 33 34 40 41 48 61",
    12: "30 44 52 90 91 351 380 420 421",
}

EMAIL_LOCAL_PART = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?=[A-Za-z0-9-]{1,63}+\.[A-Za-z0-9])"
)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and return ``(doc_id, text, n_replaced, replaced)`` with PII pseudonymised.

    The key comes from the Spark config ``KEY_SETTING``, falling back to the environment variable ``KEY_VARIABLE``.
    There is no default.
    """
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymise(
        documents_df, key=spark.conf.get(KEY_SETTING, os.environ.get(KEY_VARIABLE))
    )


def pseudonymise(documents_df: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Return ``(doc_id, text, n_replaced, replaced)`` with PII pseudonymised, or restored if ``reverse`` is set.

    Supports card numbers that pass the Luhn check, IBANs with valid check digits, North American and international
    phone numbers, US social security numbers, IPv4 addresses, calendar dates and the local part of email addresses.
    Pseudonyms pass the same validation and preserve separators, as well as length unless the format is variable-length.
    Matches that fail validation are left unchanged. ``replaced`` lists the ``kind`` and ``pseudonym`` of each
    replacement in text order. A digest of the key appears in the query plan, so plans and event logs are as sensitive
    as the key itself.

    A date always round-trips to the same day. If its pseudonym matches two formats, as ``10/12/2021`` and
    ``3 May 2021`` do, it is restored in the longer one, and a day next to a month name loses its leading zero. In a
    longer run of four-digit groups, the leftmost valid card numbers are replaced; a pseudonym can make an earlier
    candidate valid by chance, in which case the run does not round-trip.

    Rows are processed independently, regardless of ``doc_id`` or length, and other columns are ignored. Null and empty
    texts pass through with no replacements. An empty input returns no rows.
    """
    if not key:
        raise ValueError(
            f"Pseudonyms need a secret key, for instance in {KEY_SETTING} or {KEY_VARIABLE}"
        )
    secret = lit(hashlib.sha256(key.encode()).hexdigest()[:32])
    # The first lookahead rejects most positions in one check. The other lookarounds prevent matches in longer numbers.
    pii_patterns = "|".join(
        [_DIGIT_GROUP_RUN, *(pii_type.shape for pii_type in PII_TYPES)]
    )
    number_pattern = rf"(?=[0-9A-Z+(])(?<![A-Za-z0-9_])(?:{pii_patterns})(?:(?![A-Za-z0-9_])|(?=T|(?:x|ext\.? ?)[0-9]))"
    email_or_number_pattern = f"{EMAIL_LOCAL_PART}|{number_pattern}"
    text = col("text").cast("string")
    has_at_sign = text.contains("@")
    matches_df = documents_df.select(
        "doc_id",
        text.alias("text"),
        when(has_at_sign, regexp_extract_all(text, lit(email_or_number_pattern), 0))
        .otherwise(regexp_extract_all(coalesce(text, lit("")), lit(number_pattern), 0))
        .alias("values"),
    )
    pseudonymised_df = matches_df.select(
        "doc_id",
        when(F.size("values") == 0, array("text"))
        .when(has_at_sign, split("text", email_or_number_pattern))
        .otherwise(split("text", number_pattern))
        .alias("gaps"),
        transform(
            "values",
            lambda value: transform(
                _split_match(value),
                lambda part: _pseudonymise_value(part, secret, reverse),
            ),
        ).alias("values"),
    )
    segments = zip_with(
        "gaps", "values", lambda gap, value: concat_ws("", gap, value["pseudonym"])
    )
    return pseudonymised_df.select(
        "doc_id",
        when(get("gaps", 0).isNotNull(), array_join(segments, "")).alias("text"),
        F.filter(flatten("values"), lambda value: value["kind"].isNotNull()).alias(
            "replaced"
        ),
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def _split_match(value: Column) -> Column:
    """Split a run of digit groups into non-overlapping valid card numbers and the text around them.

    Any other match is returned as a single-element array.
    """
    card_length = len("0000 0000 0000 0000")

    def is_card_start(start: Column) -> Column:
        digits = translate(substring(value, start, card_length), " -", "")
        return digits.rlike(f"^{_CARD_START}") & digits.endswith(
            _luhn_check_digit(substring(digits, 1, 15))
        )

    def add_card_boundaries(boundaries: Column, start: Column) -> Column:
        is_non_overlapping = start >= element_at(boundaries, -1)
        return when(
            is_non_overlapping, concat(boundaries, array(start, start + card_length))
        ).otherwise(boundaries)

    def split_at_boundaries(boundaries: Column) -> Column:
        ends = array_append(
            F.slice(boundaries, 2, F.size(boundaries)), F.length(value) + 1
        )
        return zip_with(
            boundaries, ends, lambda start, end: substring(value, start, end - start)
        )

    card_starts = F.filter(
        sequence(lit(1), F.length(value) - card_length + 1, lit(5)), is_card_start
    )
    segments = aggregate(
        card_starts, array(lit(1)), add_card_boundaries, split_at_boundaries
    )
    return when(value.rlike(f"^{_DIGIT_GROUP_RUN}$"), segments).otherwise(array(value))


def _pseudonymise_value(value: Column, secret: Column, reverse: bool) -> Column:
    """Return ``(kind, pseudonym)`` for one match, or a null kind and the original value if it is not valid PII."""
    result = when(
        value.endswith("@"),
        struct(
            lit("mailbox").alias("kind"),
            _permute_characters(value, secret, reverse).alias("pseudonym"),
        ),
    )
    digits = regexp_replace(value, "[^0-9]", "")
    for pii_type in PII_TYPES:
        domain = pii_type.domain(value, digits)
        permuted = _permute_pair(domain, concat(secret, lit(pii_type.name)), reverse)
        pseudonym = (
            _replace_digits(value, permuted)
            if pii_type.only_digits_change
            else permuted
        )
        result = result.when(
            when(value.rlike(f"^(?:{pii_type.shape})$"), domain.valid),
            struct(lit(pii_type.name).alias("kind"), pseudonym.alias("pseudonym")),
        )
    return result.otherwise(
        struct(lit(None).cast("string").alias("kind"), value.alias("pseudonym"))
    )


class CipherDomain(NamedTuple):
    """A value's validity flag, its rank as a pair bounded by ``moduli``, and a function that unranks a pair to digits."""

    valid: Column
    pair: tuple[Column, Column]
    moduli: tuple[Column | int, Column | int]
    digits: Callable[[Column, Column], Column]


def _permute_pair(domain: CipherDomain, secret: Column, reverse: bool) -> Column:
    """Apply the Feistel network and return the pseudonym's digits.

    Each round adds a keyed hash of one half to the other, so the permutation is invertible.
    """

    def apply_round(pair: Column, round_index: Column) -> Column:
        def shift_half(half: str, other_half: str, modulus: Column | int) -> Column:
            digest = sha2(
                concat_ws(":", secret, round_index, lit(modulus), pair[other_half]), 256
            )
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            return pmod(pair[half] - shift if reverse else pair[half] + shift, modulus)

        return struct(
            when(round_index % 2 == 0, shift_half("left", "right", domain.moduli[0]))
            .otherwise(pair["left"])
            .alias("left"),
            when(round_index % 2 == 1, shift_half("right", "left", domain.moduli[1]))
            .otherwise(pair["right"])
            .alias("right"),
        )

    rounds = lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse))
    initial_pair = struct(
        domain.pair[0].cast("long").alias("left"),
        domain.pair[1].cast("long").alias("right"),
    )
    return aggregate(
        rounds,
        initial_pair,
        apply_round,
        lambda pair: domain.digits(pair["left"], pair["right"]),
    )


def _permute_characters(value: Column, secret: Column, reverse: bool) -> Column:
    """Apply the Feistel network to an email local part, preserving each character's class.

    The two halves are the characters at even and odd positions.
    """

    def apply_round(codes: Column, round_index: Column) -> Column:
        fixed_half = F.filter(codes, lambda _, index: index % 2 != round_index % 2)
        fixed_text = lower(
            array_join(transform(fixed_half, lambda code: char(code)), "")
        )

        def shift_character(code: Column, index: Column) -> Column:
            digest = sha2(concat_ws(":", secret, round_index, index, fixed_text), 256)
            shift = conv(substring(digest, 1, 7), 16, 10).cast("int") * (
                -1 if reverse else 1
            )
            result = when(index % 2 != round_index % 2, code)
            for base, size in (ord("a"), 26), (ord("A"), 26), (ord("0"), 10):
                result = result.when(
                    code.between(base, base + size - 1),
                    base + pmod(code - base + shift, size),
                )
            return result.otherwise(code)

        return transform(codes, shift_character)

    rounds = lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse))
    codes = aggregate(
        rounds,
        transform(split(value, ""), lambda character: F.ascii(character)),
        apply_round,
    )
    return array_join(transform(codes, lambda code: char(code)), "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` with ``digits`` in order, preserving all other characters."""
    segments = zip_with(
        split(value, "[0-9]"),
        split(digits, ""),
        lambda gap, digit: concat_ws("", gap, digit),
    )
    return array_join(segments, "")


def _free_digits_domain(
    is_valid: Column, free_digits: Column, build_number: Callable[[Column], Column]
) -> CipherDomain:
    """Build a domain over the unconstrained ``free_digits``. ``build_number`` adds any prefix and check digits."""
    widths = floor(F.length(free_digits) / 2).cast("int"), ceil(
        F.length(free_digits) / 2
    ).cast("int")
    return CipherDomain(
        is_valid,
        pair=(F.left(free_digits, widths[0]), F.right(free_digits, widths[1])),
        moduli=(F.pow(10, widths[0]).cast("long"), F.pow(10, widths[1]).cast("long")),
        digits=lambda left, right: build_number(
            concat(lpad(left, widths[0], "0"), lpad(right, widths[1], "0"))
        ),
    )


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit. Starting from the right, every second digit is doubled and its digits summed."""
    weighted_digits = transform(
        split(F.reverse(payload), ""),
        lambda digit, index: when(
            index % 2 == 0, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return pmod(
        aggregate(weighted_digits, lit(0), lambda acc, digit: acc - digit.cast("int")),
        10,
    ).cast("string")


def _card_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the card number domain, preserving the first digit (the card network) and recomputing the check digit."""
    payload = F.left(digits, F.length(digits) - 1)

    def build_number(middle_digits: Column) -> Column:
        return concat(
            F.left(digits, lit(1)),
            middle_digits,
            _luhn_check_digit(concat(F.left(digits, lit(1)), middle_digits)),
        )

    return _free_digits_domain(
        digits.endswith(_luhn_check_digit(payload)),
        substr(payload, lit(2)),
        build_number,
    )


def _iban_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the IBAN domain, preserving the country code and all other letters and recomputing both check digits."""
    compact_iban = replace(value, lit(" "))
    country = substring(compact_iban, 1, 2)
    account = substr(compact_iban, lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    def build_number(account_digits: Column) -> Column:
        rearranged = concat(
            _replace_digits(account, account_digits), country, lit("00")
        )
        return format_string(
            "%02d%s",
            98 - aggregate(split(rearranged, ""), lit(0), update_mod97),
            account_digits,
        )

    free_digits = substr(digits, lit(3))
    return _free_digits_domain(
        (F.length(free_digits) >= 2) & (build_number(free_digits) == digits),
        free_digits,
        build_number,
    )


def _north_american_phone_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the North American phone number domain, with area and exchange codes from 200 to 999.

    A leading 1 is preserved. Numbers prefixed with ``+1`` are valid even if a code is below 200, in which case its
    replacement is also below 200.
    """
    area, exchange, line = (
        substring(digits, *field).cast("int") for field in [(-10, 3), (-7, 3), (-4, 4)]
    )
    min_area, min_exchange = (
        when(code < 200, 0).otherwise(200) for code in (area, exchange)
    )
    num_areas, num_exchanges = (
        when(code < 200, 200).otherwise(800) for code in (area, exchange)
    )

    def unrank(left: Column, right: Column) -> Column:
        codes = (
            floor(left / num_exchanges) + min_area,
            left % num_exchanges + min_exchange,
        )
        return format_string(
            "%s%03d%03d%04d", F.left(digits, F.length(digits) - 10), *codes, right
        )

    return CipherDomain(
        valid=value.startswith("+") | ((area >= 200) & (exchange >= 200)),
        pair=((area - min_area) * num_exchanges + exchange - min_exchange, line),
        moduli=(num_areas * num_exchanges, 10_000),
        digits=unrank,
    )


def _international_phone_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the domain for phone numbers of 8 to 15 digits, preserving the first three, which hold the country code."""
    is_valid = F.length(digits).between(8, 15)
    return _free_digits_domain(
        is_valid,
        substr(digits, lit(4)),
        lambda suffix: concat(F.left(digits, lit(3)), suffix),
    )


def _ssn_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the SSN domain: area 1-899 excluding 666, group 1-99 and serial 1-9999."""
    area, group, serial = (
        substring(digits, *field).cast("int") for field in [(1, 3), (4, 2), (6, 4)]
    )

    def unrank(left: Column, right: Column) -> Column:
        new_area = floor(left / 99) + 1
        return format_string(
            "%03d%02d%04d",
            new_area + (new_area >= 666).cast("int"),
            left % 99 + 1,
            right + 1,
        )

    return CipherDomain(
        valid=area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        pair=((area - 1 - (area > 666).cast("int")) * 99 + group - 1, serial - 1),
        moduli=(898 * 99, 9999),
        digits=unrank,
    )


def _ipv4_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the IPv4 domain. Each octet keeps its digit count, so it stays within 0-9, 10-99 or 100-255."""
    octets = [split_part(value, lit("."), lit(position)) for position in (1, 2, 3, 4)]
    lower_bounds = [element_at(lit([0, 10, 100]), F.length(octet)) for octet in octets]
    sizes = [element_at(lit([10, 90, 156]), F.length(octet)) for octet in octets]
    offsets = [
        octet.cast("int") - lower_bound
        for octet, lower_bound in zip(octets, lower_bounds)
    ]

    def unrank(left: Column, right: Column) -> Column:
        new_offsets = (
            floor(left / sizes[1]),
            left % sizes[1],
            floor(right / sizes[3]),
            right % sizes[3],
        )
        return concat_ws(
            "",
            *(
                offset + lower_bound
                for offset, lower_bound in zip(new_offsets, lower_bounds)
            ),
        )

    return CipherDomain(
        valid=least(
            *(offset.between(0, size - 1) for offset, size in zip(offsets, sizes))
        ),
        pair=(offsets[0] * sizes[1] + offsets[1], offsets[2] * sizes[3] + offsets[3]),
        moduli=(sizes[0] * sizes[1], sizes[2] * sizes[3]),
        digits=unrank,
    )


def _date_domain(value: Column, digits: Column) -> CipherDomain:
    """Build the date domain. A date maps to the same day in any format and is output in full in the input's format."""
    date_format = coalesce(
        *(
            when(value.rlike(f"^{pattern}$"), fmt)
            for fmt, pattern in DATE_FORMATS.items()
        )
    )
    fields = split(value, "[ ,./-]+")
    field_order = regexp_replace(date_format, "([yMd])+[ ,./-]*", "$1")
    year, month, day = (
        element_at(fields, instr(field_order, letter)) for letter in "yMd"
    )
    month_from_name = array_position(
        lit([name[:3] for name in MONTHS]), substring(month, 1, 3)
    )
    date = concat_ws(
        "-", year, coalesce(month.try_cast("long"), month_from_name), day
    ).try_cast("date")
    day_offset = datediff(date, lit(MIN_DATE))

    def unrank(left: Column, right: Column) -> Column:
        new_date = date_add(lit(MIN_DATE), (left * DAY_MODULI[1] + right).cast("int"))
        return call_function("date_format", new_date, date_format)

    return CipherDomain(
        valid=day_offset.between(0, DAY_MODULI[0] * DAY_MODULI[1] - 1),
        pair=(floor(day_offset / DAY_MODULI[1]), day_offset % DAY_MODULI[1]),
        moduli=DAY_MODULI,
        digits=unrank,
    )


class PiiType(NamedTuple):
    """A PII type's regex, and the function that builds its :class:`CipherDomain` from a value and its digits."""

    name: str
    shape: str
    domain: Callable[[Column, Column], CipherDomain]
    only_digits_change: bool = True


_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

_FIXED_LENGTH_PHONE = "|".join(
    rf"\+(?={codes.replace(' ', '|')})[0-9](?:[ -]?[0-9]){{{length - 1}}}"
    for length, codes in PHONE_COUNTRIES.items()
)
# For other countries, assume a number ends where a group of four or more digits precedes one of fewer than three.
_OTHER_PHONE = r"\+[2-9](?:(?:-|(?<![0-9]{4}) | (?=[0-9]{3}))?[0-9]){9,14}|\+[2-9](?:[ -]?[0-9]){7,14}"
# Four-group card numbers never start with a year-like prefix (20xx).
_CARD_START = "(?!20)[2-9][0-9]{3}"


def _with_number_boundaries(pattern: str, separators: str) -> str:
    """Add lookarounds so that ``pattern`` does not match within a longer number joined by one of ``separators``."""
    return rf"(?<![0-9][{separators}])(?:{pattern})(?![{separators}][0-9])"


_DIGIT_GROUP_RUN = _with_number_boundaries("[0-9]{4}(?:[ -][0-9]{4}){4,}", ".-")

PII_TYPES = [
    PiiType(
        "card",
        _with_number_boundaries(
            rf"{_CARD_START}(?:[ -][0-9]{{4}}){{3}}|[2-9][0-9]{{3}}(?:[0-9]{{9,15}}|[ -]\d{{6}}[ -]\d{{4,5}})",
            ".",
        ),
        _card_domain,
    ),
    PiiType("bank_account", f"(?=[A-Z][A-Z][0-9])(?:{_IBAN})", _iban_domain),
    PiiType(
        "phone",
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1 ?[0-9]{10}",
            ".-",
        ),
        _north_american_phone_domain,
    ),
    PiiType(
        "phone",
        _with_number_boundaries(
            rf"(?=\+)(?:{_FIXED_LENGTH_PHONE}|{_OTHER_PHONE})", ".-"
        ),
        _international_phone_domain,
    ),
    PiiType(
        "social_security_number",
        _with_number_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", ".-"),
        _ssn_domain,
    ),
    PiiType(
        "ipv4_address",
        _with_number_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", "."),
        _ipv4_domain,
    ),
    PiiType(
        "date",
        "|".join(
            _with_number_boundaries(
                pattern, "." + "/" * ("/" in fmt) + "-" * ("-" in fmt)
            )
            for fmt, pattern in DATE_FORMATS.items()
        ),
        _date_domain,
        only_digits_change=False,
    ),
]
