"""Format-preserving pseudonymization of personally identifiable information (PII).

Candidates are matched by regex and validated per PII type (check digits, ranges, calendar dates).
Each valid value is mapped to a valid value of the same type by a keyed permutation. The mapping is
deterministic and one-to-one across documents, and needs neither a lookup table nor a shuffle.
Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    day,
    floor,
    format_string,
    greatest,
    left,
    lit,
    lower,
    pmod,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from placetally.llm import feistel
from placetally.llm.columns import (
    let,
    extract_matches,
    sanitize_text,
    with_struct_fields,
)

type Cipher = Callable[[Column, Column], Column]

# Dates from 1900 to 2099 are permuted. The radices multiply to the 73,049 days in that range.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Date regexes keyed by Spark datetime format. The first format that parses wins, so ambiguous
# slash-separated dates are read as month-first.
_DATE_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "yyyy/M/d": r"\d{4}/\d\d?/\d\d?",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d MMMM yyyy": rf"\d\d? (?:{_MONTHS}) \d{{4}}",
    "d MMM yyyy": rf"\d\d? (?:{_SHORT_MONTHS}) \d{{4}}",
    "MMMM d, yyyy": rf"(?:{_MONTHS}) \d\d?, \d{{4}}",
    "MMM d, yyyy": rf"(?:{_SHORT_MONTHS}) \d\d?, \d{{4}}",
}

# In day-first formats, days 1-12 would be parsed back as months, so they are written month-first.
_MONTH_FIRST_FORMATS = {"dd/MM/yyyy": "MM/dd/yyyy", "d/M/yyyy": "M/d/yyyy"}

_SUBSCRIBER_DIGITS = 10


@dataclass(frozen=True)
class PiiFormat:
    """A PII type. ``pseudonym`` maps a ``pattern`` match to its replacement, or null if invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace PII in ``text`` and add a ``pseudonyms`` array of ``(kind, value)`` structs.

    ``PII_FORMATS`` defines the supported types. Matches that fail validation are left unchanged.
    Null and empty texts are also unchanged and get an empty array. If matches overlap, the leftmost
    wins. Rows are processed independently, regardless of id or length.

    Setting ``inverse`` with the same key restores the original values, except for the case of email
    local parts, optional leading zeros and the day/month order of slash-separated dates. Anyone
    with access to the query plan can also reverse the pseudonyms.
    """
    if not key:
        raise ValueError("Pseudonyms need a key that is not empty")
    alternatives = "|".join(fmt.pattern for fmt in PII_FORMATS)
    # Skip matches inside a longer word or dotted number, but allow a time suffix after a date.
    candidate_pattern = rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?!(?!T\d\d:)\w|\.\d)"

    def build_pseudonym(value: Column) -> Column:
        branches = []
        for fmt in PII_FORMATS:
            cipher = partial(
                feistel.permute,
                key=feistel.derive_subkey(key, fmt.kind),
                inverse=inverse,
            )
            entry = struct(
                lit(fmt.kind).alias("kind"), fmt.pseudonym(value, cipher).alias("value")
            )
            branches.append(when(value.rlike(f"^(?:{fmt.pattern})$"), entry))
        return coalesce(*branches)

    def apply_pseudonyms(values: Column, pseudonyms: Column) -> Column:
        replacements = zip_with(
            pseudonyms, values, lambda new, old: coalesce(new["value"], old)
        )
        text = when(
            size(values) > 0,
            _replace_matches(sanitize_text(), candidate_pattern, replacements),
        )
        return struct(
            text.otherwise(col("text")).alias("text"),
            F.filter(pseudonyms, lambda entry: entry["value"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    matches = when(
        sanitize_text().rlike("[0-9@]"),
        extract_matches(sanitize_text(), candidate_pattern),
    )
    result = let(
        coalesce(matches, array()),
        lambda values: let(
            transform(values, build_pseudonym), partial(apply_pseudonyms, values)
        ),
    )
    return with_struct_fields(docs, result)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return concat_ws("", segments)


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, r"\d").cast("array<int>")


def _numbers(value: Column) -> Column:
    return extract_matches(value, r"\d+").cast("array<int>")


def _permute_digits(digits: Column, cipher: Cipher) -> Column:
    return cipher(digits, array_repeat(lit(10), size(digits)))


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Map letters to letters and digits to digits in the local part, preserving the domain."""
    local_part = lower(substring_index(value, "@", 1))
    alnum_pattern = "[a-z0-9]"

    def permute_local_part(characters: Column) -> Column:
        ascii_offsets = transform(
            characters, lambda c: when(c < "a", ord("0")).otherwise(ord("a"))
        )
        radices = transform(characters, lambda c: when(c < "a", 10).otherwise(26))
        symbols = zip_with(
            characters, ascii_offsets, lambda c, offset: F.ascii(c) - offset
        )
        permuted = zip_with(
            cipher(symbols, radices), ascii_offsets, lambda s, offset: char(s + offset)
        )
        return _replace_matches(local_part, alnum_pattern, permuted)

    domain = substring_index(value, "@", -1)
    return concat(
        let(extract_matches(local_part, alnum_pattern), permute_local_part),
        lit("@"),
        domain,
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    octets = _numbers(value)
    address = _replace_matches(value, r"\d+", cipher(octets, lit([256] * 4)))
    return when(array_max(octets) < 256, address)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Map a date to the same replacement date regardless of its input format."""
    high_radix, low_radix = _DAY_RADICES
    parsed_dates = {
        fmt: when(value.rlike(f"^{pattern}$"), try_to_date(value, fmt))
        for fmt, pattern in _DATE_PATTERNS.items()
    }

    def format_date(new_date: Column, fmt: str) -> Column:
        text = date_format(new_date, fmt)
        if fmt not in _MONTH_FIRST_FORMATS:
            return text
        return when(day(new_date) > 12, text).otherwise(
            date_format(new_date, _MONTH_FIRST_FORMATS[fmt])
        )

    def apply_input_format(new_date: Column) -> Column:
        return coalesce(
            *(
                when(parsed.isNotNull(), format_date(new_date, fmt))
                for fmt, parsed in parsed_dates.items()
            )
        )

    def permute_date(day_offset: Column) -> Column:
        parts = cipher(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        new_date = date_add(
            lit(_FIRST_DAY), let(parts, lambda p: p[0] * low_radix + p[1])
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(new_date, apply_input_format),
        )

    return let(
        datediff(coalesce(*parsed_dates.values()), lit(_FIRST_DAY)), permute_date
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute within valid SSNs: no part is zero, and the area number is below 900 and not 666."""

    def to_zero_based(parts: Column) -> Column:
        return array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    permuted = cipher(let(_numbers(value), to_zero_based), lit([898, 99, 9999]))
    return when(~value.rlike("^(000|666|9)|-00-|0000$"), let(permuted, format_ssn))


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Permute only the last ten digits, so numbers match with or without a country code."""

    def permute_subscriber(digits: Column) -> Column:
        prefix_length = greatest(size(digits) - _SUBSCRIBER_DIGITS, lit(0))
        subscriber = _permute_digits(
            F.slice(digits, prefix_length + 1, _SUBSCRIBER_DIGITS), cipher
        )
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_length), subscriber)
        )

    return let(_extract_digits(value), permute_subscriber)


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Permute a valid card number and recompute its trailing Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        terms = transform(
            reverse(payload),
            lambda d, i: when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return array_append(payload, pmod(-total, lit(10)))

    def permute_card_number(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        pseudonym = _replace_matches(
            value, r"\d", let(_permute_digits(payload, cipher), append_check_digit)
        )
        return when(append_check_digit(payload) == digits, pseudonym)

    return let(_extract_digits(value), permute_card_number)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Permute the account digits of a valid IBAN and recompute its mod-97 check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        symbols = extract_matches(concat(account, country, lit("00")), r"\w")
        remainder = aggregate(
            transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int")),
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    new_account = _replace_matches(
        account, r"\d", _permute_digits(_extract_digits(account), cipher)
    )
    return when(build_iban(account) == value, let(new_account, build_iban))


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\w][\p{L}\w.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    PiiFormat(
        "date", "|".join(dict.fromkeys(_DATE_PATTERNS.values())), _pseudonymize_date
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d(?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7} ?[A-Z\d]{0,3}\d", _pseudonymize_iban
    ),
)
