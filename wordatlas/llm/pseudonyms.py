"""Replace PII in text with keyed, format-preserving pseudonyms."""

import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    get,
    greatest,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from wordatlas.llm.columns import (
    ascii_lower,
    let,
    named,
    prefix_sums,
    with_struct_fields,
)
from wordatlas.llm.feistel import FeistelCipher

# There are 17 * 4297 days from 1900 through 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_FACTORS = (17, 4297)
# Each date layout is its identifying separator and the positions of year, month and day.
_DATE_LAYOUTS = (("-", (0, 1, 2)), (".", (2, 1, 0)), ("/", (2, 0, 1)))
# Match standalone numbers only, not parts of a word, a longer number or a decimal.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"


@dataclass(frozen=True)
class _PiiFormat:
    """The regex for a kind of PII and its pseudonym function, which returns null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` with ``digits`` in order, preserving all other characters."""
    separators = split(value, "[0-9]")
    new_digits = split(digits, "")
    segments = zip_with(
        separators, new_digits, lambda sep, digit: concat_ws("", sep, digit)
    )
    return array_join(segments, "")


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def compute_term(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _make_number_permuter(is_card: bool) -> Callable[[Column, FeistelCipher], Column]:
    """Return a function that permutes a number while preserving its Luhn checksum.

    All digits but the last are permuted, and the last is recomputed to match the original checksum.
    """

    def permute_number(value: Column, cipher: FeistelCipher) -> Column:
        def append_check_digit(payload: Column) -> Column:
            check_digit = pmod(
                _luhn_checksum(digits) - _luhn_checksum(concat(payload, lit("0"))),
                lit(10),
            )
            return concat(payload, check_digit.cast("string"))

        digits = _extract_digits(value)
        payload = cipher.permute_symbols(
            left(digits, F.length(digits) - 1), lit("card")
        )
        return when(
            (_luhn_checksum(digits) == 0) == is_card,
            _replace_digits(value, let(payload, append_check_digit)),
        )

    return permute_number


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account digits and recompute the two check digits, leaving letters unchanged."""

    def compute_mod97(iban: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        rotated = regexp_replace(translate(iban, " ", ""), "^(....)(.*)", "$2$1")
        return aggregate(split(rotated, ""), lit(0), update_remainder)

    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - compute_mod97(iban)), lit(3))

    account_digits = cipher.permute_symbols(
        substring(_extract_digits(value), 3, 36), left(value, lit(2))
    )
    permuted_iban = _replace_digits(value, concat(lit("00"), account_digits))
    is_valid = (compute_mod97(value) == 1) & substring(value, 3, 2).between("02", "98")
    return when(is_valid, let(permuted_iban, set_check_digits))


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_digits(value)
    prefix_length = greatest(F.length(digits) - 10, value.startswith("+").cast("int"))
    permuted_suffix = cipher.permute_symbols(
        right(digits, F.length(digits) - prefix_length), lit("phone")
    )
    is_valid = F.length(digits).between(8, 15)
    return when(
        is_valid,
        _replace_digits(value, concat(left(digits, prefix_length), permuted_suffix)),
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the valid SSN ranges: area 1-899 except 666, group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("bigint") for i in range(3))

    def format_ssn(pair: Column) -> Column:
        new_area = pair.left + when(pair.left < 665, 1).otherwise(2)
        new_group = floor(pair.right / 9999) + 1
        return format_string(
            "%03d-%02d-%04d", new_area, new_group, pair.right % 9999 + 1
        )

    ranks = area - when(area < 666, 1).otherwise(2), (group - 1) * 9999 + serial - 1
    pair = cipher.permute(*ranks, lit(898), lit(99 * 9999), lit("ssn"))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(pair, format_ssn))


def _permute_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")

    def rank_octet(octet: Column) -> Column:
        range_start = get(lit([0, 10, 100]), F.length(octet) - 1)
        range_size = get(lit([10, 90, 156]), F.length(octet) - 1)
        rank = octet.cast("int") - range_start
        return struct(
            rank.alias("rank"), range_start.alias("lowest"), range_size.alias("span")
        )

    def permute_octets(ranked_octets: Column) -> Column:
        a, b, c, d = (ranked_octets[i] for i in range(4))

        def format_address(pair: Column) -> Column:
            high_octets = (
                a.lowest + floor(pair.left / b.span),
                b.lowest + pair.left % b.span,
            )
            low_octets = (
                c.lowest + floor(pair.right / d.span),
                d.lowest + pair.right % d.span,
            )
            return concat_ws(".", *high_octets, *low_octets)

        halves = a.rank * b.span + b.rank, c.rank * d.span + d.rank
        pair = cipher.permute(*halves, a.span * b.span, c.span * d.span, lit("ip"))
        is_valid = forall(
            ranked_octets, lambda octet: octet.rank.between(0, octet.span - 1)
        )
        return when(is_valid, let(pair, format_address))

    return let(transform(octets, rank_octet), permute_octets)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the valid dates from 1900 to 2099, using the same mapping for every layout."""

    def dispatch_by_layout(
        build_expr: Callable[[str, tuple[int, ...]], Column],
    ) -> Column:
        return coalesce(
            *(
                when(value.contains(sep), build_expr(sep, positions))
                for sep, positions in _DATE_LAYOUTS
            )
        )

    def format_date(new_date: Column) -> Column:
        parts = split(new_date.cast("string"), "-")
        return dispatch_by_layout(
            lambda sep, positions: concat_ws(
                sep, *(parts[positions.index(i)] for i in range(3))
            )
        )

    def permute_day(day_offset: Column) -> Column:
        new_offset = cipher.permute_number(day_offset, *_DAY_FACTORS, lit("date")).cast(
            "int"
        )
        is_valid = day_offset.between(0, _DAY_FACTORS[0] * _DAY_FACTORS[1] - 1)
        return when(is_valid, let(date_add(first_day, new_offset), format_date))

    fields = split(value, "[-./]")
    first_day = lit(_FIRST_DAY.isoformat()).cast("date")
    iso_date = dispatch_by_layout(
        lambda _, positions: concat_ws("-", *(fields[i] for i in positions))
    )
    return let(datediff(iso_date.try_cast("date"), first_day), permute_day)


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute each lowercase, uppercase or digit run in the local part, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)

    def permute_run(run: Column, i: Column) -> Column:
        tweak = concat_ws(":", ascii_lower(domain), F.length(local_part), i)
        letters = cipher.permute_symbols(lower(run), tweak, string.ascii_lowercase)
        cased_letters = let(
            letters, lambda x: when(run.rlike("[A-Z]"), upper(x)).otherwise(x)
        )
        digits = cipher.permute_symbols(run, tweak)
        return (
            when(run.rlike("[0-9]"), digits)
            .when(run.rlike("[A-Za-z]"), cased_letters)
            .otherwise(run)
        )

    runs = regexp_extract_all(
        local_part, lit("[a-z]{1,24}|[A-Z]{1,24}|[0-9]{1,24}|."), 0
    )
    return concat(array_join(transform(runs, permute_run), ""), lit("@"), domain)


_LONG_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_PHONE_PATTERN = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|\+\d{1,3}[ .-]?\(\d{1,4}\)(?:[ .-]?\d){5,8}|\+\d(?:[ .-]?\d){7,14}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
)
# Countries whose IBAN length is a multiple of four, keyed by length (ISO 13616). With no short
# final group to mark the end, only the length separates them from a following amount or word.
_WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_PATTERN = (
    "".join(
        rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}|"
        for length, countries in _WHOLE_GROUP_IBANS.items()
    )
    + r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
# Listed in order of precedence for matches at the same position.
_PII_FORMATS = {
    "email": _PiiFormat(
        r"[\w.%+-]{1,64}+@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,63}", _permute_email
    ),
    "iban": _PiiFormat(_IBAN_PATTERN, _permute_iban),
    "phone": _PiiFormat(_PHONE_PATTERN, _permute_phone),
    "card": _PiiFormat(_LONG_NUMBER_PATTERN, _make_number_permuter(is_card=True)),
    "account": _PiiFormat(_LONG_NUMBER_PATTERN, _make_number_permuter(is_card=False)),
    "ssn": _PiiFormat(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ip": _PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    "date": _PiiFormat(_DATE_PATTERN, _permute_date),
}
ALL_KINDS = tuple(_PII_FORMATS)
DEFAULT_KINDS = tuple(kind for kind in ALL_KINDS if kind != "account")


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = DEFAULT_KINDS,
    text: str = "text",
) -> DataFrame:
    """Pseudonymize ``text`` and add ``pii``, the replaced spans (``kind``, ``start``, ``end``).

    A keyed permutation maps each valid value to a valid value of the same length and format. Equal
    values therefore get the same pseudonym across documents, distinct values never collide, and the
    offsets (code points, end exclusive) apply to both the input and output text. Supported kinds:

    - ``card``: 13 to 19 digits that pass the Luhn check;
    - ``account`` (opt-in): 13 to 19 digits that fail the Luhn check, which could be any number;
    - ``iban``, with valid check digits; ``ssn``, in an issued range; ``ip``, an IPv4 address;
    - ``phone``: 8 to 15 digits with a country code, or in North American format;
    - ``date``: a valid date from 1900 to 2099, formatted as 1999-12-31, 31.12.1999 or 12/31/1999;
    - ``email``: the local part of an address.

    Invalid values are left unchanged. Each text is processed in full and independently, with no
    shuffle, so duplicate rows get identical results. Null and empty texts are unchanged and have no
    spans; empty input returns no rows. An existing ``pii`` column is overwritten, and all other
    columns pass through unchanged.

    The query plan contains a hash of the key that can be used in its place, so secure event logs too.
    """
    return _replace_pii(docs, FeistelCipher(key), kinds, text)


def depseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = DEFAULT_KINDS,
    text: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), kinds, text)


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str], text_col: str
) -> DataFrame:
    if not kinds or not set(kinds) <= set(ALL_KINDS):
        raise ValueError(f"kinds must be some of {ALL_KINDS}")
    formats = {kind: fmt for kind, fmt in _PII_FORMATS.items() if kind in kinds}
    content = named(text_col).cast("string")
    pattern = _build_pii_pattern(formats)

    def build_replacement(value: Column) -> Column:
        def try_format(kind: str, fmt: _PiiFormat) -> Column:
            pseudonym = when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"), fmt.pseudonym(value, cipher)
            )
            return struct(lit(kind).alias("kind"), pseudonym.alias("new"))

        candidates = array(*(try_format(kind, fmt) for kind, fmt in formats.items()))
        unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("new"))
        return coalesce(
            get(F.filter(candidates, lambda x: x.new.isNotNull()), 0), unchanged
        )

    def apply_replacements(replacements: Column) -> Column:
        def build_span(replacement: Column, end: Column) -> Column:
            start = end - F.length(replacement.new)
            return struct(
                replacement.kind.alias("kind"), start.alias("start"), end.alias("end")
            )

        def build_result(segments: Column) -> Column:
            end_offsets = prefix_sums(
                transform(segments, lambda segment: F.length(segment).cast("bigint"))
            )
            spans = F.filter(
                zip_with(replacements, end_offsets, build_span),
                lambda span: span.kind.isNotNull(),
            )
            new_text = when(content.isNotNull(), array_join(segments, ""))
            return struct(new_text.alias(text_col), spans.alias("pii"))

        unmatched_parts = when(
            size(replacements) > 0, split(content, pattern)
        ).otherwise(array(content))
        return let(
            zip_with(
                unmatched_parts,
                replacements,
                lambda part, repl: concat_ws("", part, repl.new),
            ),
            build_result,
        )

    prefiltered_text = when(content.rlike("[0-9@]"), content).otherwise("")
    matches = regexp_extract_all(prefiltered_text, lit(pattern), 0)
    return with_struct_fields(
        docs, let(transform(matches, build_replacement), apply_replacements)
    )


def _build_pii_pattern(formats: dict[str, _PiiFormat]) -> str:
    """Combine all formats into one regex, allowing a timestamp's ``T`` separator after a number."""
    number_pattern = "|".join(
        dict.fromkeys(fmt.pattern for kind, fmt in formats.items() if kind != "email")
    )
    alternatives = (
        [rf"(?<![\w.%+-]){formats['email'].pattern}"] if "email" in formats else []
    )
    if number_pattern:
        alternatives.append(
            rf"(?=[0-9A-Z(+]){_LEFT_BOUNDARY}(?:{number_pattern})(?:{_RIGHT_BOUNDARY}|(?=T\d\d:))"
        )
    return "|".join(alternatives)
