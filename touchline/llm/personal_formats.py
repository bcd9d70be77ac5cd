"""PII formats: how each is detected, validated, encoded as digits and rendered back to text.

Every format maps its valid values one-to-one onto digit vectors, so any permutation of the set of
vectors yields a valid value in the same format.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    floor,
    format_string,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
    year,
    zip_with,
)

from touchline.llm.corpus import let


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th replacement."""
    segments = split(text, pattern)
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


@dataclass(frozen=True)
class PiiFormat:
    """Base PII format. Each character matching `secret` has radix 10, or 26 if it is a letter."""

    name: str
    pattern: str
    secret: str = r"\d"

    def valid(self, value: Column) -> Column:
        """Check whether a pattern match is a valid value of this format."""
        return lit(True)

    def radices(self, value: Column) -> Column:
        """Return the radix of each digit."""
        characters = _extract_matches(value, self.secret)
        return transform(characters, lambda char: when(char <= "9", 10).otherwise(26))

    def digits(self, value: Column) -> Column:
        """Encode the value as digits, ignoring separators and letter case."""
        return transform(
            _extract_matches(value, self.secret),
            lambda char: F.ascii(char) - _base_code_point(char),
        )

    def written(self, value: Column, digits: Column) -> Column:
        """Render `digits` as text, preserving the formatting of `value`."""
        characters = _extract_matches(value, self.secret)
        replacements = zip_with(
            characters,
            digits,
            lambda char, digit: F.char(_base_code_point(char) + digit),
        )
        return replace_matches(value, self.secret, replacements)


class _PhoneFormat(PiiFormat):
    def valid(self, value: Column) -> Column:
        return regexp_count(value, lit(r"\d")).between(8, 15)


class _CardFormat(PiiFormat):
    """A card number. The first (network) digit is preserved and the Luhn check digit recomputed."""

    def valid(self, value: Column) -> Column:
        return _luhn_sum(value) % 10 == 0

    def written(self, value: Column, digits: Column) -> Column:
        body = left(super().written(value, digits), F.length(value) - 1)
        return let(body, lambda b: concat(b, pmod(-_luhn_sum(concat(b, lit("0"))), 10)))


class _IbanFormat(PiiFormat):
    """An IBAN. The country code is preserved and the two check digits are recomputed."""

    def valid(self, value: Column) -> Column:
        return (_iban_remainder(value) == 1) & ~value.rlike("^..(00|01|99)")

    def written(self, value: Column, digits: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

        return let(
            overlay(super().written(value, digits), lit("00"), 3), set_check_digits
        )


@dataclass(frozen=True)
class _HexFormat(PiiFormat):
    """A radix-16 value. The output is uppercase if the input has any uppercase hex letter."""

    secret: str = "[0-9A-Fa-f]"

    def radices(self, value: Column) -> Column:
        return array_repeat(lit(16), regexp_count(value, lit(self.secret)))

    def digits(self, value: Column) -> Column:
        characters = _extract_matches(value, self.secret)
        return transform(characters, lambda char: conv(char, 16, 10).cast("int"))

    def written(self, value: Column, digits: Column) -> Column:
        uppercase = replace_matches(
            value, self.secret, transform(digits, lambda digit: F.hex(digit))
        )
        return when(value.rlike("[A-F]"), uppercase).otherwise(lower(uppercase))


class _IpAddressFormat(PiiFormat):
    def valid(self, value: Column) -> Column:
        return array_max(_extract_numbers(value)) < 256

    def radices(self, value: Column) -> Column:
        return lit([256] * 4)

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value)

    def written(self, value: Column, digits: Column) -> Column:
        return array_join(digits.cast("array<string>"), ".")


class _SsnFormat(PiiFormat):
    """A US Social Security number. All parts are nonzero; the area is at most 899 and never 666."""

    def valid(self, value: Column) -> Column:
        return (array_min(_extract_numbers(value)) > 0) & ~value.rlike("^(666|9)")

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def digits(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


@dataclass(frozen=True)
class _DateFormat(PiiFormat):
    """A date in 1900-2099 (17 * 4297 days). `order` gives the positions of year, month and day."""

    order: tuple[int, int, int] = (0, 1, 2)

    def valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def radices(self, value: Column) -> Column:
        return lit([17, 4297])

    def digits(self, value: Column) -> Column:
        day_offset = self._day(value)
        return array(floor(day_offset / 4297).cast("int"), day_offset % 4297)

    def written(self, value: Column, digits: Column) -> Column:
        return self._spelled(
            value, date_add(lit("1900-01-01"), digits[0] * 4297 + digits[1])
        )

    def _spelled(self, value: Column, date: Column) -> Column:
        parts = split(date.cast("string"), "-")
        return replace_matches(
            value, r"\d+", array(*(parts[self.order.index(i)] for i in range(3)))
        )

    def _year_month_day(self, value: Column) -> list[Column]:
        return [_extract_matches(value, r"\d+")[i] for i in self.order]

    def _day(self, value: Column) -> Column:
        date_str = concat_ws("-", *self._year_month_day(value))
        return datediff(date_str.try_cast("date"), lit("1900-01-01"))


class _MonthNameDateFormat(_DateFormat):
    """A date with an English month name, where the day precedes the year."""

    def _spelled(self, value: Column, date: Column) -> Column:
        numbers = array(dayofmonth(date), year(date)).cast("array<string>")
        month = date_format(date, "MMMM")
        return regexp_replace(
            replace_matches(value, r"\d+", numbers), _MONTH_PATTERN, month
        )

    def _year_month_day(self, value: Column) -> list[Column]:
        month = array_position(lit(_MONTHS), regexp_extract(value, _MONTH_PATTERN, 0))
        numbers = _extract_matches(value, r"\d+")
        return [numbers[1], month.cast("string"), numbers[0]]


def _base_code_point(char: Column) -> Column:
    return when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


def _luhn_sum(value: Column) -> Column:
    weighted = transform(
        reverse(_extract_numbers(value, r"\d")), lambda n, i: n * (1 + i % 2)
    )
    return aggregate(weighted, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int"))


def _iban_remainder(value: Column) -> Column:
    """Compute the IBAN mod 97, moving the first four characters to the end and using A-Z = 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return aggregate(_extract_matches(rotated, "[0-9A-Z]"), lit(0), update_remainder)


def _iban_pattern() -> str:
    """Build a regex for IBANs of each country's length, either compact or in groups of four."""
    alternatives = []
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items():
        num_groups, remainder = divmod(length - 4, 4)
        tail = f" ?[0-9A-Z]{{{remainder}}}" if remainder else ""
        country_pattern = "|".join(countries.split())
        alternatives.append(
            rf"(?:{country_pattern})\d\d(?: ?[0-9A-Z]{{4}}){{{num_groups}}}{tail}"
        )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(alternatives)})"


# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL BY CY HU PL",
    29: "UA",
    31: "MT",
}
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_NO_DECIMAL_BEFORE = r"(?<!\d\.)"
_NO_DECIMAL_AFTER = r"(?!\.\d)"

# If several patterns match at one position, the first takes precedence. Matching takes linear time:
# every quantifier is bounded except the credential one, which is possessive and never backtracks.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        secret=r"[0-9A-Za-z](?=.*@)",
    ),
    _CardFormat(
        "card",
        _NO_DECIMAL_BEFORE
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        secret=r"(?<=.)\d(?=.)",
    ),
    _IbanFormat("iban", _iban_pattern(), secret=r"(?<=....)[0-9A-Z]"),
    _HexFormat("ipv6", r"[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7}"),
    _HexFormat("mac", r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    _IpAddressFormat(
        "ipv4", _NO_DECIMAL_BEFORE + r"\d{1,3}(?:\.\d{1,3}){3}" + _NO_DECIMAL_AFTER
    ),
    _SsnFormat("ssn", r"\d{3}-\d\d-\d{4}"),
    _PhoneFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ -]\d{1,8}){1,5}|\+\d{8,15}",
        secret=r"(?<!^\+\d{0,2})\d",
    ),
    _DateFormat("date", _YEAR_PATTERN + r"(?:-\d\d-|/\d\d/)\d\d"),
    _DateFormat("date", r"\d\d?\.\d\d?\." + _YEAR_PATTERN, order=(2, 1, 0)),
    _DateFormat("date", r"(?:0?\d|1[0-2])/\d\d?/" + _YEAR_PATTERN, order=(2, 0, 1)),
    _MonthNameDateFormat(
        "date", rf"(?:\d\d? {_MONTH_PATTERN}|{_MONTH_PATTERN} \d\d?,?) {_YEAR_PATTERN}"
    ),
    PiiFormat("access_key", r"A[KS]IA[0-9A-Z]{16}", secret=r"(?<=....)."),
    PiiFormat(
        "password",
        r"(?i:password|secret|token|api_key) ?= ?[\"']?[0-9A-Za-z]{12,}+",
        # Bound the "=" lookahead by the longest key name so long values match in linear time.
        secret=r"[0-9A-Za-z](?!.{0,8}=)",
    ),
)
