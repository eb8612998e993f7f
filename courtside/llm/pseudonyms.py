"""Format-preserving pseudonyms for personal data.

Card numbers, bank accounts, phone and social-security numbers, IP addresses
and dates are recognised by pattern, checked (check digits, ranges, real
calendar days) and replaced by another value of the same format. The new value
is a keyed permutation of the old one, an alternating Feistel network whose
round function is SHA-256 over the key: equal values get equal pseudonyms in
every document, different ones stay different, and nobody without the key can
tell which belong together. Names in e-mail addresses and credentials have no
numeric range to permute; they get keyed letters or hex digits of their length.

Phone numbers need a plus or the separators of a national format: bare digits
can't be told from other numbers. A date with slashes is read day first, or month
first where that is the only real day.

All steps are SQL functions. A text is split at the matches and joined again
with the pseudonyms between its parts, so nothing else in it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# Lengths of account numbers by country, so that a word after one doesn't join it.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{last}"


IBAN = (
    rf"(?<!\w)(?:{'|'.join(_account_pattern(*item) for item in ACCOUNT_LENGTHS.items())}"
    r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
)
PHONE = (
    r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(0\) ?\d{1,4}|\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    # National formats: North America, pairs of digits, area code after a zero.
    r"|(?<![\w+.(/-])(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?![\w-]|\.\d)"
    r"|(?<![\w+.(/-])0[1-9](?:[ .-]\d{2}){4}(?![\w-]|[ .]\d)"
    r"|(?<![\w+.(/-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,5}(?![\w-]|[ ./]\d)"
)
# A country code, with the zero that some write after it, or a national number's 1 or 0.
PHONE_PREFIX = (
    r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
    r"|1(?=[ .-])|\(?0)"
)
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SLASH_DATE = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# What begins another value after a separator: an expiry date, time or address, a
# phone number, or a card number in groups of 4, 6 and 5 digits.
NEXT_VALUE = r"\d{1,3}[./:]\d|\d{3}[ -]\d{3}[ -]\d{4}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)"
CARD = (
    r"(?<![\d.-])(?:\d{13,19}(?![\d-])"
    rf"|\d(?:(?:[ -](?!{NEXT_VALUE}))?\d){{12,18}}(?![\d-]))"
)
# The usual groups of a card number, to find one among other digits.
CARD_GROUPS = (
    r"(?<!\d)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
)
SECRET = (
    r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
    r"|(?<!\w)(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?[\w+/-]{8,}[\"']?"
)
ANY = "|".join((SECRET, EMAIL, IBAN, PHONE, ADDRESS, ISO_DATE, SLASH_DATE, SOCIAL, CARD))
# Every match of ANY has one of these, which most texts lack and which is quick to see.
HINT = r"[0-9@=:]|AKIA"

FIRST_DAY = "1900-01-01"
# Dates are permuted among 270 * 271 days, 1900-01-01 to 2100-04-30.
DAYS = (270, 271)


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 from the key and ``parts``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(number: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``low * high`` - 1.

    The number is taken apart as left * high + right. Each round adds a keyed
    function of one part to the other, modulo that part's range, and swaps them.
    """
    number, low, high = number.cast("long"), low.cast("long"), high.cast("long")

    def turn(s: Column, n: Column) -> Column:
        added = F.pmod(s["a"] + _keyed(key, F.lit(kind), n, s["m"], s["n"], s["b"]), s["m"])
        return F.struct(
            s["b"].alias("a"), added.alias("b"), s["n"].alias("m"), s["m"].alias("n")
        )

    right = F.pmod(number, high)
    start = F.struct(
        F.round((number - right) / high).cast("long").alias("a"),
        right.alias("b"),
        low.alias("m"),
        high.alias("n"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * s["n"] + s["b"]
    )


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits (2 to 18)."""
    size = F.length(digits)
    half = F.floor(size / 2)
    number = permuted(
        digits.cast("long"),
        F.pow(F.lit(10.0), size - half).cast("long"),
        F.pow(F.lit(10.0), half).cast("long"),
        key,
        kind,
    )
    return F.lpad(number.cast("string"), size, "0")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    return _once(
        digits,
        lambda new: F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.length(value)),
                lambda i: F.when(
                    F.substr(value, i, F.lit(1)).rlike(r"\d"),
                    F.substr(new, F.length(_digits(F.substr(value, F.lit(1), i))), F.lit(1)),
                ).otherwise(F.substr(value, i, F.lit(1))),
            ),
            "",
        ),
    )


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that a valid card number makes a multiple of ten."""
    return F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("total"), F.lit(1).alias("weight")),
        lambda s, d: F.struct(
            (
                s["total"]
                + F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * s["weight"]
                - F.when((s["weight"] == 2) & (d > "4"), 9).otherwise(0)
            ).alias("total"),
            (3 - s["weight"]).alias("weight"),
        ),
        lambda s: s["total"],
    )


def _card(value: Column, key: str) -> Column:
    """The whole match if its check digit is right, or else the card number inside it."""

    def replaced(card: Column) -> Column:
        before = F.call_function("substring_index", value, card, F.lit(1))
        after = F.substr(value, F.length(before) + F.length(card) + 1)
        return F.when(card != "", F.concat(before, _valid_card(card, key), after))

    whole = luhn_sum(_digits(value)) % 10 == 0
    return _once(F.when(whole, value).otherwise(F.regexp_extract(value, CARD_GROUPS, 0)), replaced)


def _valid_card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    valid = _once(
        body,
        lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")),
    )
    new = _in_format(value, valid)
    return F.when(luhn_sum(digits) % 10 == 0, new)


def _remainder(text: Column) -> Column:
    """The number that ``text`` spells (A is 10, Z is 35), modulo 97."""
    return F.aggregate(
        F.split(text, ""),
        F.lit(0),
        lambda r, c: F.when(c == "", r)
        .when(c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97)
        .otherwise((r * 100 + F.ascii(c) - 55) % 97),
    )


def _account(value: Column, key: str) -> Column:
    plain = F.replace(value, F.lit(" "))
    country, body = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    tail = F.regexp_extract(body, r"\d{2,18}$", 0)
    moved = F.concat(
        F.substr(body, F.lit(1), F.length(body) - F.length(tail)),
        permuted_digits(tail, key, "account"),
    )
    check = F.lpad((98 - _remainder(F.concat(moved, country, F.lit("00")))).cast("string"), 2, "0")
    valid = _remainder(F.concat(body, F.substr(plain, F.lit(1), F.lit(4)))) == 1
    new = F.concat(country, check, moved)
    spaced = F.when(
        value.contains(" "), F.trim(F.regexp_replace(new, "(.{4})", "$1 "))
    ).otherwise(new)
    return F.when(valid & (F.length(tail) > 1), spaced)


def _phone(value: Column, key: str) -> Column:
    """The country code or leading zero and the area code's first digit stay.

    The same digits follow them in every spelling, so spellings stay linked.
    """
    code = F.regexp_extract(value, PHONE_PREFIX, 0)
    rest = F.substr(value, F.length(code) + 1)
    digits = _digits(rest)
    first = F.substr(digits, F.lit(1), F.lit(1))
    moved = permuted_digits(F.substr(digits, F.lit(2)), key, "phone")
    return F.when(
        F.length(digits).between(6, 15), F.concat(code, _in_format(rest, F.concat(first, moved)))
    )


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    moved = permuted(number, F.lit(65536), F.lit(65536), key, "address")
    octets = [F.shiftright(moved, n).bitwiseAND(F.lit(255).cast("long")) for n in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *[o.cast("string") for o in octets]))


def _date(value: Column, pattern: str, key: str) -> Column:
    day = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = permuted(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date").cast("int")
    new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), pattern)
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new)


def _letters(text: Column, key: str, kind: str, alphabet: str) -> Column:
    """As many keyed characters of ``alphabet`` as ``text`` has."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda i: F.substr(
                F.lit(alphabet), (_keyed(key, F.lit(kind), i, text) % len(alphabet)).cast("int") + 1, F.lit(1)
            ),
        ),
        "",
    )


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(
        _letters(name, key, "email", "abcdefghijklmnopqrstuvwxyz"), F.substr(value, F.length(name) + 1)
    )


def _secret(value: Column, key: str) -> Column:
    """What names the credential stays: the text up to its value, or a fixed prefix."""
    label = F.regexp_extract(value, r"^(?:[^=:]*[=:]\s?[\"']?|AKIA)", 0)
    body = F.regexp_extract(F.substr(value, F.length(label) + 1), r"^[\w+/-]+", 0)
    rest = F.substr(value, F.length(label) + F.length(body) + 1)
    return F.concat(label, _letters(body, key, "secret", "0123456789abcdef"), rest)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ANY, or null where its checks fail."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(whole(SECRET), _secret(value, key))
        .when(whole(EMAIL), _email(value, key))
        .when(whole(IBAN), _account(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(ISO_DATE), _date(value, "yyyy-MM-dd", key))
        .when(
            whole(SLASH_DATE),
            F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)),
        )
        .when(whole(SOCIAL), _in_format(value, permuted_digits(_digits(value), key, "social")))
        .when(whole(CARD), _card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms, and replaced, the number of values replaced.

    One row per row of ``docs``. Texts without personal data are returned as
    they are; a null text stays null, with 0 replaced. Matches that fail their
    check stay. Keep ``key`` secret and use the same one for data to be linked.
    """
    found = docs.select(
        "doc_id",
        "text",
        F.when(
            F.col("text").rlike(HINT) & F.col("text").rlike(ANY),
            F.regexp_extract_all("text", F.lit(ANY), F.lit(0)),
        ).alias("found"),
    ).withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    between = F.split("text", ANY, -1)
    filled = F.zip_with("found", "new", lambda old, new: F.coalesce(new, old))
    joined = F.array_join(
        F.zip_with(between, filled, lambda part, v: F.concat(part, F.coalesce(v, F.lit("")))), ""
    )
    return found.select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text")).otherwise(joined).alias("text"),
        F.coalesce(F.size(F.filter("new", lambda v: v.isNotNull())), F.lit(0)).alias("replaced"),
    )
