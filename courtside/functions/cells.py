"""Column functions over stats-table cells, header texts and stored text fields.

Everything here is a native Spark expression (string, regex, array and
higher-order functions), so no Python runs per row. Invalid text never
fails a job: integer parsing goes through ``try_cast`` behind a pattern
check, and array access uses ``get``, which returns null out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the 29 code points that Python's str.isspace() accepts
# (ASCII controls 9-13 and 28-31, space, NEL, no-break space, ogham space,
# the U+2000 block spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space), as a Java regex
# character class.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
# The same 29 characters as a plain string, for trimming without a regex.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ACUTE_ACCENT = "´"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.btrim(text, F.lit(UNICODE_SPACE_CHARS))


def normalize_apostrophe(text: Column) -> Column:
    """Replace every U+00B4 with an ASCII apostrophe."""
    return F.translate(text, ACUTE_ACCENT, "'")


def normalize_player_name(name: Column) -> Column:
    """U+00B4 as an apostrophe in a name holding no slash; other names unchanged."""
    return F.when(name.contains("/"), name).otherwise(normalize_apostrophe(name))


def parse_int(text: Column) -> Column:
    """A base-10 integer with an optional sign, else null ('' and '-' included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Like ``parse_int`` for 64-bit integers such as game ids."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


# A well-formed shot cell: one slash and exactly one ASCII space, the slash
# before the space ("made/att pct"). Digits are not checked.
SHOT_PATTERN = "^[^ /]*/[^ /]* [^ ]*$"


def shot_is_valid(text: Column) -> Column:
    """'made/att pct': exactly one ASCII space and one slash before it."""
    return text.rlike(SHOT_PATTERN)


def _shot_values(text: Column) -> Column:
    """[made, att, pct] of a valid shot cell, '%' trimmed from both ends of pct."""
    parts = F.split(text, "[ /]", 3)
    return F.transform(parts, lambda p, i: F.when(i == 2, F.btrim(p, F.lit("%"))).otherwise(p))


def split_shots(text: Column) -> Column:
    """struct(valid, made, att, pct) of a stripped shot cell; parts null when invalid.

    The percentage loses every '%' at either end; digits are not checked.
    """
    valid = shot_is_valid(text)
    values = F.when(valid, _shot_values(text))
    return F.struct(
        valid.alias("valid"),
        F.get(values, 0).alias("made"),
        F.get(values, 1).alias("att"),
        F.get(values, 2).alias("pct"),
    )


def expand_cells(cells: Column) -> Column:
    """Widen a row of stripped cell texts into its values.

    A cell holding '/' is a shot cell and gives made, att and pct; any other
    cell gives its text with U+00B4 as an apostrophe. The result is null
    when any shot cell is malformed.
    """

    def one(cell: Column) -> Column:
        return F.when(cell.contains("/"), _shot_values(cell)).otherwise(
            F.array(normalize_apostrophe(cell))
        )

    bad = F.exists(cells, lambda c: c.contains("/") & ~shot_is_valid(c))
    return F.when(~bad, F.flatten(F.transform(cells, one)))


# Between the cells of a row that are handled as one text.
_BETWEEN = "\0"
# Anything but ASCII and Latin letters and signs: it may be white space to strip, or an accent.
_UNUSUAL = "[^\\x00 -~\\u00A1-\\u00B3\\u00B5-\\u024F]"
# A shot cell from its slash on: attempted and percentage texts, the latter without
# outer '%'. What stands before the slash is short and without space.
_SHOT = (
    "/(?<=(?:\\x00|\\A)[^ /\\x00]{0,9}/)([^ /\\x00]*+) %*+"
    "((?:[^ %/\\x00]|%++(?!\\x00|\\z))*+)%*+(?=\\x00|\\z)"
)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def expand_raw_cells(cells: Column) -> Column:
    """``expand_cells`` of a row of texts that are not stripped yet.

    A usual row is widened as one text, which takes a fraction of the time that its
    cells take one by one. Every other row goes through ``expand_cells``.
    """
    general = expand_cells(F.transform(cells, strip_text))

    def widened(text: Column) -> Column:
        values = F.split(F.regexp_replace(text, _SHOT, "\0$1\0$2"), _BETWEEN, -1)
        shots = F.length(text) - F.length(F.replace(text, F.lit("/"), F.lit("")))
        # Each slash widens the row by two values, unless its cell is malformed.
        return _with(values, lambda v: F.when(F.size(v) == F.size(cells) + 2 * shots, v).otherwise(general))

    def outer_space(text: Column) -> Column:
        inside = text.contains(f"{_BETWEEN} ") | text.contains(f" {_BETWEEN}")
        return inside | text.startswith(" ") | text.endswith(" ")

    return _with(
        F.array_join(cells, _BETWEEN),
        lambda text: F.when(text.rlike(_UNUSUAL) | outer_space(text), general).otherwise(widened(text)),
    )


def drop_positions(cells: Column, positions: tuple[int, ...]) -> Column:
    """The array without the elements at the given 0-based positions, order kept."""
    keep = F.lit(list(positions))
    return F.filter(cells, lambda c, i: ~F.array_contains(keep, i))


def period_strings(spans: Column) -> tuple[Column, Column]:
    """Home (spans 1-4) and away (spans 5-8) period scores joined by commas.

    Both are null with fewer than eight spans; later spans are ignored.
    """
    enough = F.size(spans) >= 8
    home = F.when(enough, F.array_join(F.slice(spans, 1, 4), ","))
    away = F.when(enough, F.array_join(F.slice(spans, 5, 4), ","))
    return home, away


def referee_columns(names: Column) -> list[Column]:
    """Three referee slots, filled only when exactly three names are given.

    An empty name gives a null slot.
    """
    three = F.size(names) == 3
    return [F.when(three, F.nullif(F.get(names, i), F.lit(""))) for i in range(3)]


def parse_int_list(text: Column) -> Column:
    """array<int> of comma-separated integers; null if any part is not one."""
    parts = F.split(text, ",", -1)
    ok = F.forall(parts, lambda p: p.rlike(INTEGER_PATTERN))
    return F.when(ok, F.transform(parts, lambda p: p.try_cast("int")))


def parse_int_list_sum(text: Column) -> Column:
    """Sum of comma-separated integers; null if the text, a part or the sum is not an int."""
    values = parse_int_list(text)
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    return total.try_cast("int")


def minutes_to_seconds(text: Column) -> Column:
    """'m:ss' (m any digits, ss 00-59) as seconds, else null."""
    pattern = r"^([0-9]+):([0-5][0-9])\z"
    minutes = F.regexp_extract(text, pattern, 1).try_cast("long")
    seconds = F.regexp_extract(text, pattern, 2).try_cast("long")
    total = F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)
    return F.when(text.rlike(pattern), total.try_cast("int"))


def comma_decimal(text: Column) -> Column:
    """'62,5'-style text (digits, a comma, one digit) as decimal(4,1), else null."""
    dotted = F.regexp_replace(text, ",", ".")
    return F.when(text.rlike(r"^[0-9]+,[0-9]\z"), dotted.try_cast("decimal(4,1)"))


PLAYED_AT_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) - ([0-9]{2}):([0-9]{2})\z"


def played_at_timestamp(text: Column) -> Column:
    """'dd/mm/yyyy - HH:MM' as a timestamp without time zone, else null.

    The timestamp is built from the written fields, so the session time zone
    plays no part (a wall-clock time inside a daylight-saving gap stays as
    written); impossible dates and times give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, PLAYED_AT_PATTERN, i).cast("int")

    built = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(text.rlike(PLAYED_AT_PATTERN), built)
