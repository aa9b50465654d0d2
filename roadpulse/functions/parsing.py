"""Typed reading of text fields from the feed.

Coordinates and thumbs-up counts arrive as text (or as JSON numbers read
as their spelling).  These helpers turn them into numbers with built-in
expressions only, so they stay inside whole-stage code generation, and
return null instead of failing on dirty input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal number may consist of (with surrounding white space).
DECIMAL_CHARS = "0123456789.+-eE \t\r\n"
# Characters an integer may consist of (with surrounding white space).
INTEGER_CHARS = "0123456789+- \t\r\n"

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# An object without lists or further objects, such as an alert.
_FLAT_OBJECT = r"\{(?:[^\"{}\[\]]++|" + JSON_STRING + r")*+\}"
# Text up to the next comma outside strings and flat objects.
_UP_TO_COMMA = r"(?:[^\",{]++|" + JSON_STRING + "|" + _FLAT_OBJECT + r"|\{)*+(?:,|$)"
# The next number outside strings, after all that stands before it.
_NEXT_NUMBER = r"\G((?:[^\"0-9-]++|" + JSON_STRING + r")*+)(-?[0-9][0-9.eE+-]*+)"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only(text: Column, chars: str) -> Column:
    """True when ``text`` holds no character outside ``chars``."""
    return F.translate(text, chars, "") == F.lit("")


def decimal_or_null(text) -> Column:
    """Text trimmed of white space and read as a finite double, else null.

    A character check rules out names such as 'NaN', 'Infinity' and 'n/a'
    and suffixes such as '1.5d'; the cast then rejects malformed numbers
    ('1.2.3', '-', '').  Both are plain expressions, cheaper per row than a
    regular expression.
    """
    t = _col(text)
    value = F.when(_only(t, DECIMAL_CHARS), t.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def integer_or_null(text) -> Column:
    """Text read as a 32-bit integer, else null (empty, fractional, overflow)."""
    t = _col(text)
    return F.when(_only(t, INTEGER_CHARS), t.try_cast("int"))


def numbers_as_text(json_text) -> Column:
    """JSON text with every number put in quotes, so that parsing keeps its spelling."""
    return F.regexp_replace(_col(json_text), F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def object_members(json_text) -> Column:
    """The members of a JSON object as written, names included, for objects of any depth.

    The text between the outer braces is cut at its commas outside strings
    and flat objects, so that a list of alerts gives one piece for each alert.
    A piece begins a member if all brackets before it are closed.
    """

    def step(at: Column, piece: Column) -> Column:
        bare = F.regexp_replace(piece, JSON_STRING, "")
        opened = F.length(F.translate(bare, "}]", "")) - F.length(F.translate(bare, "{[", ""))
        begins = (at["depth"] == 0) & (piece != "")
        return F.struct(
            (at["place"] + F.length(piece)).alias("place"),
            (at["depth"] + opened).alias("depth"),
            F.when(begins, F.array_append(at["starts"], at["place"])).otherwise(at["starts"]).alias("starts"),
        )

    none = F.struct(F.lit(1).alias("place"), F.lit(0).alias("depth"), F.array().cast("array<int>").alias("starts"))

    def members(body: Column) -> Column:
        pieces = F.regexp_extract_all(body, F.lit(_UP_TO_COMMA), F.lit(0))
        found = F.aggregate(pieces, none, step, lambda at: F.array_append(at["starts"], at["place"] + 1))
        return _bound(found, lambda starts: cut(body, starts))

    def cut(body: Column, starts: Column) -> Column:
        ends = F.slice(starts, F.lit(2), F.size(starts))
        spans = F.filter(F.arrays_zip(starts.alias("from"), ends.alias("to")), lambda x: x["to"].isNotNull())
        return F.transform(spans, lambda x: F.trim(F.substring(body, x["from"], x["to"] - x["from"] - 1), F.lit(" \t\r\n")))

    return _bound(_col(json_text), lambda text: _bound(F.substring(text, F.lit(2), F.length(text) - 2), members))


def is_single(json_text) -> Column:
    """True when nothing follows the first JSON value: as the content of an array the text is one element."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(json_text), F.lit("]"))) == 1, F.lit(False))


def is_json_object(text) -> Column:
    """True when ``text`` holds exactly one JSON object.

    ``json_object_keys`` is null for invalid JSON and for valid JSON that
    is not an object, and ``is_single`` refuses text after it.  The strict
    parse rules out names and texts in single quotes.
    """
    t = F.trim(_col(text), F.lit(" \t\r\n"))
    strict = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
    return F.coalesce(
        t.startswith("{")
        & t.endswith("}")
        & F.json_object_keys(t).isNotNull()
        & is_single(t)
        & F.from_json(t, "_none string, _corrupt string", strict)["_corrupt"].isNull(),
        F.lit(False),
    )
