"""Helpers for decoding JSON payloads with Spark's JSON reader."""

from pyspark.sql import Column
from pyspark.sql import functions as F

def is_json_object(text: "Column | str") -> Column:
    """True when the text is one JSON object, False otherwise, NULL stays False.

    The only field asked for has a name that no payload uses, so no conversion
    can fail. ``NaN`` and ``Infinity`` tokens, as Python's ``json`` module
    writes them, are accepted.
    """
    return parse_object(text, "`_no such field_`: string").isNotNull()


_JSON = {"allowSingleQuotes": "false"}


def parse_object(text: "Column | str", fields: str) -> Column:
    """The text as a struct if it is exactly one JSON object, else NULL.

    ``fields`` lists them as in ``name: type, ...``. Spark's reader stops at the end of the first value, so the text is read as
    the only element of an array; anything after the object then fails or adds
    elements. Only a closing bracket could end that array early. A text that has
    one after a brace must also stand as a value within an object.
    """
    c = F.col(text) if isinstance(text, str) else text
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<struct<{fields}>>", _JSON)
    inside = F.from_json(F.concat(F.lit('{"value":'), c, F.lit(',"closed":1}')), "closed int", _JSON)["closed"]
    whole = F.when(c.rlike(r"\}\s*\]"), inside.isNotNull()).otherwise(True)
    # The lambda names the parsed array, so that it isn't parsed again for its element.
    only = F.transform(F.array(found), lambda x: F.when((F.size(x) == 1) & whole, F.get(x, F.lit(0))))
    return F.get(only, F.lit(0))


def written(text: "Column | str", name: str) -> Column:
    """The field ``name`` of a JSON object as Spark reads it into text, whatever its type."""
    return F.from_json(text, f"struct<`{name}`: string>", _JSON)[name]


def text_of(value: Column, written: Column) -> Column:
    """A JSON field as text if it is a string or a number; NULL for booleans, arrays and objects.

    ``value`` is the field as a variant, which tells its type but shortens
    numbers (12.00 to 12, many digits to an exponent). Numbers are therefore
    taken from ``written``: whole ones keep their digits, others are the shortest
    text of their double value.
    """
    kind = F.schema_of_variant(value)
    number = F.replace(written, F.lit('"'), F.lit(""))
    return F.when(kind == "STRING", value.cast("string")).when(kind.rlike("^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"), number)


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)


def truncate_to_long(col: Column) -> Column:
    """Truncate a double toward zero to a whole number; NULL when out of range."""
    return finite_or_null(col).try_cast("bigint")
