"""Reading message bytes as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: "Column | str") -> Column:
    """Read binary as UTF-8 text, replacing each invalid byte sequence by U+FFFD.

    NULL stays NULL and valid text is returned unchanged. The replacement
    follows the usual "maximal subpart" rule, the same one Python's
    ``bytes.decode("utf-8", "replace")`` applies.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))

