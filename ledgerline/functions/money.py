"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives totals that depend on how
the rows are partitioned, so every total is computed on whole cents instead:
each amount is read in its shortest decimal form, rounded to cents half away
from zero, summed as a decimal and only then turned back into a double.

Spark's cast from double to decimal goes through the shortest decimal text of
the double and rounds half-up on that text, which is exactly this rule
(``1.005`` becomes ``1.01`` even though its binary value is a little below).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.payload import finite_or_null

# Wide enough for any realistic amount; see money_total for those that do not fit.
CENTS_TYPE = "decimal(38,2)"


def to_cents(amount: "Column | str") -> Column:
    """The amount rounded to cents as a decimal; NULL for NULL, NaN, infinities and amounts from 1e36 up."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return finite_or_null(c).try_cast(CENTS_TYPE)


def money_total(amount: "Column | str") -> Column:
    """Aggregate: exact sum of the amounts in cents, as a double; NULL when none.

    Amounts too large for cents are added as doubles, whose spacing there is far above a cent.
    """
    exact, large = F.sum(to_cents(amount)).cast("double"), F.sum(beyond_cents(amount))
    return F.coalesce(exact + large, exact, large)


def beyond_cents(amount: "Column | str") -> Column:
    """The amount where it is finite but too large for :func:`to_cents`, else NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(to_cents(c).isNull(), finite_or_null(c))
