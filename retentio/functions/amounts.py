"""Money expressions.

Amounts in the export are text with a decimal comma (``9,99``). They are
parsed into ``DECIMAL(18,4)``, never binary floating point, until a ratio
or an average is taken.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions._util import col
from retentio.functions.labels import contains_any

AMOUNT_TYPE = "decimal(18,4)"

# Frequency words that mark a yearly and a monthly plan, in English.
ANNUAL_TOKENS = ("annual",)
MONTHLY_TOKENS = ("monthly",)
# The same words with their French spellings, as some exports write them.
ANNUAL_TOKENS_BILINGUAL = ("annual", "annuel")
MONTHLY_TOKENS_BILINGUAL = ("monthly", "mensuel")


def parse_amount(c) -> Column:
    """Every comma becomes a point, then the text is read as a decimal; null when that fails.

    ``-9,99`` gives -9.99 and ``12.50`` gives 12.50, but ``1.234,50`` (with a
    thousands separator) is not a number and gives null.
    """
    return F.translate(col(c), ",", ".").try_cast(AMOUNT_TYPE)


def parse_number(c) -> Column:
    """Like :func:`parse_amount`, but with all decimals of the text, as a double."""
    text = F.trim(F.translate(col(c), ",", "."))
    # Words such as NaN and suffixes such as 5d are numbers to a cast, not to the export.
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def monthly_amount(amount, frequency, annual_tokens=ANNUAL_TOKENS,
                   monthly_tokens=MONTHLY_TOKENS) -> Column:
    """Amount booked per calendar month of a subscription, as a double.

    A missing amount counts as 0. Yearly plans book a twelfth per month,
    monthly plans the whole amount, and every other plan (weekly, unknown)
    books 0. The amounts therefore do not sum to cash received: a year
    touches 13 calendar months.
    """
    a = F.coalesce(col(amount).cast("double"), F.lit(0.0))
    return (
        F.when(contains_any(frequency, annual_tokens), a / F.lit(12.0))
        .when(contains_any(frequency, monthly_tokens), a)
        .otherwise(F.lit(0.0))
    )
