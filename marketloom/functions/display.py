"""Formatting for dashboard charts and tiles: masked ids, labels and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName, as_column

# Dashboard display formats.
MASK_PREFIX = "***"
MASK_VISIBLE_CHARACTERS = 4
LABEL_SEPARATOR = " - "
MISSING_CATEGORY_LABEL = "None"
CURRENCY_PREFIX = "R$ "
MIN_LABELLED_PERCENT = 3


def mask_id(identifier: ColumnOrName) -> Column:
    """Mask all but the suffix of an id. Masked ids can collide, so apply this after grouping."""
    return F.concat(
        F.lit(MASK_PREFIX), F.right(identifier, F.lit(MASK_VISIBLE_CHARACTERS))
    )


def format_product_label(
    product_id: ColumnOrName,
    category: ColumnOrName,
    missing_label: str = MISSING_CATEGORY_LABEL,
) -> Column:
    """Format a masked product id and its category, e.g. ``***9f3c - garden_tools``."""
    return F.concat(
        mask_id(product_id),
        F.lit(LABEL_SEPARATOR),
        F.coalesce(category, F.lit(missing_label)),
    )


def format_number(
    number: ColumnOrName, decimals: int = 0, grouped: bool = True
) -> Column:
    """Format to fixed decimals (half-even rounding), with thousands separators if ``grouped``."""
    formatted = F.format_number(F.bround(number, decimals), decimals)
    return formatted if grouped else F.replace(formatted, F.lit(","))


def currency_text(
    amount: ColumnOrName, decimals: int = 2, prefix: str = CURRENCY_PREFIX
) -> Column:
    """Format an amount as currency, e.g. ``R$ 1,234.50``."""
    return F.concat(F.lit(prefix), format_number(amount, decimals))


def format_percent(percentage: ColumnOrName, decimals: int = 2) -> Column:
    """Format a percentage with a percent sign, e.g. ``6.57%``."""
    return F.concat(format_number(percentage, decimals, grouped=False), F.lit("%"))


def format_share_label(percentage: ColumnOrName) -> Column:
    """Format a pie slice label, or return an empty string if the slice is too small to label."""
    above_threshold = as_column(percentage) > MIN_LABELLED_PERCENT
    return F.when(above_threshold, format_percent(percentage, 1)).otherwise("")
