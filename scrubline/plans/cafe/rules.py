"""Business rules for cleaning cafe transactions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

AMOUNT_COLUMNS = ("quantity", "price_per_unit", "total_spent")
LABEL_COLUMNS = ("item", "payment_method", "location")

# Inclusive equality tolerances for totals and unit prices, respectively.
HALF_CENT = 0.005
PRICE_TOLERANCE = 1e-6

# Placeholders that the point-of-sale systems write for missing values.
PLACEHOLDERS = ("ERROR", "UNKNOWN")

# Fixed unit prices of the standard menu items.
MENU = {
    "Coffee": 2.0,
    "Cake": 3.0,
    "Cookie": 1.0,
    "Salad": 5.0,
    "Smoothie": 4.0,
    "Sandwich": 4.0,
    "Juice": 3.0,
    "Tea": 1.5,
}

# Lookup for imputing a missing item from its price. JuORCa is juice or cake, SmORSa is smoothie or
# sandwich, and AVGpro marks an order with no known item or price.
ITEM_BY_PRICE = {
    "1": "Cookie",
    "1.5": "Tea",
    "2": "Coffee",
    "2.9": "AVGpro",
    "3": "JuORCa",
    "4": "SmORSa",
    "5": "Salad",
}

# The two normalized item names that each ambiguous label stands for.
AMBIGUOUS_ITEMS = {"juorca": ("juice", "cake"), "smorsa": ("smoothie", "sandwich")}
PAIR_BY_ITEM = {
    item: label for label, items in AMBIGUOUS_ITEMS.items() for item in (label, *items)
}

# Date formats that the point-of-sale systems are known to send.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm:ss",
)


@dataclass(frozen=True)
class CafeRules:
    """Configurable rules for cleaning transactions.

    The fallback price is the mean menu price to one decimal, and the fallback date is a sentinel for "unknown".
    The last two flags parse amounts like a database cast: unparseable values raise an error, and blanks become zero.
    """

    placeholders: tuple[str, ...] = PLACEHOLDERS
    menu: Mapping[str, float] = field(default_factory=MENU.copy)
    item_by_price: Mapping[str, str] = field(default_factory=ITEM_BY_PRICE.copy)
    fallback_price: float = 2.9
    fallback_quantity: float = 1.0
    fallback_label: str = "N/A"
    fallback_date: date = date(2025, 1, 1)
    fail_on_unreadable_amounts: bool = False
    blank_amounts_are_zero: bool = False


DEFAULT_RULES = CafeRules()
