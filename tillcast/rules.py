"""Business rules shared across jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Parameters for receipt filtering, the weather join and promotion eligibility.

    Attributes:
        year: The calendar year of the receipts to process.
        decimals: Coordinates are rounded to this many decimal places to form a *grid cell*. Receipts are
            joined to weather by cell; two decimal places give a cell about a kilometre wide.
        min_temperature: Only readings strictly above this many degrees Celsius enrich a receipt.
        promo_temperature: The cold-drinks promotion runs strictly above this many degrees Celsius.
    """

    year: int = 2022
    decimals: int = 2
    min_temperature: float = 0.0
    promo_temperature: float = 25.0


DEFAULT_RULES = Rules()
