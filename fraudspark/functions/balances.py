"""Features that compare the sender's and recipient's balance changes with the transaction amount."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudspark.functions.columns import finite_or_null, to_indicator, null_as_false
from fraudspark.schema import MONEY_COLUMNS, validate_choice, validate_required_columns

# Columns that leak the label or are identifiers rather than features.
LEAKY_COLUMNS = ("step", "nameorig", "namedest", "isflaggedfraud")


@dataclass(frozen=True)
class TransactionSide:
    """One party to a transaction, and the transaction types for which its balance must change by the amount."""

    name: str
    before: str
    after: str
    direction: float
    checked_types: tuple[str, ...]

    @property
    def change_name(self) -> str:
        return f"balance_change_{self.name}"

    @property
    def error_name(self) -> str:
        return f"{self.name}_balance_error"

    def is_checked(self) -> Column:
        """Return true for transaction types that are expected to change this balance."""
        return col("type").isin(*self.checked_types)

    def change(self) -> Column:
        """Return the new balance minus the old balance."""
        return col(self.after) - col(self.before)

    def gap(self) -> Column:
        """Return the actual balance change minus the change expected from the amount."""
        return self.change() - col("amount") * self.direction


SENDER = TransactionSide(
    "orig", "oldbalanceorg", "newbalanceorig", -1.0, ("CASH-OUT", "TRANSFER")
)
RECIPIENT = TransactionSide(
    "dest", "oldbalancedest", "newbalancedest", 1.0, ("CASH-IN", "TRANSFER")
)
SIDES = (SENDER, RECIPIENT)

BALANCE_SOURCE_COLUMNS = ("type", *MONEY_COLUMNS)
DERIVED_FEATURES = (
    *(side.change_name for side in SIDES),
    *(side.error_name for side in SIDES),
)
NUMERIC_FEATURES = (*MONEY_COLUMNS, *DERIVED_FEATURES)


def override_checked_types(
    checked_types: Mapping[str, Sequence[str]],
) -> tuple[TransactionSide, ...]:
    """Return both sides, overriding their checked transaction types by side name (``orig`` or ``dest``)."""
    for name in checked_types:
        validate_choice("side", name, [side.name for side in SIDES])
    return tuple(
        replace(
            side, checked_types=tuple(checked_types.get(side.name, side.checked_types))
        )
        for side in SIDES
    )


def with_finite_money(transactions: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts and balances with null."""
    return transactions.withColumns(
        {name: finite_or_null(name) for name in MONEY_COLUMNS}
    )


def with_balance_features(
    transactions: DataFrame,
    tolerance: float = 0.0,
    sides: tuple[TransactionSide, ...] = SIDES,
) -> DataFrame:
    """Add each side's balance change and a 0/1 flag for a mismatch between that change and the amount.

    A missing value counts as a mismatch. With the default ``tolerance``, so does floating-point rounding
    error; use 0.005 to ignore differences of up to half a cent.
    """
    validate_required_columns(transactions, BALANCE_SOURCE_COLUMNS)
    changes = {side.change_name: side.change() for side in sides}
    errors = {
        side.error_name: to_indicator(
            side.is_checked() & ~null_as_false(F.abs(side.gap()) <= tolerance)
        )
        for side in sides
    }
    return with_finite_money(transactions).withColumns(changes | errors)


def drop_leaky_columns(transactions: DataFrame) -> DataFrame:
    """Drop the upstream fraud flag, the account names and the hourly time step, if present."""
    return transactions.drop(*LEAKY_COLUMNS)
