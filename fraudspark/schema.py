"""Column names and table schemas of the transaction data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ID = "txn_id"
COPY = "copy_no"
LABEL = "isfraud"
SPLIT = "split"
SCORE = "score"
INPUTS = "inputs"

TRAIN = "train"
TEST = "test"
CLASSES = (0, 1)

TRANSACTION_TYPES = ("CASH-IN", "CASH-OUT", "DEBIT", "PAYMENT", "TRANSFER")
MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)

# Header names and types of a transaction export. Tables use the same names in lower case.
EXPORT_COLUMNS = {
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "nameDest": "string",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "isFraud": "bigint",
    "isFlaggedFraud": "bigint",
}
REQUIRED_HEADERS = ("type", "amount", "isFraud", "nameOrig", "nameDest")
UNLABELLED_HEADERS = tuple(name for name in REQUIRED_HEADERS if name.lower() != LABEL)
BALANCE_HEADERS = (
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

VALUE_COLUMNS = tuple(name.lower() for name in EXPORT_COLUMNS)
REQUIRED_COLUMNS = tuple(name.lower() for name in REQUIRED_HEADERS)
MODEL_KEY = ("run_id", "model_name")

_VALUE_FIELDS = {
    name.lower(): f"{name.lower()} {data_type}"
    for name, data_type in EXPORT_COLUMNS.items()
}
_UNLABELLED_FIELDS = [field for name, field in _VALUE_FIELDS.items() if name != LABEL]

TRANSACTION_SCHEMA = ", ".join(["txn_id bigint", *_VALUE_FIELDS.values()])
FEED_SCHEMA = ", ".join(
    ["txn_id bigint", "received_at timestamp_ntz", *_UNLABELLED_FIELDS]
)
REPORT_SCHEMA = (
    "report_id bigint, txn_id bigint, isfraud bigint, reported_at timestamp_ntz"
)
EXPORT_FILE_SCHEMA = "file_path string, body string"


def validate_required_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``, ignoring case."""
    present = {name.lower() for name in df.columns}
    missing = [
        name for name in dict.fromkeys(map(str.lower, required)) if name not in present
    ]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def validate_integer(setting: str, value: object, min_value: int = 1) -> None:
    """Raise a ``ValueError`` naming the setting unless ``value`` is an integer of at least ``min_value``."""
    if not isinstance(value, int) or value < min_value:
        raise ValueError(
            f"{setting} must be a whole number of at least {min_value}, not {value!r}"
        )


def validate_positive(
    setting: str, value: object, max_value: float = float("inf")
) -> None:
    """Raise a ``ValueError`` naming the setting unless ``value`` is a number in ``(0, max_value]``."""
    if not isinstance(value, int | float) or not 0 < value <= max_value:
        raise ValueError(
            f"{setting} must be a number above 0 and at most {max_value}, not {value!r}"
        )


def validate_count_or_fraction(setting: str, value: object, min_count: int = 1) -> None:
    """Validate a float as a fraction in ``(0, 1]`` and any other value with :func:`validate_integer`."""
    if isinstance(value, float):
        validate_positive(setting, value, 1)
    else:
        validate_integer(setting, value, min_count)


def validate_choice(setting: str, value: object, choices: Iterable[object]) -> None:
    """Raise a ``ValueError`` listing the valid choices unless ``value`` is one of them."""
    choices = list(choices)
    if value not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose from {', '.join(map(repr, choices))}"
        )
