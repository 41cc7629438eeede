"""Domain constants and expressions for stages, run and authorisation types, cards and amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import as_column, isin_ignore_case

# Canonical stage names for pay windows and for clearing runs and items.
WINDOW_STAGES = (
    "Open",
    "Closed",
    "AuthDeclined",
    "Debt",
    "DebtFinal",
    "DebtSettled",
    "DebtManual",
    "NoAuthDone",
)
CLEARING_STAGES = ("Open", "InProcess", "ToSend", "Failed", "Closed")

# Window stages with an outstanding balance.
OWING_STAGES = ("AuthDeclined", "Debt", "DebtFinal", "DebtManual")
# Window stages reported to operators as debt. Includes settled and uncharged windows but excludes manual cases.
REPORTED_DEBT_STAGES = (
    "AuthDeclined",
    "Debt",
    "DebtFinal",
    "DebtSettled",
    "NoAuthDone",
)

# Operations that charge a card, and those that only verify it.
CHARGE_TYPES = ("SALE", "DEBT_RECOVERY")
CARD_CHECK_TYPES = ("PREAUTH", "CARD_VERIFY")

# Daily run types.
CLEARING = "clearing"
PAYMENT = "payment"

# Denylist change types.
ADDED = 1
REMOVED = 2

# Send status of a record published to downstream consumers.
PUBLISHED = 1


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))


def normalized_card_token() -> Column:
    """Lowercase ``token`` so cards are compared case-insensitively."""
    return F.lower("token").alias("token")


def operator_filter(oper_ids: Sequence[int] | None) -> Column:
    """Return a predicate that matches the given operators, or all rows if ``oper_ids`` is None."""
    return F.lit(True) if oper_ids is None else F.col("oper_id").isin(list(oper_ids))


def resolve_code_or_id(code: str | None, oper_id: int | None) -> str | int:
    """Return the operator code or id; exactly one must be given. Ids are unique, but codes may not be."""
    if (code is None) == (oper_id is None):
        raise ValueError("name the operator by its code or by its id")
    return oper_id if code is None else code


def matches_operator(code_or_id: str | int) -> Column:
    """Return whether an ``operators`` row has the given code (str) or id (int)."""
    return F.col("code" if isinstance(code_or_id, str) else "oper_id") == code_or_id


def is_single_operator() -> Column:
    """Return whether an ``operators`` row is an individual operator rather than a group."""
    return isin_ignore_case("entity_type", "operator")


def is_charge() -> Column:
    """Return whether an authorisation is a charge attempt."""
    return isin_ignore_case("operation", *CHARGE_TYPES)


def is_approved() -> Column:
    """Return whether the bank approved an authorisation, or null if there was no response."""
    return F.col("resp_code") == 0


def is_temp_fail() -> Column:
    """Return whether an authorisation failed with a transient technical error."""
    return isin_ignore_case("resp_type", "TEMP_FAIL")


def is_owing() -> Column:
    """Return whether a pay window's stage indicates an outstanding balance."""
    return isin_ignore_case("stage", *OWING_STAGES)


def is_published() -> Column:
    """Return whether a record was published to downstream consumers. The result is never null."""
    return F.col("kafka_send_status").eqNullSafe(PUBLISHED)


def run_kind() -> Column:
    """Derive the run type (payment or clearing) from ``cld_id``."""
    return F.when(F.lower("cld_id").contains(PAYMENT), PAYMENT).otherwise(CLEARING)


def explode_run_kinds() -> Column:
    """Explode each row into one row per run type."""
    return F.explode(F.lit([CLEARING, PAYMENT]))


def to_major_units(amount: Column | str) -> Column:
    """Convert minor currency units to whole major units, rounding half up with exact decimal arithmetic."""
    return F.round(as_column(amount).cast("decimal(19,0)") / 100).cast("bigint")
