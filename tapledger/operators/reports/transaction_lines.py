"""Transaction report lines: authorisations enriched with operator code, card and business day.

Cards are joined on token and windows on payment reference. Neither join key is unique, so an authorisation yields one
line per combination of matches.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.digests import content_digest, row_hash
from tapledger.functions.payments import normalized_card_token
from tapledger.plans.joins import many_to_many_join, prefilter_by_keys
from tapledger.plans.lineage import get_known_row_count, with_row_count_hint
from tapledger.plans.skew import HotKeys, detect_hot_keys
from tapledger.sinks.report_ledger import REPORT_KEY
from tapledger.sources.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, record

LINE_SCHEMA = record(
    report_date=DATE,
    oper_id=LONG,
    uuid=TEXT,
    card_id=LONG,
    pwid=LONG,
    oper_code=TEXT,
    term_id=TEXT,
    masked_pan=TEXT,
    operation=TEXT,
    resp_code=INT,
    resp_message=TEXT,
    vs=TEXT,
    auth_dttm=TIMESTAMP,
    brand=TEXT,
    rrn=TEXT,
    amount=LONG,
    business_day=DATE,
)

_LOOKUP_COLUMNS = ("card_id", "pwid", "oper_code", "masked_pan", "vs", "business_day")
_AUTH_COLUMNS = [
    name for name in LINE_SCHEMA.names if name not in (*REPORT_KEY, *_LOOKUP_COLUMNS)
]


def select_auth_columns(auths: DataFrame) -> DataFrame:
    """Select the report key, the ``token`` and ``vs`` join keys, and the authorisation columns used in the report."""
    time_columns = {
        "report_date": F.to_date("timestmp"),
        "auth_dttm": F.col("timestmp"),
    }
    return (
        auths.dropna(subset=["timestmp"])
        .withColumns(time_columns)
        .select(*REPORT_KEY, normalized_card_token(), "vs", *_AUTH_COLUMNS)
    )


def card_columns(cards: DataFrame, *scope: str) -> DataFrame:
    """Select the ``token`` join key and the card columns used in the report."""
    return cards.select(
        *scope, normalized_card_token(), F.col("id").alias("card_id"), "masked_pan"
    )


def window_columns(windows: DataFrame, *scope: str) -> DataFrame:
    """Select the ``vs`` join key and the pay window columns used in the report."""
    return windows.select(
        *scope, "vs", "pwid", F.to_date("open_dttm").alias("business_day")
    )


class LookupTable(Protocol):
    """A joinable lookup table of cards or pay windows."""

    def join_to(self, df: DataFrame, key_source: DataFrame) -> DataFrame:
        """Left join ``df`` to this table. ``key_source`` has the same join keys as ``df`` and is cheap to sample."""


class _ScannedLookupTable:
    """A lookup table scanned directly from its source. Hot keys are detected on the first join and cached."""

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], n_rows: int | None
    ) -> None:
        self.table = with_row_count_hint(table.dropna(subset=list(join_keys)), n_rows)
        self.on = join_keys

    @cached_property
    def hot(self) -> HotKeys:
        return detect_hot_keys(self.table, self.on)

    def join_to(self, df: DataFrame, key_source: DataFrame) -> DataFrame:
        return many_to_many_join(
            df,
            prefilter_by_keys(self.table, key_source, self.on),
            self.on,
            like=key_source,
            hot_partners=self.hot,
        )


class TransactionLookups:
    """The card, window and operator lookups used to enrich authorisations."""

    def __init__(
        self, cards: LookupTable, windows: LookupTable, operators: DataFrame
    ) -> None:
        self._partners = (cards, windows)
        self._codes = operators.select("oper_id", F.col("code").alias("oper_code"))

    @classmethod
    def of_tables(
        cls,
        cards: DataFrame,
        windows: DataFrame,
        operators: DataFrame,
        *,
        same_operator: bool = False,
        n_cards: int | None = None,
        n_windows: int | None = None,
    ) -> "TransactionLookups":
        """Build lookups directly from the source tables. With ``same_operator``, rows must also match on ``oper_id``.

        If known, pass ``n_cards`` (cards with a token) and ``n_windows`` (windows with a reference) to avoid a count scan.
        """
        scope = ["oper_id"] if same_operator else []
        return cls(
            _ScannedLookupTable(
                card_columns(cards, *scope), [*scope, "token"], n_cards
            ),
            _ScannedLookupTable(
                window_columns(windows, *scope), [*scope, "vs"], n_windows
            ),
            operators,
        )

    def report(self, auths: DataFrame) -> DataFrame:
        """Build the report lines for the given authorisations."""
        return self._matched(
            select_auth_columns(auths), get_known_row_count(auths)
        ).select(*LINE_SCHEMA.names)

    def digests(self, auths: DataFrame) -> DataFrame:
        """Compute the :func:`line_digests` of :meth:`report`, passing only keys and hashes through the joins."""
        return _aggregate_report_digests(
            self._matched(
                _hash_auth_columns(select_auth_columns(auths)),
                get_known_row_count(auths),
            )
        )

    def _matched(self, auths: DataFrame, n_auths: int | None) -> DataFrame:
        enriched = with_row_count_hint(auths, n_auths)
        for lookup in self._partners:
            enriched = lookup.join_to(enriched, auths)
        return enriched.join(self._codes, "oper_id", "left").withColumn(
            "vs", F.when(F.isnotnull("pwid"), F.col("vs"))
        )


def line_digests(lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` and a ``digest`` covering every column of every line, per day and operator."""
    return _aggregate_report_digests(_hash_auth_columns(lines))


def _hash_auth_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("own", row_hash(*_AUTH_COLUMNS)).drop(*_AUTH_COLUMNS)


def _aggregate_report_digests(df: DataFrame) -> DataFrame:
    return df.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("n_lines"),
        content_digest("own", *_LOOKUP_COLUMNS).alias("digest"),
    )
