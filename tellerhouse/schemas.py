"""Schemas for input and warehouse tables, and SCD Type 2 dimension definitions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from tellerhouse.storage.warehouse import HistoryTable, SparseTable, Table

# Fields of the three file feeds, in source file order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
TERMINAL_FIELDS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_FIELDS = ("entry_dt", "passport_num")

_AUDIT_COLUMNS = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_RUN_COLUMN = "run_ts timestamp_ntz"


def text_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{field} string" for field in fields)


# The bank's operational tables.
SOURCE_SCHEMAS = {
    "bank_clients": (
        "client_id string, last_name string, first_name string, patronymic string, date_of_birth timestamp_ntz, "
        f"passport_num string, passport_valid_to timestamp_ntz, phone string, {_AUDIT_COLUMNS}"
    ),
    "bank_accounts": f"account string, valid_to timestamp_ntz, client string, {_AUDIT_COLUMNS}",
    "bank_cards": f"card_num string, account string, {_AUDIT_COLUMNS}",
}

# Landed inputs. ``run_ts`` identifies the daily run that ingested the row.
LANDED_SCHEMAS = {
    **{name: f"{schema}, {_RUN_COLUMN}" for name, schema in SOURCE_SCHEMAS.items()},
    "transaction_feed": f"{text_schema(TRANSACTION_FIELDS)}, {_RUN_COLUMN}",
    "atm_feed": f"{text_schema(TRANSACTION_FIELDS)}, {_RUN_COLUMN}",
    "terminal_feed": f"{text_schema(TERMINAL_FIELDS)}, {_RUN_COLUMN}",
    "blacklist_feed": f"{text_schema(BLACKLIST_FIELDS)}, {_RUN_COLUMN}",
    "drop_files": f"file_name string, {_RUN_COLUMN}, file_bytes binary",
    "legacy_account_hist": (
        "account_num string, valid_to timestamp_ntz, client string, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    ),
    "review_labels": "transaction_id string, is_fraud int, reviewed_ts timestamp_ntz",
    "load_marks": "schema_name string, table_name string, max_update_dt timestamp_ntz",
}

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    "trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, "
    f"oper_type string, oper_result string, terminal string, {_RUN_COLUMN}",
    partition_by=("run_ts",),
)
FACT_BLACKLIST = Table(
    "fact_blacklist", f"passport_num string, entry_dt timestamp_ntz, {_RUN_COLUMN}"
)
FRAUD_REPORT = Table(
    "fraud_report",
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type int, report_dt timestamp_ntz",
)
LOAD_MARKS = Table("load_marks", LANDED_SCHEMAS["load_marks"])
LANDING_TERMINALS = SparseTable("landing_terminals", LANDED_SCHEMAS["terminal_feed"])
LANDING_BLACKLIST = SparseTable("landing_blacklist", LANDED_SCHEMAS["blacklist_feed"])
TRANSACTION_REJECTS = SparseTable(
    "transaction_rejects", f"{LANDED_SCHEMAS['transaction_feed']}, reason string"
)
QUARANTINE = SparseTable(
    "quarantine",
    f"source string, {_RUN_COLUMN}, raw_key string, reason string, record string",
)
FILE_LOG = Table(
    "file_log",
    f"{_RUN_COLUMN}, file_name string, feed string, status string, rows_read bigint, rows_rejected bigint, size bigint",
)


class WatermarkKey(NamedTuple):
    """Key of a high-water mark in the control table."""

    schema_name: str
    table_name: str


CLIENTS_WATERMARK = WatermarkKey("BANK", "CLIENTS")
ACCOUNTS_WATERMARK = WatermarkKey("BANK", "ACCOUNTS")
CARDS_WATERMARK = WatermarkKey("BANK", "CARDS")
TERMINALS_WATERMARK = WatermarkKey("DWH", "TERMINALS")
BLACKLIST_WATERMARK = WatermarkKey("DWH", "PSSPRT_BLCKLST")
REPORT_WATERMARK = WatermarkKey("DWH", "REPORT")


@dataclass(frozen=True)
class TextField:
    """A dimension's string column, truncated to ``width``. ``source`` is the input column name, if different."""

    name: str
    width: int
    source: str | None = None
    strip_spaces: bool = False
    tracked: bool = True

    sql_type = "string"

    @property
    def source_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TimestampField:
    """A dimension's timestamp column. If ``defaulted`` is set, nulls are replaced with 1900-01-01."""

    name: str
    defaulted: bool = False
    tracked: bool = True

    sql_type = "timestamp_ntz"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension loaded from full snapshots of ``source``.

    A change in a tracked attribute creates a new version; changes in other attributes do not.
    A ``dated`` source provides its own change timestamps. Other sources use the run timestamp.
    """

    name: str
    source: str
    mark: WatermarkKey
    key_field: TextField
    fields: tuple[TextField | TimestampField, ...]
    dated: bool = True

    @property
    def key(self) -> str:
        return self.key_field.name

    @property
    def attributes(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def tracked(self) -> list[str]:
        return [field.name for field in self.fields if field.tracked]

    def keeping_null_expiry(self) -> Dimension:
        """Return a copy that preserves null timestamps, for banks where a null expiry means "never expires"."""
        fields = [
            (
                replace(field, defaulted=False)
                if isinstance(field, TimestampField)
                else field
            )
            for field in self.fields
        ]
        return replace(self, fields=tuple(fields))

    @cached_property
    def table(self) -> HistoryTable:
        """The history table. ``run_ts`` and ``closed_run_ts`` are the runs that wrote a version and its successor."""
        scd_columns = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
        return HistoryTable(
            f"dim_{self.name}",
            f"{self._schema}, {scd_columns}, {_RUN_COLUMN}, closed_run_ts timestamp_ntz",
        )

    @cached_property
    def staging_table(self) -> Table:
        schema = (
            f"{_RUN_COLUMN}, change_ts timestamp_ntz, {self._schema}, {_AUDIT_COLUMNS}"
        )
        return Table(f"stage_{self.name}", schema, partition_by=("run_ts",))

    @property
    def _schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.sql_type}" for field in (self.key_field, *self.fields)
        )


# Widths match the warehouse's text column lengths, in characters.
CLIENTS = Dimension(
    name="clients",
    source="bank_clients",
    mark=CLIENTS_WATERMARK,
    key_field=TextField("client_id", 20),
    fields=(
        TextField("last_name", 100),
        TextField("first_name", 100),
        TextField("patronymic", 100),
        TimestampField("date_of_birth", tracked=False),
        TextField("passport_num", 15),
        TimestampField("passport_valid_to", defaulted=True),
        TextField("phone", 20),
    ),
)
ACCOUNTS = Dimension(
    name="accounts",
    source="bank_accounts",
    mark=ACCOUNTS_WATERMARK,
    key_field=TextField("account_num", 20, source="account"),
    fields=(TimestampField("valid_to", defaulted=True), TextField("client", 20)),
)
CARDS = Dimension(
    name="cards",
    source="bank_cards",
    mark=CARDS_WATERMARK,
    key_field=TextField("card_num", 20, strip_spaces=True),
    fields=(TextField("account_num", 20, source="account"),),
)
TERMINALS = Dimension(
    name="terminals",
    source="terminal_feed",
    mark=TERMINALS_WATERMARK,
    key_field=TextField("terminal_id", 30),
    fields=(
        TextField("terminal_type", 50),
        TextField("terminal_city", 50),
        TextField("terminal_address", 100),
    ),
    dated=False,
)

BANK_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*BANK_DIMENSIONS, TERMINALS)
