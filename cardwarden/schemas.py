"""Fixed names, widths, labels and record layouts of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt

# Open end of a current SCD2 version.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)

# Default run time of the fraud rules: the load time of the last day of March 2026.
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0)

# Report labels of the four fraud rules (bank's wording, kept verbatim):
# passport expired or blocked, contract not in force,
# operations in different cities within an hour, amount probing.
LABEL_BAD_PASSPORT = "ПРОСРОЧЕН ИЛИ ЗАБЛОКИРОВАН ПАСПОРТ"
LABEL_EXPIRED_CONTRACT = "НЕДЕЙСТВУЮЩИЙ ДОГОВОР"
LABEL_CITY_HOP = "ОПЕРАЦИИ В РАЗНЫХ ГОРОДАХ В ТЕЧЕНИЕ ЧАСА"
LABEL_AMOUNT_PROBING = "ПОДБОР СУММЫ"
RULE_LABELS = (LABEL_BAD_PASSPORT, LABEL_EXPIRED_CONTRACT, LABEL_CITY_HOP, LABEL_AMOUNT_PROBING)

# Operation results the rules look for, compared exactly.
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Quarantine reasons, in the order they are tested.
REASONS = ("null_key", "key_too_long", "bad_date", "bad_amount", "value_too_long", "conflicting_key")

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")


@dataclass(frozen=True)
class Entity:
    """Layout of one daily-file entity.

    ``widths`` gives the maximum length of each raw text column; ``date_col``
    and ``amount_col`` name the columns that are parsed; ``snapshot`` says
    whether each file is a full list (absent keys are deletions) or an
    increment (nothing is ever deleted).
    """

    name: str
    raw_table: str
    file_kind: str
    key: str
    payload: tuple[str, ...]
    widths: dict
    date_col: str | None
    date_required: bool
    amount_col: str | None
    snapshot: bool

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) + self.payload

    @property
    def typed_schema(self) -> str:
        """The typed columns as a schema string."""
        types = {self.date_col: "timestamp_ntz", self.amount_col: "decimal(10,2)"}
        return ", ".join(f"{c} {types.get(c, 'string')}" for c in self.columns)

    def file_of(self, day: dt.date) -> str:
        """Name of this entity's daily file."""
        prefix, extension = FILE_PATTERNS[self.file_kind]
        return f"{prefix}{day:%Y%m%d}{extension}".replace("\\", "")


TRANSACTIONS = Entity(
    name="transactions",
    raw_table="txn_file",
    file_kind="transactions",
    key="transaction_id",
    payload=("transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"),
    widths={"transaction_id": 11, "card_num": 19, "oper_type": 20, "oper_result": 20, "terminal": 15},
    date_col="transaction_date",
    date_required=True,
    amount_col="amount",
    snapshot=False,
)

BLACKLIST = Entity(
    name="blacklist",
    raw_table="blacklist_file",
    file_kind="blacklist",
    key="passport",
    payload=("passport_date",),
    widths={"passport": 11},
    date_col="passport_date",
    date_required=False,
    amount_col=None,
    snapshot=True,
)

TERMINALS = Entity(
    name="terminals",
    raw_table="terminal_file",
    file_kind="terminals",
    key="terminal_id",
    payload=("terminal_type", "terminal_city", "terminal_address"),
    widths={"terminal_id": 6, "terminal_type": 4, "terminal_city": 40, "terminal_address": 80},
    date_col=None,
    date_required=False,
    amount_col=None,
    snapshot=True,
)

ENTITIES = (TRANSACTIONS, BLACKLIST, TERMINALS)

# Daily file names: kind -> (prefix, extension).  The date is yyyyMMdd.
FILE_PATTERNS = {
    "transactions": (r"transactions_", r"\.txt"),
    "blacklist": (r"passport_blacklist_", r"\.xlsx"),
    "terminals": (r"terminals_", r"\.xlsx"),
}
FILE_KINDS = ("transactions", "blacklist", "terminals")

BANK_TABLES = ("bank_clients", "bank_accounts", "bank_cards")
