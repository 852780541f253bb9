"""The ledger: categorised bookings of the main account, one row per export line.

Plan: filter the main account -> type dates and amounts -> label
expense/income -> rule cascade -> budget group -> keep each (file_name,
line_no) once -> dense ids. Every step before the de-duplication is a
projection or filter inside one whole-stage-codegen span; the only shuffles
are the de-duplication and, when ids are wanted, the range partitioning that
numbers the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.amounts import amount_cents, normalize_amount, parse_amount
from kassa.functions.dates import parse_iso_date
from kassa.operators.groups import BudgetGroups
from kassa.operators.ids import dense_ids, text_key
from kassa.operators.layout import unique_rows
from kassa.operators.rule_index import TEXT_FIELDS, first_rules, text_hash
from kassa.operators.rules import RuleSet
from kassa.schemas import LEDGER_COLUMNS

# The sub-account whose bookings form the ledger; compared exactly.
MAIN_ACCOUNT = "Personal Account"

EXPENSE = "expense"
INCOME = "income"

# Ledger ids follow this order (ascending, NULLs last) ...
ID_ORDER = [
    "booking_date",
    "amount",
    "account_id",
    "sender_or_recipient",
    "booking_type",
    "description",
    "currency",
    "raw_category",
]
# ... and the position in the export decides between otherwise equal bookings.
ID_TIE_BREAK = ["file_name", "line_no"]


def id_range_keys():
    """Where the id ranges are cut: the leading columns, and one short text for all
    that follow. File and line end it, so equal bookings spread over several tasks."""
    return [F.col("booking_date"), F.col("amount"), F.col("account_id"), text_key([*ID_ORDER[3:], *ID_TIE_BREAK])]


def main_account(raw: DataFrame, account_type: str = MAIN_ACCOUNT) -> DataFrame:
    """Rows of the main account only; 'personal account', trailing spaces and NULL are other accounts."""
    return raw.where(F.col("account_type") == F.lit(account_type))


def typed_staging(raw: DataFrame) -> DataFrame:
    """Typed bookings: dates, exact decimal amount, whole cents and lower-cased bank category.

    ``raw`` carries the export's text columns and ``normalized_amount`` (or just
    ``amount`` in European text, which is normalised here). Malformed amount or
    date text fails the job; empty text is NULL.
    """
    text = F.col("normalized_amount") if "normalized_amount" in raw.columns else normalize_amount("amount")
    amount = parse_amount(text)
    optional = {c: F.col(c) if c in raw.columns else F.lit(None).cast("string") for c in ("account_type", "valuta_date", "iban")}
    return raw.select(
        "file_name",
        "line_no",
        "account_id",
        optional["account_type"].alias("account_type"),
        parse_iso_date("booking_date").alias("booking_date"),
        parse_iso_date(optional["valuta_date"]).alias("valuta_date"),
        "sender_or_recipient",
        optional["iban"].alias("iban"),
        "booking_type",
        "description",
        "currency",
        amount.alias("amount"),
        amount_cents(amount).alias("amount_cents"),
        F.lower("category").alias("raw_category"),
    )


def transaction_type(amount: str = "amount"):
    """``expense`` below zero, ``income`` otherwise (zero and NULL included)."""
    return F.when(F.col(amount) < 0, F.lit(EXPENSE)).otherwise(F.lit(INCOME))


def categorize(staged: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``category`` (first matching rule, else the bank's category) and ``rule_priority``."""
    return rules.apply(staged, category="category", priority="rule_priority", fallback="raw_category")


# Export columns the ledger is derived from.
LEDGER_INPUTS = [
    "file_name",
    "line_no",
    "account_id",
    "booking_date",
    "sender_or_recipient",
    "booking_type",
    "description",
    "category",
    "amount",
    "currency",
]


def classify(lines: DataFrame, rules: RuleSet, groups: BudgetGroups) -> DataFrame:
    """Type, label, categorise and group export lines (``LEDGER_INPUTS`` columns).

    Three projections in one code-generated stage: typed fields with the
    lower-cased text the pattern rules read, then the winning rule's position,
    then category, priority and budget group.
    """
    text = F.col("normalized_amount") if "normalized_amount" in lines.columns else normalize_amount("amount")
    typed = lines.select(
        "file_name",
        "line_no",
        "account_id",
        parse_iso_date("booking_date").alias("booking_date"),
        "sender_or_recipient",
        "booking_type",
        "description",
        "currency",
        parse_amount(text).alias("amount"),
        F.lower("category").alias("raw_category"),
    )
    typed = typed.select("*", *rules.lowered_columns().values())
    hit = "__rule_hit"
    passed = ["file_name", "line_no", "account_id", "booking_date", "sender_or_recipient", "booking_type",
              "description", "currency", "amount", "raw_category"]
    indexed = typed.select(*passed, rules.first_match(rules.lowered_refs()).alias(hit))
    category, priority = rules.outcome(F.col(hit), F.col("raw_category"))
    return indexed.select(
        *passed,
        amount_cents("amount").alias("amount_cents"),
        transaction_type().alias("transaction_type"),
        category.alias("category"),
        priority.alias("rule_priority"),
        groups.group_of(category).alias("parent_category"),
    )


def ledger_rows(
    export_lines: DataFrame,
    rules: RuleSet,
    groups: BudgetGroups,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Categorised main-account bookings without ids, one row per (file_name, line_no).

    The account filter runs on the raw text column, so it reaches the scan.
    Lines are classified first and de-duplicated last, over the key and only
    the ``columns`` a caller needs: copies of a line are identical, so their
    classified rows are too, and ``distinct`` becomes a hash aggregate over
    narrow rows instead of a sort of every column, free text included.
    """
    lines = main_account(export_lines).select(*LEDGER_INPUTS)
    classified = classify(lines, rules, groups)
    keep = list(columns) if columns is not None else [c for c in classified.columns if c not in ID_TIE_BREAK]
    return unique_rows(classified.select(*ID_TIE_BREAK, *keep))


def ledger_columns(rows: DataFrame, with_keys: bool = False) -> DataFrame:
    """Select the ledger's columns in order (``id`` only if present)."""
    cols = [c for c in LEDGER_COLUMNS if c in rows.columns]
    return rows.select(*(["file_name", "line_no"] if with_keys else []), *cols)


def number_ledger(rows: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Dense ids 1..N in ledger order, independent of partitioning.

    With ``wanted`` only the rows it holds for are returned, under the same ids.
    """
    if wanted is None:
        return ledger_columns(dense_ids(rows, ID_ORDER, ID_TIE_BREAK, "id", range_by=id_range_keys()))
    row = F.when(wanted, F.struct(*[c for c in LEDGER_COLUMNS if c != "id"])).alias("row")
    numbered = dense_ids(rows, ID_ORDER, ID_TIE_BREAK, "id", range_by=id_range_keys(), keep=[row])
    return numbered.where("row IS NOT NULL").select("id", "row.*").select(*LEDGER_COLUMNS)


def ledger_ids(rows: DataFrame) -> DataFrame:
    """The ids that ``number_ledger`` gives, alone."""
    return dense_ids(rows, ID_ORDER, ID_TIE_BREAK, "id", range_by=id_range_keys(), keep=[])


def categorize_by_account(
    export_lines: DataFrame, account_rules: DataFrame, rules: RuleSet, groups: BudgetGroups
) -> DataFrame:
    """Each booking's category by its account's own rules first and the shared ones second.

    ``rule_source`` tells which decided: ``account`` (with its ``rule_id``), ``shared``,
    or ``bank`` where no rule matched and the bank's category stays.
    """
    lines = main_account(export_lines).select(*LEDGER_INPUTS)
    texts = lines.withColumn("raw_category", F.lower("category"))
    firsts = first_rules(texts, account_rules, "account_id").select(
        "account_id", text_hash("field", "value").alias("text"), "rule")
    hashes = {f"__{f}": text_hash(F.lit(f), f) for f in TEXT_FIELDS}
    # Only hashes of the texts go on from here, so copies of a line are dropped cheaply.
    rows = unique_rows(classify(lines, rules, groups).select(
        *ID_TIE_BREAK, "account_id", "category", "rule_priority", *[h.alias(c) for c, h in hashes.items()]))
    for column in hashes:
        own = firsts.select(F.col("account_id"), F.col("text").alias(column), F.col("rule").alias(f"{column}_rule"))
        rows = rows.join(own, ["account_id", column], "left")
    first = F.least(*[F.col(f"{c}_rule") for c in hashes])  # skips NULLs
    shared = F.when(F.col("rule_priority").isNotNull(), F.lit("shared")).otherwise(F.lit("bank"))
    category = F.when(first.isNotNull(), first["category"]).otherwise(F.col("category"))
    return rows.select(
        *ID_TIE_BREAK, "account_id", category.alias("category"), groups.group_of(category).alias("parent_category"),
        F.when(first.isNotNull(), F.lit("account")).otherwise(shared).alias("rule_source"), first["rule_id"].alias("rule_id"))


def from_statements(statements: DataFrame) -> DataFrame:
    """Loaded rows of the semicolon exports, with their ``account_id``, as the lines ``classify`` takes."""
    day = F.col("buchungstag")
    none = F.lit(None).cast("string")
    return statements.select(
        *ID_TIE_BREAK, "account_id",
        F.when(day != PENDING, F.regexp_replace(day, r"^(\d{2})\.(\d{2})\.(\d{4})$", "$3-$2-$1")).alias("booking_date"),
        none.alias("sender_or_recipient"), F.col("vorgang").alias("booking_type"), F.col("buchungstext").alias("description"),
        none.alias("category"), F.col("umsatz_in_eur").alias("amount"), F.lit("EUR").alias("currency"))


# Stands in the second bank's exports for the date of a booking still to come.
PENDING = "offen"


def both_banks(rows: dict[str, DataFrame]) -> DataFrame:
    """Classified bookings of several sources in one table, each with its ``source``."""
    columns = [*ID_TIE_BREAK, *[c for c in LEDGER_COLUMNS if c != "id"]]
    frames = [r.select(F.lit(source).alias("source"), *columns) for source, r in rows.items()]
    return reduce(DataFrame.unionByName, frames)
