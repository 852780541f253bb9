"""Named jobs: each reads the input tables of one data directory and returns a DataFrame.

Input tables (Parquet, one per name under ``data_dir``):

* ``bank_export``       lines of categorised CSV exports (text fields, file name, line number)
* ``statement_lines``   text lines of semicolon exports with a preamble
* ``export_deliveries`` one row per arrival of an export file
* ``category_rules``    ordered categorisation rules
* ``category_groups``   budget group of each category

Jobs that load or build a table write it under the session's warehouse
directory and return what was written. Reports read the stored ledger when it
was built from exactly the current input files, and build it themselves
otherwise. Parameters such as the chosen category or month are keyword
arguments with the panel's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from functools import cached_property

from kassa.operators import BudgetGroups, RuleSet
from kassa.operators.config import read_configuration
from kassa.operators import quality as Q
from kassa.operators.ids import dense_ids
from kassa.operators.layout import unique_rows
from kassa.plans import budget, ledger as L, ledger_store as S, maintenance, reports, selection
from kassa.functions.dates import MONTH_NAMES
from kassa.plans.periods import month_names, with_period
from kassa.sources import deliveries as D
from kassa.sources.exports import load_categorised, load_versions, with_normalized_amount
from kassa.sources.statements import load_statements, parse_statement_lines, rename_to_ledger
from kassa.session import table_path
from kassa.sources.storage import append_table, newest_version, publish_view, read_version, replace_table, scan_table
from kassa.sources.tables import Tables

RAW_TABLE = "raw_transactions"


class Inputs:
    """Input tables, rules and groups of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)

    @cached_property
    def _configuration(self) -> tuple[RuleSet, BudgetGroups]:
        return read_configuration(self.tables.category_rules, self.tables.category_groups)

    @property
    def rules(self) -> RuleSet:
        return self._configuration[0]

    @property
    def groups(self) -> BudgetGroups:
        return self._configuration[1]

    def ledger_rows(self, columns=None) -> DataFrame:
        """Ledger rows without ids (reports never look at ids), keyed by file and line."""
        return L.ledger_rows(self.tables.bank_export, self.rules, self.groups, columns)

    @cached_property
    def inputs(self) -> tuple[int, int]:
        """Fingerprint of the tables the ledger is built from."""
        names = ("bank_export", "category_rules", "category_groups")
        return S.input_fingerprint(self.spark, [self.tables.path(n) for n in names])

    @cached_property
    def origin(self) -> dict:
        """What stays the same while files arrive: the folder, its rules and groups."""
        names = ("category_rules", "category_groups")
        rules = S.input_fingerprint(self.spark, [self.tables.path(n) for n in names])
        return {"source": self.tables.data_dir, "rules": list(rules)}

    def stored(self, month: int | None = None, with_ids: bool = True) -> DataFrame | None:
        """The stored ledger when it was built from exactly these inputs; with
        ``month`` (1-12) only that month number's folders are read."""
        return S.current_ledger(self.spark, lambda: self.inputs, month=month, with_ids=with_ids)

    def build(self, root: str | None = None) -> DataFrame:
        """Build the ledger, make it the stored table's newest version, and return it as stored."""
        read = self.inputs  # taken before the files are read: later ones make the ledger outdated
        version = S.write_ledger(self.ledger_rows(), root, read, **self.origin)
        return S.stored_bookings(self.spark, version).select(*L.LEDGER_COLUMNS)

    def ledger(self, columns=None, month: int | None = None) -> DataFrame:
        """Ledger columns without ids; ``columns`` narrows what crosses the shuffle.

        Read from the stored build when it is current (only month number
        ``month`` if given, a hint the caller still filters on), else computed.
        """
        stored = self.stored(month, with_ids=False)
        if stored is not None:
            return stored.select(*[c for c in L.LEDGER_COLUMNS if c != "id" and (columns is None or c in columns)])
        return L.ledger_columns(self.ledger_rows(columns))

    def numbered_ledger(self, wanted: Column, month: int | None = None) -> DataFrame:
        """The ledger rows that ``wanted`` holds for, with ids: from the stored build when
        current, else all rows are numbered now."""
        stored = self.stored(month)
        return stored.where(wanted) if stored is not None else L.number_ledger(self.ledger_rows(), wanted)

    def built_ledger(self) -> DataFrame:
        return L.number_ledger(self.ledger_rows())

    def ledger_ids(self) -> DataFrame:
        stored = self.stored()
        return stored.select("id") if stored is not None else L.ledger_ids(self.ledger_rows())

    def accepted(self, ledger: DataFrame) -> DataFrame:
        """Failure count of each of the ledger's four checks."""
        nulls = ledger.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in ("id", "amount")])
        failures = lambda found: found.agg(F.count(F.lit(1)).alias("failures"))
        return Q.check_summary({
            "id_unique": failures(Q.check_unique(ledger, "id")),
            "id_not_null": nulls.select(F.col("id").alias("failures")),
            "amount_not_null": nulls.select(F.col("amount").alias("failures")),
            "category_accepted": failures(Q.check_accepted_values(ledger, "category", self.groups.accepted_categories())),
        })

    def raw_tomorrow(self) -> DataFrame:
        return load_categorised(self.tables.bank_export, D.delivered_files(self.tables.export_deliveries, D.TOMORROW))

    def raw_comdirect(self) -> DataFrame:
        return load_statements(self.tables.statement_lines, D.delivered_files(self.tables.export_deliveries, D.COMDIRECT))

    def staged(self) -> DataFrame:
        return L.typed_staging(L.main_account(self.raw_tomorrow()))

    def staged_copies(self) -> DataFrame:
        """``staged`` with repeated lines still in it. Jobs that need few columns drop
        the copies from those (``unique_rows``), so the others never cross a shuffle."""
        delivered = D.delivered_files(self.tables.export_deliveries, D.TOMORROW)
        return L.typed_staging(L.main_account(self.tables.bank_export.join(delivered, "file_name", "left_semi")))


# ---------------------------------------------------------------- loading


def csv_scan_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the semicolon exports, parsed into the header's columns."""
    return parse_statement_lines(Tables(spark, data_dir).statement_lines)


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its amount rewritten in dot-decimal text."""
    return with_normalized_amount(Tables(spark, data_dir).bank_export)


def load_categorised_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw table of the categorised source with the delivered files' lines, each once."""
    raw = Inputs(spark, data_dir).raw_tomorrow()
    return replace_table(raw, D.check_source(D.TOMORROW), RAW_TABLE, root, notes={"source": data_dir})


def load_preamble_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw table of the semicolon source with the delivered files' parsed lines."""
    raw = Inputs(spark, data_dir).raw_comdirect()
    return replace_table(raw, D.check_source(D.COMDIRECT), RAW_TABLE, root)


def ingest_by_source(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Route every delivery, load the accepted files into their source's raw table,
    and report each delivery's outcome.

    Refused deliveries (unknown source, repeated file) load nothing. The data
    rows of a loaded file are counted in the raw table just written, which holds
    exactly its distinct data lines, so the inputs are scanned once.
    """
    t = Tables(spark, data_dir)
    statuses = D.delivery_status(t.export_deliveries)
    accepted = statuses.where(F.col("status") == F.lit(D.LOADED))
    tomorrow_files = accepted.where(F.col("source") == D.TOMORROW).select("file_name")
    comdirect_files = accepted.where(F.col("source") == D.COMDIRECT).select("file_name")
    tomorrow = load_categorised(t.bank_export, tomorrow_files)
    comdirect = load_statements(t.statement_lines, comdirect_files)
    raw_tomorrow = replace_table(tomorrow, D.TOMORROW, RAW_TABLE, root)
    raw_comdirect = replace_table(comdirect, D.COMDIRECT, RAW_TABLE, root)
    counts = [
        stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(src))
        for stored, src in ((raw_tomorrow, D.TOMORROW), (raw_comdirect, D.COMDIRECT))
    ]
    return D.with_data_rows(statuses, counts[0].unionByName(counts[1]))


def load_exports_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the export versions, its fields found by the header of its own file."""
    return load_versions(Tables(spark, data_dir).version_lines)


def export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which versions of an export file repeat the one before, and how many rows and how much money the others changed."""
    return D.version_changes(Tables(spark, data_dir).export_versions, load_exports_by_header(spark, data_dir))


def ledger_with_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the ledger with every corrected export file in its latest version."""
    inputs = Inputs(spark, data_dir)
    lines = D.corrected_lines(inputs.tables.bank_export, inputs.tables.export_versions, load_exports_by_header(spark, data_dir))
    version = S.write_ledger(L.ledger_rows(lines, inputs.rules, inputs.groups), root)
    return S.stored_bookings(spark, version).select(*L.LEDGER_COLUMNS)


def missing_export_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months for which no readable export of an account came; reports show them as months without spending."""
    return D.missing_months(Tables(spark, data_dir).export_deliveries)


def raw_table_replace(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the raw table of each source with its delivered files and report what each now holds.

    Both inputs are resolved before anything is replaced; one row per table
    with its rows and files.
    """
    inputs = Inputs(spark, data_dir)
    loads = [(D.TOMORROW, inputs.raw_tomorrow()), (D.COMDIRECT, inputs.raw_comdirect())]
    written = [(source, replace_table(raw, source, RAW_TABLE, root)) for source, raw in loads]
    frames = [
        stored.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("files")
        ).select(F.lit(source).alias("namespace"), F.lit(RAW_TABLE).alias("table"), "rows", "files")
        for source, stored in written
    ]
    return frames[0].unionByName(frames[1])


def table_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the categorised source's raw table, then scan it by its catalog name."""
    replace_table(Inputs(spark, data_dir).raw_tomorrow(), D.TOMORROW, RAW_TABLE, root)
    return scan_table(spark, D.TOMORROW, RAW_TABLE)


# Session views of the two staging relations.
STAGED_TOMORROW_VIEW = "staged_tomorrow"
STAGED_COMDIRECT_VIEW = "staged_comdirect"


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging relations as session views and return the categorised one.

    ``staged_tomorrow`` holds the main account's bookings, numbered, typed and categorised,
    with the sub-account, value day and account number that the ledger leaves out.
    ``staged_comdirect`` is the renamed semicolon export. SQL can read both by name.
    """
    inputs = Inputs(spark, data_dir)
    publish_view(rename_to_ledger(inputs.raw_comdirect()), STAGED_COMDIRECT_VIEW)
    categorised = inputs.groups.apply(L.categorize(inputs.staged(), inputs.rules))
    numbered = dense_ids(categorised, L.ID_ORDER, L.ID_TIE_BREAK, "id", range_by=L.id_range_keys())
    return publish_view(numbered.withColumn("transaction_type", L.transaction_type()).select(*STAGED_COLUMNS), STAGED_TOMORROW_VIEW)


STAGED_COLUMNS = [
    "id", *L.ID_TIE_BREAK, "account_id", "account_type", "booking_date", "valuta_date", "sender_or_recipient", "iban",
    "booking_type", "description", "currency", "amount", "amount_cents", "raw_category", "transaction_type", "category",
    "rule_priority", "parent_category",
]


def ledger_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the ledger, then read the table back by its catalog name."""
    Inputs(spark, data_dir).build(root)
    return scan_table(spark, S.LEDGER_NAMESPACE, S.LEDGER_TABLE).select(*L.LEDGER_COLUMNS)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with their first and last delivery, so each is loaded once."""
    return D.duplicate_deliveries(Tables(spark, data_dir).export_deliveries)


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines booked before the month their file covers, and by how many months; they shift later ids."""
    t = Tables(spark, data_dir)
    return D.late_bookings(t.bank_export, t.export_deliveries)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded semicolon export under the ledger's column names, uncast."""
    return rename_to_ledger(Inputs(spark, data_dir).raw_comdirect())


# ---------------------------------------------------------------- staging and rules


def account_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded export rows of the main personal account only, before any numbering."""
    return L.main_account(Inputs(spark, data_dir).raw_tomorrow())


def typed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-account rows typed: dates, exact decimal amount, whole cents, lower-cased bank category."""
    return Inputs(spark, data_dir).staged()


def transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed booking labelled expense (amount below zero) or income."""
    staged = Inputs(spark, data_dir).staged_copies()
    return unique_rows(staged.select("file_name", "line_no", "amount", L.transaction_type().alias("transaction_type")))


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..N over the typed bookings in ledger order, whatever the partitioning."""
    staged = Inputs(spark, data_dir).staged()
    numbered = dense_ids(staged, L.ID_ORDER, L.ID_TIE_BREAK, "id", range_by=L.id_range_keys())
    return numbered.select("id", *L.ID_ORDER)


def _family(spark: SparkSession, data_dir: str, field: str, match: str, out: str, show: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.only(field, match)
    given = rules.apply(inputs.staged_copies(), category=out, priority=None, fallback=None)
    return unique_rows(given.select("file_name", "line_no", show, out))


def rule_category_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category the bank-category alias rules give each typed booking, if any."""
    return _family(spark, data_dir, "raw_category", "equals", "alias_category", "raw_category")


def rule_counterparty_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category an exact counterparty rule gives each typed booking, if any."""
    return _family(spark, data_dir, "sender_or_recipient", "equals", "counterparty_category", "sender_or_recipient")


def rule_counterparty_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category a case-insensitive counterparty pattern gives each typed booking, if any."""
    return _family(spark, data_dir, "sender_or_recipient", "ilike", "pattern_category", "sender_or_recipient")


def rule_description_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of the first description pattern each typed booking matches, if any."""
    return _family(spark, data_dir, "description", "ilike", "description_category", "description")


def rule_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of a booking no named rule matched: credits become income, the rest keep the bank's."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules.only("amount", "above")
    out = rules.apply(inputs.staged_copies(), category="fallback_category", priority=None, fallback="raw_category")
    return unique_rows(out.select("file_name", "line_no", "amount", "raw_category", "fallback_category"))


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning rule's category and priority for every typed booking (first match wins)."""
    inputs = Inputs(spark, data_dir)
    return unique_rows(L.categorize(inputs.staged_copies(), inputs.rules).select("file_name", "line_no", "category", "rule_priority"))


def categorize_by_account_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking's category by its account holder's own rules first and the shared rules second."""
    inputs = Inputs(spark, data_dir)
    return L.categorize_by_account(inputs.tables.bank_export, inputs.tables.account_rules, inputs.rules, inputs.groups)


def budget_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorised booking's budget group: needs, wants, savings or unknown."""
    inputs = Inputs(spark, data_dir)
    categorised = L.categorize(inputs.staged_copies(), inputs.rules)
    return unique_rows(inputs.groups.apply(categorised).select("file_name", "line_no", "category", "parent_category"))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bookings each rule decided, and how many fell through (priority NULL)."""
    inputs = Inputs(spark, data_dir)
    decided = unique_rows(L.categorize(inputs.staged_copies(), inputs.rules).select(*L.ID_TIE_BREAK, "rule_priority"))
    hits = decided.groupBy("rule_priority").agg(F.count(F.lit(1)).alias("hits"))
    rules = inputs.tables.category_rules.select("priority", "category")
    fallthrough = spark.range(1).select(F.lit(None).cast("long").alias("priority"), F.lit(None).cast("string").alias("category"))
    every = rules.unionByName(fallthrough)
    return every.join(hits, every["priority"].eqNullSafe(hits["rule_priority"]), "left").select(
        "priority", "category", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")
    )


# ---------------------------------------------------------------- the ledger and its checks


def build_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the ledger, replace the stored one, and return it.

    The stored build records the inputs it came from, so reports over the same
    inputs read it instead of recomputing it.
    """
    return Inputs(spark, data_dir).build(root)


def two_bank_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookings of both banks in one categorised table, without touching the stored ledger.

    The second bank names no counterparty and no category; its pending bookings have no date yet.
    """
    inputs = Inputs(spark, data_dir)
    owners = inputs.tables.export_deliveries.groupBy("file_name").agg(F.min("account_id").alias("account_id"))
    second = L.from_statements(inputs.raw_comdirect().join(owners, "file_name", "left"))
    return L.both_banks({
        D.TOMORROW: inputs.ledger_rows(),
        D.COMDIRECT: L.classify(second, inputs.rules, inputs.groups),
    })


def validated_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the ledger, then report each of its four checks' failure count.

    Checks run on the stored table and never raise; a failing check leaves the
    new ledger in place.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.accepted(inputs.build(root))


# Where the outcome of a refreshed ledger's checks is kept.
CHECKS_TABLE = "ledger_checks"


def refresh_ledger(
    spark: SparkSession, data_dir: str, since: str = "2024-07-01 00:00:00+00:00", root: str | None = None
) -> DataFrame:
    """Merge the export files first delivered since a moment into the raw table and the stored
    ledger, and report the account-months whose budget they changed.

    The merged ledger equals a full build, and later reports read it. Where no ledger of
    these inputs is stored yet, one is first built from the earlier files. Files that are
    already in are left as they are, so the job can be repeated.
    """
    inputs = Inputs(spark, data_dir)
    read = inputs.inputs  # taken before the files are read: later ones make the ledger outdated
    arrived = D.files_since(inputs.tables.export_deliveries, D.TOMORROW, since)
    later = inputs.tables.bank_export.join(arrived, "file_name", "left_semi")
    earlier = inputs.tables.bank_export.join(arrived, "file_name", "left_anti")
    delivered = D.delivered_files(inputs.tables.export_deliveries, D.TOMORROW)

    raw = newest_version(spark, table_path(spark, D.TOMORROW, RAW_TABLE, root))
    if raw is None or raw.notes.get("source") != data_dir:
        loaded = replace_table(load_categorised(earlier, delivered), D.TOMORROW, RAW_TABLE, root, notes={"source": data_dir})
    else:
        loaded = read_version(spark, raw)
    missing = later.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
    if not missing.isEmpty():
        append_table(load_categorised(missing, delivered), D.TOMORROW, RAW_TABLE, root, notes={"source": data_dir})

    rows = lambda lines: L.ledger_rows(lines, inputs.rules, inputs.groups)
    stored = newest_version(spark, S.ledger_path(spark, root))
    if stored is None or any(stored.notes.get(k) != v for k, v in inputs.origin.items()):
        S.write_ledger(rows(earlier), root, None, **inputs.origin)
    merged = S.stored_bookings(spark, S.merge_bookings(rows(later), root, read, **inputs.origin))
    replace_table(inputs.accepted(merged), S.LEDGER_NAMESPACE, CHECKS_TABLE, root)
    marked = merged.join(arrived.withColumn("arrived", F.lit(True)), "file_name", "left")
    return budget.budget_changes(
        with_period(marked, "year_month"), ACCOUNT_MONTH, F.coalesce(F.col("arrived"), F.lit(False)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger ids that occur more than once (none for a correct build)."""
    return Q.check_unique(Inputs(spark, data_dir).ledger_ids(), "id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with a NULL id or a NULL amount, once per failed check."""
    inputs = Inputs(spark, data_dir)
    stored = inputs.stored()
    # Rows numbered just now all have an id, so only those without an amount are kept.
    ledger = stored if stored is not None else inputs.numbered_ledger(F.col("amount").isNull())
    return Q.check_not_null(ledger, ["id", "amount"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger categories outside the grouped ones and 'income', with their row counts."""
    inputs = Inputs(spark, data_dir)
    return Q.check_accepted_values(inputs.ledger(["category"]), "category", inputs.groups.accepted_categories())


# ---------------------------------------------------------------- drill-down and selectors


def expenses_by_category(spark: SparkSession, data_dir: str, category: str = "rent") -> DataFrame:
    """Ledger expense rows of one category, any group (the drill-down without a group)."""
    return selection.expenses_in(Inputs(spark, data_dir).numbered_ledger(F.col("category") == category), category)


def expenses_by_category_group(spark: SparkSession, data_dir: str, category: str = "travel", group: str = "wants") -> DataFrame:
    """Ledger expense rows of one category within one budget group."""
    return selection.expenses_in(Inputs(spark, data_dir).numbered_ledger(F.col("category") == category), category, group)


def selection_total(spark: SparkSession, data_dir: str, category: str = "rent", group: str = "") -> DataFrame:
    """Signed total of the drill-down selection; 0 when it is empty."""
    return selection.selection_total(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), category, group)


def selection_mean(spark: SparkSession, data_dir: str, category: str = "rent", group: str = "") -> DataFrame:
    """Signed mean amount of the drill-down selection; NULL when it is empty."""
    return selection.selection_mean(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), category, group)


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, signed total and mean of expenses for every category and group choice at once."""
    return selection.category_drilldown(Inputs(spark, data_dir).ledger(REPORT_COLUMNS))


def category_totals_by_account_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down's figures for every account, calendar year and category."""
    ledger = with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "year")
    return selection.category_totals(ledger, ["account_id", "year"])


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories in use, NULL included, for the category selector."""
    return selection.distinct_categories(Inputs(spark, data_dir).ledger(["category"]))


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget groups in use."""
    return selection.distinct_groups(Inputs(spark, data_dir).ledger(["parent_category"]))


def group_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group selector's options: the groups in use plus '' for any group."""
    return selection.group_options(Inputs(spark, data_dir).ledger(["parent_category"]))


def _month_number(month: str) -> int:
    return MONTH_NAMES.index(month) + 1 if month in MONTH_NAMES else 0


def month_transactions(spark: SparkSession, data_dir: str, month: str = "January") -> DataFrame:
    """Ledger rows booked in a month of the chosen name, any year."""
    return selection.month_rows(Inputs(spark, data_dir).numbered_ledger(F.month("booking_date") == _month_number(month), _month_number(month)), month)


def month_expenses(spark: SparkSession, data_dir: str, month: str = "January") -> DataFrame:
    """Expense rows booked in a month of the chosen name, any year."""
    return selection.month_expenses(Inputs(spark, data_dir).numbered_ledger(F.month("booking_date") == _month_number(month), _month_number(month)), month)


def month_needs(spark: SparkSession, data_dir: str, month: str = "January") -> DataFrame:
    """The needs panel: needs rows of the chosen month name, credits included."""
    needed = ["booking_date", "category", "amount", "description", "transaction_type", "parent_category"]
    return selection.month_needs(Inputs(spark, data_dir).ledger(needed, _month_number(month)), month)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month selector's months with how many bookings each month name would show."""
    return selection.month_spine(Inputs(spark, data_dir).ledger(["booking_date"]))


# ---------------------------------------------------------------- spending by group

MONTH = ["month"]


# What the spending and budget reports read from the ledger.
REPORT_COLUMNS = ["account_id", "booking_date", "amount", "transaction_type", "category", "parent_category"]


def _by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "month")


def spend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute spending per month name and budget group."""
    return reports.spend_by_group(_by_month(spark, data_dir), MONTH)


def attach_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per month name and group with the month's total spending."""
    return reports.attach_period_total(reports.spend_by_group(_by_month(spark, data_dir), MONTH), MONTH)


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's share, 0..100, of its month name's spending."""
    return reports.spend_share(_by_month(spark, data_dir), MONTH)


def group_priority_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's display position of each month's groups: needs, wants, savings, rest."""
    return reports.group_priority_order(reports.spend_share(_by_month(spark, data_dir), MONTH), MONTH)


def spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spending table as shown: euro text and the share rounded up as a percent label."""
    return reports.spend_report(reports.spend_share(_by_month(spark, data_dir), MONTH), MONTH)


def spend_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the spending-share bar chart."""
    return reports.spend_share_series(reports.spend_share(_by_month(spark, data_dir), MONTH), MONTH)


def month_spend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole spending panel: totals, shares, labels, euro text and display order."""
    return reports.spend_panel(_by_month(spark, data_dir), MONTH)


def january_spend_split(spark: SparkSession, data_dir: str, month: str = "January") -> DataFrame:
    """How one month name's spending, over all years, splits between the groups, in display order."""
    rows = selection.month_rows(Inputs(spark, data_dir).ledger(REPORT_COLUMNS, _month_number(month)), month)
    shares = reports.spend_share(rows, [])
    return shares.select(
        "parent_category", reports.group_position().alias("position"), "total", "relative_amount"
    ).orderBy("position")


def spend_share_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per group and its share for every calendar month."""
    ledger = with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "year_month")
    return reports.spend_share(ledger, ["year_month"])


def spend_share_by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per group and its share for every account and calendar month."""
    ledger = with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "year_month")
    return reports.spend_share(ledger, ["account_id", "year_month"])


def needs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed net of the needs bookings per month name, credits included."""
    return reports.needs_net(_by_month(spark, data_dir), MONTH)


def needs_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute net of each month name's needs bookings; all twelve months."""
    return reports.needs_net(_by_month(spark, data_dir), MONTH, spine=month_names(spark), absolute=True)


def needs_by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed net of the needs bookings per account and calendar month."""
    ledger = with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "year_month")
    return reports.needs_net(ledger, ["account_id", "year_month"])


# ---------------------------------------------------------------- the budget


def income_and_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and absolute spending of each month name, split by transaction type."""
    return budget.income_and_expense(_by_month(spark, data_dir), MONTH, spine=month_names(spark))


def budget_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50/30/20 limits of each month name, from its income."""
    income = budget.income_and_expense(_by_month(spark, data_dir), MONTH, spine=month_names(spark))
    return budget.budget_limits(income, MONTH)


def monthly_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, spending, limits, needs spending, headroom and surplus of each month name."""
    return budget.monthly_budget(_by_month(spark, data_dir), MONTH, spine=month_names(spark))


def limit_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month name's needs limit next to its needs spending."""
    return budget.limit_vs_actual(monthly_budget(spark, data_dir), MONTH)


def needs_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed headroom and absolute surplus of each month name's needs."""
    return budget.needs_surplus(monthly_budget(spark, data_dir), MONTH)


def _appended(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_rows(_by_month(spark, data_dir), MONTH, spine=month_names(spark))


def append_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's spending rows plus its surplus as an extra savings row."""
    return _appended(spark, data_dir)


def reallocate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's spending per group with the surplus folded into savings."""
    return budget.reallocate_surplus(_appended(spark, data_dir), MONTH)


def allocation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's fraction, 0..1, of its month's reallocated budget."""
    return budget.allocation_share(budget.reallocate_surplus(_appended(spark, data_dir), MONTH), MONTH)


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reallocated budget of each month name with each group's fraction."""
    return budget.budget_allocation(_by_month(spark, data_dir), MONTH, spine=month_names(spark))


def group_name_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation table's order: each month's groups ranked by name."""
    return budget.group_name_order(budget_allocation(spark, data_dir), MONTH)


ACCOUNT_MONTH = ["account_id", "year_month"]


def _by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_period(Inputs(spark, data_dir).ledger(REPORT_COLUMNS), "year_month")


def monthly_budget_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, spending, limits, headroom and surplus per account and calendar month."""
    return budget.monthly_budget(_by_account_month(spark, data_dir), ACCOUNT_MONTH)


def budget_allocation_by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reallocated budget with fractions per account and calendar month."""
    return budget.budget_allocation(_by_account_month(spark, data_dir), ACCOUNT_MONTH)


def overspent_needs_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-months whose needs spending exceeded half of their income."""
    return budget.overspent_needs(monthly_budget_by_account(spark, data_dir), ACCOUNT_MONTH)


# ---------------------------------------------------------------- rule maintenance and counterparties


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rules that match the same bookings: the earlier wins, the later is shadowed."""
    inputs = Inputs(spark, data_dir)
    return maintenance.rule_overlaps(inputs.staged_copies(), inputs.rules, L.ID_TIE_BREAK)


def category_overrides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, how many bookings the rules moved away from the bank's category."""
    inputs = Inputs(spark, data_dir)
    categorised = with_period(L.categorize(inputs.staged_copies(), inputs.rules), "year_month")
    categorised = unique_rows(categorised.select(*L.ID_TIE_BREAK, "year_month", "category", "raw_category"))
    return maintenance.category_overrides(categorised, ["year_month"])


def category_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories the rules turn each bank category into, per calendar month, and how many merchants changed theirs."""
    rows = with_period(Inputs(spark, data_dir).ledger_rows(["raw_category", "booking_date", "category", "sender_or_recipient"]), "year_month")
    return maintenance.category_drift(rows)


def top_counterparties_by_account_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten counterparties each account spent most with, per calendar year."""
    needed = ["account_id", "booking_date", "sender_or_recipient", "amount", "transaction_type"]
    ledger = with_period(Inputs(spark, data_dir).ledger(needed), "year")
    return maintenance.top_counterparties(ledger, ["account_id", "year"], k)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties each account pays once a month with a near-constant amount."""
    needed = ["account_id", "booking_date", "sender_or_recipient", "amount", "transaction_type"]
    return maintenance.recurring_payments(Inputs(spark, data_dir).ledger(needed))
