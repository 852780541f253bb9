"""The main jobs' results stated independently in DuckDB SQL.

Each constant is a complete query over the input tables registered as views
under their names (``bank_export``, ``category_rules`` ...). The tests run
them in DuckDB and compare with the Spark jobs; they are a second statement of
the same semantics, written set-wise (the rule cascade as a join that keeps
the lowest matching priority, ids as one global ``row_number``) rather than
the way the Spark plans compute them.
"""

from __future__ import annotations

# A rule r matches a typed booking s.
_MATCH = """(
    CASE r.field
      WHEN 'raw_category' THEN (CASE r.match WHEN 'equals' THEN s.raw_category = r.pattern
                                             WHEN 'ilike' THEN s.raw_category ILIKE r.pattern END)
      WHEN 'sender_or_recipient' THEN (CASE r.match WHEN 'equals' THEN s.sender_or_recipient = r.pattern
                                                    WHEN 'ilike' THEN s.sender_or_recipient ILIKE r.pattern END)
      WHEN 'description' THEN (CASE r.match WHEN 'equals' THEN s.description = r.pattern
                                            WHEN 'ilike' THEN s.description ILIKE r.pattern END)
      WHEN 'amount' THEN (CASE r.match WHEN 'above' THEN s.amount > CAST(r.pattern AS DECIMAL(18,3))
                                       WHEN 'equals' THEN s.amount = CAST(r.pattern AS DECIMAL(18,3)) END)
    END)"""

# Export lines once each, main account only, typed.
_STAGED = """
lines AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy_no FROM bank_export
  ) WHERE copy_no = 1
),
staged AS (
  SELECT file_name, line_no, account_id, account_type,
         CAST(booking_date AS DATE) AS booking_date,
         CAST(NULLIF(valuta_date, '') AS DATE) AS valuta_date,
         sender_or_recipient, iban, booking_type, description, currency,
         CAST(NULLIF(replace(replace(amount, '.', ''), ',', '.'), '') AS DECIMAL(18,3)) AS amount,
         lower(category) AS raw_category
  FROM lines WHERE account_type = 'Personal Account'
),
matched AS (
  SELECT s.file_name, s.line_no, min(r.priority) AS rule_priority
  FROM staged s JOIN category_rules r ON {match}
  GROUP BY s.file_name, s.line_no
),
categorised AS (
  SELECT s.*, coalesce(r.category, s.raw_category) AS category, m.rule_priority
  FROM staged s
  LEFT JOIN matched m ON m.file_name = s.file_name AND m.line_no = s.line_no
  LEFT JOIN category_rules r ON r.priority = m.rule_priority
),
rows AS (
  SELECT c.*,
         CAST(round(c.amount * 100) AS BIGINT) AS amount_cents,
         CASE WHEN c.amount < 0 THEN 'expense' ELSE 'income' END AS transaction_type,
         coalesce(g.parent_category, 'unknown') AS parent_category
  FROM categorised c LEFT JOIN category_groups g ON g.category = c.category
),
ledger AS (
  SELECT CAST(row_number() OVER (ORDER BY booking_date ASC NULLS LAST, amount ASC NULLS LAST,
           account_id ASC NULLS LAST, sender_or_recipient ASC NULLS LAST, booking_type ASC NULLS LAST,
           description ASC NULLS LAST, currency ASC NULLS LAST, raw_category ASC NULLS LAST,
           file_name, line_no) AS BIGINT) AS id,
         account_id, category, booking_date, sender_or_recipient, booking_type, description, currency,
         amount, amount_cents, transaction_type, parent_category
  FROM rows
)"""

_WITH = "WITH " + _STAGED.strip().replace("{match}", _MATCH) + "\n"

LEDGER_SQL = _WITH + "SELECT * FROM ledger"

CATEGORIZE_SQL = _WITH + "SELECT file_name, line_no, category, CAST(rule_priority AS BIGINT) AS rule_priority FROM categorised"

TYPED_STAGING_SQL = (
    _WITH
    + """SELECT file_name, line_no, account_id, account_type, booking_date, valuta_date, sender_or_recipient,
       iban, booking_type, description, currency, amount, CAST(round(amount * 100) AS BIGINT) AS amount_cents,
       raw_category FROM staged"""
)

RULE_HIT_COUNTS_SQL = (
    _WITH
    + """, every AS (SELECT priority, category FROM category_rules UNION ALL SELECT NULL, NULL)
SELECT e.priority, e.category,
       CAST((SELECT count(*) FROM categorised c WHERE c.rule_priority IS NOT DISTINCT FROM e.priority) AS BIGINT) AS hits
FROM every e"""
)

# Spending per month name and group with its share of the month.
SPEND_SHARE_SQL = (
    _WITH
    + """, g AS (
  SELECT monthname(booking_date) AS month, parent_category, abs(sum(amount)) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2)
SELECT month, parent_category, CAST(total AS DECIMAL(28,3)) AS total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY month) AS DOUBLE) * 100 AS relative_amount
FROM g"""
)

SPEND_SHARE_BY_ACCOUNT_MONTH_SQL = (
    _WITH
    + """, g AS (
  SELECT account_id, strftime(booking_date, '%Y-%m') AS year_month, parent_category, abs(sum(amount)) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2, 3)
SELECT account_id, year_month, parent_category, CAST(total AS DECIMAL(28,3)) AS total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY account_id, year_month) AS DOUBLE) * 100
         AS relative_amount
FROM g"""
)

# Twelve month names, for reports that list every month.
_MONTHS = """, months AS (
  SELECT monthname(make_date(2000, m, 1)) AS month FROM range(1, 13) t(m))"""

MONTHLY_BUDGET_SQL = (
    _WITH
    + _MONTHS
    + """, per AS (
  SELECT monthname(booking_date) AS month,
         sum(amount) FILTER (WHERE transaction_type = 'income') AS inc,
         sum(amount) FILTER (WHERE transaction_type = 'expense') AS exp,
         sum(amount) FILTER (WHERE transaction_type = 'expense' AND parent_category = 'needs') AS needs
  FROM ledger GROUP BY 1),
b AS (
  SELECT m.month,
         CAST(coalesce(p.inc, 0) AS DECIMAL(28,3)) AS total_income,
         CAST(abs(coalesce(p.exp, 0)) AS DECIMAL(28,3)) AS total_expense,
         CAST(abs(coalesce(p.needs, 0)) AS DECIMAL(28,3)) AS needs
  FROM months m LEFT JOIN per p ON p.month = m.month)
SELECT month, total_income, total_expense,
       0.5 * CAST(total_income AS DOUBLE) AS limit_need,
       0.3 * CAST(total_income AS DOUBLE) AS limit_want,
       0.2 * CAST(total_income AS DOUBLE) AS limit_savings,
       needs,
       0.5 * CAST(total_income AS DOUBLE) - CAST(needs AS DOUBLE) AS headroom,
       abs(0.5 * CAST(total_income AS DOUBLE) - CAST(needs AS DOUBLE)) AS surplus
FROM b"""
)

BUDGET_ALLOCATION_SQL = (
    _WITH
    + _MONTHS
    + """, per AS (
  SELECT monthname(booking_date) AS month,
         sum(amount) FILTER (WHERE transaction_type = 'income') AS inc,
         sum(amount) FILTER (WHERE transaction_type = 'expense' AND parent_category = 'needs') AS needs
  FROM ledger GROUP BY 1),
surplus AS (
  SELECT m.month, abs(0.5 * CAST(coalesce(p.inc, 0) AS DOUBLE) - CAST(abs(coalesce(p.needs, 0)) AS DOUBLE)) AS surplus
  FROM months m LEFT JOIN per p ON p.month = m.month),
spend AS (
  SELECT monthname(booking_date) AS month, parent_category, CAST(abs(sum(amount)) AS DOUBLE) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2),
appended AS (
  SELECT month, parent_category, total FROM spend
  UNION ALL SELECT month, 'savings', surplus FROM surplus),
realloc AS (SELECT month, parent_category, sum(total) AS total FROM appended GROUP BY 1, 2)
SELECT month, parent_category, total,
       CASE WHEN sum(total) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY month) END AS relative
FROM realloc"""
)

CATEGORY_DRILLDOWN_SQL = (
    _WITH
    + """, cats AS (SELECT DISTINCT category FROM ledger),
choices AS (SELECT * FROM (VALUES (''), ('needs'), ('wants'), ('savings'), ('unknown')) t(selected_group)),
sel AS (
  SELECT c.category, g.selected_group,
         count(l.amount) AS n, sum(l.amount) AS total
  FROM cats c CROSS JOIN choices g
  LEFT JOIN ledger l ON l.transaction_type = 'expense' AND l.category = c.category
       AND (g.selected_group = '' OR l.parent_category = g.selected_group)
  GROUP BY 1, 2)
SELECT category, selected_group, CAST(n AS BIGINT) AS n_rows,
       CAST(coalesce(total, 0) AS DECIMAL(28,3)) AS total,
       CASE WHEN n = 0 THEN NULL ELSE CAST(total AS DOUBLE) / n END AS mean
FROM sel"""
)

MONTH_SPINE_SQL = (
    _WITH
    + """, spine AS (
  SELECT CAST(r AS DATE) AS month_start, monthname(CAST(r AS DATE)) AS month
  FROM range(DATE '2009-01-01', DATE '2013-12-31', INTERVAL 1 MONTH) t(r)),
counts AS (SELECT monthname(booking_date) AS month, count(*) AS n FROM ledger
           WHERE booking_date IS NOT NULL GROUP BY 1)
SELECT s.month_start, s.month, CAST(coalesce(c.n, 0) AS BIGINT) AS bookings
FROM spine s LEFT JOIN counts c ON c.month = s.month"""
)

CHECK_ACCEPTED_VALUES_SQL = (
    _WITH
    + """SELECT category, CAST(count(*) AS BIGINT) AS n FROM ledger
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_groups UNION SELECT 'income')
GROUP BY 1"""
)

DUPLICATE_DELIVERIES_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries,
       arg_min(delivery_id, (delivered_at, delivery_id)) AS first_delivery_id,
       arg_max(delivery_id, (delivered_at, delivery_id)) AS last_delivery_id,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM export_deliveries GROUP BY file_name HAVING count(*) > 1"""

LATE_BOOKINGS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, account_id, booking_date FROM bank_export),
periods AS (SELECT DISTINCT file_name, period_start FROM export_deliveries)
SELECT l.file_name, l.line_no, l.account_id, CAST(l.booking_date AS DATE) AS booking_date, p.period_start,
       CAST((year(p.period_start) * 12 + month(p.period_start))
            - (year(CAST(l.booking_date AS DATE)) * 12 + month(CAST(l.booking_date AS DATE))) AS INTEGER) AS months_late
FROM lines l JOIN periods p ON p.file_name = l.file_name
WHERE CAST(l.booking_date AS DATE) < p.period_start"""

INGEST_BY_SOURCE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS nth
  FROM export_deliveries),
export_rows AS (SELECT file_name, count(DISTINCT line_no) AS n FROM bank_export GROUP BY 1),
statement_rows AS (SELECT file_name, count(DISTINCT line_no) AS n FROM statement_lines WHERE line_no > 5 GROUP BY 1)
SELECT d.delivery_id, d.file_name, d.source, d.account_id, d.period_start, d.delivered_at,
       CASE WHEN d.source NOT IN ('tomorrow', 'comdirect') THEN 'unknown_source'
            WHEN d.nth > 1 THEN 'repeat' ELSE 'loaded' END AS status,
       CAST(CASE WHEN d.source = 'tomorrow' AND d.nth = 1 THEN coalesce(e.n, 0)
                 WHEN d.source = 'comdirect' AND d.nth = 1 THEN coalesce(s.n, 0)
                 ELSE 0 END AS BIGINT) AS data_rows
FROM ranked d
LEFT JOIN export_rows e ON e.file_name = d.file_name
LEFT JOIN statement_rows s ON s.file_name = d.file_name"""

NORMALIZE_AMOUNTS_SQL = """
SELECT *, replace(replace(amount, '.', ''), ',', '.') AS normalized_amount FROM bank_export"""

# Query name -> DuckDB statement of its result.
BY_QUERY = {
    "build_ledger": LEDGER_SQL,
    "typed_staging": TYPED_STAGING_SQL,
    "categorize": CATEGORIZE_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "spend_share": SPEND_SHARE_SQL,
    "spend_share_by_account_month": SPEND_SHARE_BY_ACCOUNT_MONTH_SQL,
    "monthly_budget": MONTHLY_BUDGET_SQL,
    "budget_allocation": BUDGET_ALLOCATION_SQL,
    "category_drilldown": CATEGORY_DRILLDOWN_SQL,
    "month_spine": MONTH_SPINE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_bookings": LATE_BOOKINGS_SQL,
    "ingest_by_source": INGEST_BY_SOURCE_SQL,
    "normalize_amounts": NORMALIZE_AMOUNTS_SQL,
}

RULE_OVERLAPS_SQL = (
    _WITH
    + """, every_match AS (
  SELECT s.file_name, s.line_no, r.priority FROM staged s JOIN category_rules r ON """
    + _MATCH
    + """),
hits AS (SELECT priority, min(priority) OVER (PARTITION BY file_name, line_no) AS winner FROM every_match)
SELECT winner AS winner_priority, priority AS shadowed_priority, CAST(count(*) AS BIGINT) AS bookings
FROM hits WHERE priority <> winner GROUP BY 1, 2"""
)

CATEGORY_OVERRIDES_BY_MONTH_SQL = (
    _WITH
    + """SELECT strftime(booking_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE category IS DISTINCT FROM raw_category) AS BIGINT) AS overridden,
       CAST(count(*) FILTER (WHERE category IS DISTINCT FROM raw_category) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0
         AS override_share
FROM categorised GROUP BY 1"""
)

TOP_COUNTERPARTIES_BY_ACCOUNT_YEAR_SQL = (
    _WITH
    + """, totals AS (
  SELECT account_id, CAST(year(booking_date) AS INTEGER) AS year, lower(trim(sender_or_recipient)) AS counterparty,
         CAST(abs(sum(amount)) AS DECIMAL(28,3)) AS total, CAST(count(*) AS BIGINT) AS bookings
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id, year ORDER BY total DESC, counterparty ASC NULLS LAST)
         AS INTEGER) AS rank FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""
)

BY_QUERY.update(
    {
        "rule_overlaps": RULE_OVERLAPS_SQL,
        "category_overrides_by_month": CATEGORY_OVERRIDES_BY_MONTH_SQL,
        "top_counterparties_by_account_year": TOP_COUNTERPARTIES_BY_ACCOUNT_YEAR_SQL,
    }
)


# ---------------------------------------------------------------- more statements, by area

_EXPENSE_MONTH = """, g AS (
  SELECT monthname(booking_date) AS month, parent_category, abs(sum(amount)) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2)"""

_POSITION = """CAST(CASE parent_category WHEN 'needs' THEN 1 WHEN 'wants' THEN 2 WHEN 'savings' THEN 3 ELSE 4 END
  AS INTEGER)"""

SPEND_BY_GROUP_SQL = (
    _WITH + _EXPENSE_MONTH + "\nSELECT month, parent_category, CAST(total AS DECIMAL(28,3)) AS total FROM g"
)

ATTACH_MONTH_TOTAL_SQL = (
    _WITH
    + _EXPENSE_MONTH
    + """, m AS (SELECT monthname(booking_date) AS month, abs(sum(amount)) AS month_total
           FROM ledger WHERE transaction_type = 'expense' GROUP BY 1)
SELECT g.month, g.parent_category, CAST(g.total AS DECIMAL(28,3)) AS total,
       CAST(m.month_total AS DECIMAL(28,3)) AS month_total
FROM g JOIN m ON m.month = g.month"""
)

GROUP_PRIORITY_ORDER_SQL = _WITH + _EXPENSE_MONTH + f"\nSELECT month, parent_category, {_POSITION} AS position FROM g"

SPEND_SHARE_SERIES_SQL = (
    _WITH
    + _EXPENSE_MONTH
    + """
SELECT month, parent_category,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY month) AS DOUBLE) * 100 AS relative_amount
FROM g"""
)

# Euro text: round half to even to cents, then '.' for thousands and ',' for decimals.
_EURO = "translate(format('{:,.2f}', round_even(total, 2)), ',.', '.,') || ' €'"

SPEND_REPORT_SQL = (
    _WITH
    + _EXPENSE_MONTH
    + f""", s AS (
  SELECT month, parent_category, total,
         CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY month) AS DOUBLE) * 100 AS relative_amount
  FROM g)
SELECT month, parent_category, {_EURO} AS total, CAST(CAST(ceil(relative_amount) AS BIGINT) AS VARCHAR) || '%' AS relative
FROM s"""
)

MONTH_SPEND_PANEL_SQL = (
    _WITH
    + _EXPENSE_MONTH
    + f""", s AS (
  SELECT month, parent_category, total,
         CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY month) AS DOUBLE) * 100 AS relative_amount
  FROM g)
SELECT month, {_POSITION} AS position, parent_category, CAST(total AS DECIMAL(28,3)) AS total,
       {_EURO} AS total_text, relative_amount,
       CAST(CAST(ceil(relative_amount) AS BIGINT) AS VARCHAR) || '%' AS relative
FROM s"""
)

JANUARY_SPEND_SPLIT_SQL = (
    _WITH
    + _EXPENSE_MONTH
    + f"""
SELECT parent_category, {_POSITION} AS position, CAST(total AS DECIMAL(28,3)) AS total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) * 100 AS relative_amount
FROM g WHERE month = 'January'"""
)

SPEND_SHARE_BY_YEAR_MONTH_SQL = (
    _WITH
    + """, g AS (
  SELECT strftime(booking_date, '%Y-%m') AS year_month, parent_category, abs(sum(amount)) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2)
SELECT year_month, parent_category, CAST(total AS DECIMAL(28,3)) AS total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY year_month) AS DOUBLE) * 100 AS relative_amount
FROM g"""
)

NEEDS_BY_MONTH_SQL = (
    _WITH
    + """SELECT monthname(booking_date) AS month, CAST(sum(amount) AS DECIMAL(28,3)) AS total
FROM ledger WHERE parent_category = 'needs' GROUP BY 1"""
)

NEEDS_MONTH_TOTAL_SQL = (
    _WITH
    + _MONTHS
    + """, n AS (SELECT monthname(booking_date) AS month, sum(amount) AS total FROM ledger
           WHERE parent_category = 'needs' GROUP BY 1)
SELECT m.month, CAST(abs(coalesce(n.total, 0)) AS DECIMAL(28,3)) AS total
FROM months m LEFT JOIN n ON n.month = m.month"""
)

NEEDS_BY_ACCOUNT_MONTH_SQL = (
    _WITH
    + """SELECT account_id, strftime(booking_date, '%Y-%m') AS year_month, CAST(sum(amount) AS DECIMAL(28,3)) AS total
FROM ledger WHERE parent_category = 'needs' GROUP BY 1, 2"""
)

# The budget figures of every month name, as a CTE named ``budget``.
_BUDGET = MONTHLY_BUDGET_SQL.replace("\nSELECT month, total_income, total_expense,", ", budget AS (\nSELECT month, total_income, total_expense,", 1) + ")\n"

INCOME_AND_EXPENSE_SQL = _BUDGET + "SELECT month, total_income, total_expense FROM budget"
BUDGET_LIMITS_SQL = _BUDGET + "SELECT month, limit_need, limit_want, limit_savings FROM budget"
LIMIT_VS_ACTUAL_SQL = _BUDGET + "SELECT month, limit_need, needs FROM budget"
NEEDS_SURPLUS_SQL = _BUDGET + "SELECT month, headroom, surplus FROM budget"

_ALLOCATION = BUDGET_ALLOCATION_SQL.split("\nSELECT month, parent_category, total,\n")[0]

APPEND_SURPLUS_SQL = _ALLOCATION + "\nSELECT month, parent_category, total FROM appended"
REALLOCATE_SURPLUS_SQL = _ALLOCATION + "\nSELECT month, parent_category, total FROM realloc"
ALLOCATION_SHARE_SQL = BUDGET_ALLOCATION_SQL
GROUP_NAME_ORDER_SQL = (
    _ALLOCATION
    + """
SELECT month, parent_category,
       CAST(row_number() OVER (PARTITION BY month ORDER BY parent_category) AS INTEGER) AS position
FROM realloc"""
)

_ACCOUNT_BUDGET = """, per AS (
  SELECT account_id, strftime(booking_date, '%Y-%m') AS year_month,
         CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'income'), 0) AS DECIMAL(28,3)) AS total_income,
         CAST(abs(coalesce(sum(amount) FILTER (WHERE transaction_type = 'expense'), 0)) AS DECIMAL(28,3)) AS total_expense,
         CAST(abs(coalesce(sum(amount) FILTER (WHERE transaction_type = 'expense' AND parent_category = 'needs'), 0))
              AS DECIMAL(28,3)) AS needs
  FROM ledger GROUP BY 1, 2),
budget AS (
  SELECT account_id, year_month, total_income, total_expense,
         0.5 * CAST(total_income AS DOUBLE) AS limit_need,
         0.3 * CAST(total_income AS DOUBLE) AS limit_want,
         0.2 * CAST(total_income AS DOUBLE) AS limit_savings,
         needs,
         0.5 * CAST(total_income AS DOUBLE) - CAST(needs AS DOUBLE) AS headroom,
         abs(0.5 * CAST(total_income AS DOUBLE) - CAST(needs AS DOUBLE)) AS surplus
  FROM per)"""

MONTHLY_BUDGET_BY_ACCOUNT_SQL = _WITH + _ACCOUNT_BUDGET + "\nSELECT * FROM budget"

OVERSPENT_NEEDS_MONTHS_SQL = (
    _WITH + _ACCOUNT_BUDGET + "\nSELECT account_id, year_month, total_income, needs, headroom FROM budget WHERE headroom < 0"
)

BUDGET_ALLOCATION_BY_ACCOUNT_MONTH_SQL = (
    _WITH
    + _ACCOUNT_BUDGET
    + """, spend AS (
  SELECT account_id, strftime(booking_date, '%Y-%m') AS year_month, parent_category,
         CAST(abs(sum(amount)) AS DOUBLE) AS total
  FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2, 3),
appended AS (
  SELECT account_id, year_month, parent_category, total FROM spend
  UNION ALL SELECT account_id, year_month, 'savings', surplus FROM budget),
realloc AS (SELECT account_id, year_month, parent_category, sum(total) AS total FROM appended GROUP BY 1, 2, 3)
SELECT account_id, year_month, parent_category, total,
       CASE WHEN sum(total) OVER (PARTITION BY account_id, year_month) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY account_id, year_month) END AS relative
FROM realloc"""
)

CATEGORY_TOTALS_BY_ACCOUNT_YEAR_SQL = (
    _WITH
    + """SELECT account_id, CAST(year(booking_date) AS INTEGER) AS year, category, parent_category,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(amount) AS DECIMAL(28,3)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2, 3, 4"""
)

DISTINCT_CATEGORIES_SQL = _WITH + "SELECT DISTINCT category FROM ledger"
DISTINCT_GROUPS_SQL = _WITH + "SELECT DISTINCT parent_category FROM ledger"
GROUP_OPTIONS_SQL = _WITH + "SELECT parent_category FROM ledger UNION SELECT ''"

MONTH_TRANSACTIONS_SQL = _WITH + "SELECT * FROM ledger WHERE monthname(booking_date) = 'January'"
MONTH_EXPENSES_SQL = (
    _WITH + "SELECT * FROM ledger WHERE monthname(booking_date) = 'January' AND transaction_type = 'expense'"
)
MONTH_NEEDS_SQL = (
    _WITH
    + """SELECT booking_date, category, amount, description, transaction_type, parent_category
FROM ledger WHERE parent_category = 'needs' AND monthname(booking_date) = 'January'"""
)
EXPENSES_BY_CATEGORY_SQL = _WITH + "SELECT * FROM ledger WHERE category = 'rent' AND transaction_type = 'expense'"
EXPENSES_BY_CATEGORY_GROUP_SQL = (
    _WITH
    + "SELECT * FROM ledger WHERE category = 'travel' AND parent_category = 'wants' AND transaction_type = 'expense'"
)
SELECTION_TOTAL_SQL = (
    _WITH
    + """SELECT 'rent' AS category, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,3)) AS total
FROM ledger WHERE category = 'rent' AND transaction_type = 'expense'"""
)
SELECTION_MEAN_SQL = (
    _WITH
    + """SELECT 'rent' AS category, CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS mean
FROM ledger WHERE category = 'rent' AND transaction_type = 'expense'"""
)

CHECK_UNIQUE_SQL = _WITH + "SELECT id, CAST(count(*) AS BIGINT) AS n FROM ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
CHECK_NOT_NULL_SQL = (
    _WITH
    + """SELECT 'id' AS "check", * FROM ledger WHERE id IS NULL
UNION ALL SELECT 'amount' AS "check", * FROM ledger WHERE amount IS NULL"""
)
VALIDATED_BUILD_SQL = (
    _WITH
    + """SELECT 'id_unique' AS "check", CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT id FROM ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'id_not_null', CAST(count(*) AS BIGINT), count(*) = 0 FROM ledger WHERE id IS NULL
UNION ALL SELECT 'amount_not_null', CAST(count(*) AS BIGINT), count(*) = 0 FROM ledger WHERE amount IS NULL
UNION ALL SELECT 'category_accepted', CAST(count(DISTINCT category) AS BIGINT), count(DISTINCT category) = 0
FROM ledger WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_groups UNION SELECT 'income')"""
)

# Loaded lines of the categorised source: files delivered as exactly 'tomorrow', each line once.
_LOADED = """WITH loaded AS (
  SELECT DISTINCT b.* FROM bank_export b
  WHERE b.file_name IN (SELECT file_name FROM export_deliveries WHERE source = 'tomorrow'))
"""

LOAD_CATEGORISED_EXPORT_SQL = _LOADED + "SELECT *, replace(replace(amount, '.', ''), ',', '.') AS normalized_amount FROM loaded"
ACCOUNT_FILTER_SQL = (
    _LOADED
    + """SELECT *, replace(replace(amount, '.', ''), ',', '.') AS normalized_amount FROM loaded
WHERE account_type = 'Personal Account'"""
)
TRANSACTION_TYPE_SQL = (
    _WITH + "SELECT file_name, line_no, amount, CASE WHEN amount < 0 THEN 'expense' ELSE 'income' END AS transaction_type FROM staged"
)
TRANSACTION_IDS_SQL = (
    _WITH
    + """SELECT CAST(row_number() OVER (ORDER BY booking_date ASC NULLS LAST, amount ASC NULLS LAST,
           account_id ASC NULLS LAST, sender_or_recipient ASC NULLS LAST, booking_type ASC NULLS LAST,
           description ASC NULLS LAST, currency ASC NULLS LAST, raw_category ASC NULLS LAST,
           file_name, line_no) AS BIGINT) AS id,
       booking_date, amount, account_id, sender_or_recipient, booking_type, description, currency, raw_category
FROM staged"""
)


def _family_sql(field: str, match: str, out: str, shown: str) -> str:
    return (
        _WITH
        + f""", hit AS (
  SELECT s.file_name, s.line_no, min(r.priority) AS priority
  FROM staged s JOIN category_rules r ON r.field = '{field}' AND r.match = '{match}' AND {_MATCH}
  GROUP BY 1, 2)
SELECT s.file_name, s.line_no, s.{shown}, r.category AS {out}
FROM staged s LEFT JOIN hit h ON h.file_name = s.file_name AND h.line_no = s.line_no
LEFT JOIN category_rules r ON r.priority = h.priority"""
    )


RULE_CATEGORY_ALIAS_SQL = _family_sql("raw_category", "equals", "alias_category", "raw_category")
RULE_COUNTERPARTY_EXACT_SQL = _family_sql("sender_or_recipient", "equals", "counterparty_category", "sender_or_recipient")
RULE_COUNTERPARTY_PATTERN_SQL = _family_sql("sender_or_recipient", "ilike", "pattern_category", "sender_or_recipient")
RULE_DESCRIPTION_PATTERN_SQL = _family_sql("description", "ilike", "description_category", "description")
RULE_FALLBACK_SQL = (
    _WITH
    + """, hit AS (
  SELECT s.file_name, s.line_no, min(r.priority) AS priority
  FROM staged s JOIN category_rules r ON r.field = 'amount' AND r.match = 'above'
       AND s.amount > CAST(r.pattern AS DECIMAL(18,3))
  GROUP BY 1, 2)
SELECT s.file_name, s.line_no, s.amount, s.raw_category, coalesce(r.category, s.raw_category) AS fallback_category
FROM staged s LEFT JOIN hit h ON h.file_name = s.file_name AND h.line_no = s.line_no
LEFT JOIN category_rules r ON r.priority = h.priority"""
)
BUDGET_GROUP_SQL = _WITH + "SELECT file_name, line_no, category, parent_category FROM rows"

# Semicolon exports: every field is double-quoted; a doubled quote inside stands for one.
_STATEMENT_FIELDS = """list_transform(regexp_extract_all(line, '"((?:[^"]|"")*)"', 1), lambda f: replace(f, '""', '"'))"""


def _statement_sql(lines: str) -> str:
    return f"""WITH parsed AS (SELECT file_name, line_no, {_STATEMENT_FIELDS} AS f FROM {lines} WHERE line_no > 5)
SELECT file_name, line_no, f[1] AS buchungstag, f[2] AS wertstellung_valuta, f[3] AS vorgang,
       f[4] AS buchungstext, f[5] AS umsatz_in_eur
FROM parsed"""


CSV_SCAN_PREAMBLE_SQL = _statement_sql("statement_lines")
LOAD_PREAMBLE_EXPORT_SQL = _statement_sql(
    "(SELECT DISTINCT * FROM statement_lines WHERE file_name IN "
    "(SELECT file_name FROM export_deliveries WHERE source = 'comdirect'))"
)
RENAME_COLUMNS_SQL = (
    "SELECT buchungstag AS booking_date, vorgang AS booking_type, buchungstext AS description, "
    "umsatz_in_eur AS amount FROM (" + LOAD_PREAMBLE_EXPORT_SQL + ")"
)

BY_QUERY.update(
    {
        "spend_by_group": SPEND_BY_GROUP_SQL,
        "attach_month_total": ATTACH_MONTH_TOTAL_SQL,
        "group_priority_order": GROUP_PRIORITY_ORDER_SQL,
        "spend_share_series": SPEND_SHARE_SERIES_SQL,
        "spend_report": SPEND_REPORT_SQL,
        "month_spend_panel": MONTH_SPEND_PANEL_SQL,
        "january_spend_split": JANUARY_SPEND_SPLIT_SQL,
        "spend_share_by_year_month": SPEND_SHARE_BY_YEAR_MONTH_SQL,
        "needs_by_month": NEEDS_BY_MONTH_SQL,
        "needs_month_total": NEEDS_MONTH_TOTAL_SQL,
        "needs_by_account_month": NEEDS_BY_ACCOUNT_MONTH_SQL,
        "income_and_expense": INCOME_AND_EXPENSE_SQL,
        "budget_limits": BUDGET_LIMITS_SQL,
        "limit_vs_actual": LIMIT_VS_ACTUAL_SQL,
        "needs_surplus": NEEDS_SURPLUS_SQL,
        "append_surplus": APPEND_SURPLUS_SQL,
        "reallocate_surplus": REALLOCATE_SURPLUS_SQL,
        "allocation_share": ALLOCATION_SHARE_SQL,
        "group_name_order": GROUP_NAME_ORDER_SQL,
        "monthly_budget_by_account": MONTHLY_BUDGET_BY_ACCOUNT_SQL,
        "overspent_needs_months": OVERSPENT_NEEDS_MONTHS_SQL,
        "budget_allocation_by_account_month": BUDGET_ALLOCATION_BY_ACCOUNT_MONTH_SQL,
        "category_totals_by_account_year": CATEGORY_TOTALS_BY_ACCOUNT_YEAR_SQL,
        "distinct_categories": DISTINCT_CATEGORIES_SQL,
        "distinct_groups": DISTINCT_GROUPS_SQL,
        "group_options": GROUP_OPTIONS_SQL,
        "month_transactions": MONTH_TRANSACTIONS_SQL,
        "month_expenses": MONTH_EXPENSES_SQL,
        "month_needs": MONTH_NEEDS_SQL,
        "expenses_by_category": EXPENSES_BY_CATEGORY_SQL,
        "expenses_by_category_group": EXPENSES_BY_CATEGORY_GROUP_SQL,
        "selection_total": SELECTION_TOTAL_SQL,
        "selection_mean": SELECTION_MEAN_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "validated_build": VALIDATED_BUILD_SQL,
        "load_categorised_export": LOAD_CATEGORISED_EXPORT_SQL,
        "account_filter": ACCOUNT_FILTER_SQL,
        "transaction_type": TRANSACTION_TYPE_SQL,
        "transaction_ids": TRANSACTION_IDS_SQL,
        "rule_category_alias": RULE_CATEGORY_ALIAS_SQL,
        "rule_counterparty_exact": RULE_COUNTERPARTY_EXACT_SQL,
        "rule_counterparty_pattern": RULE_COUNTERPARTY_PATTERN_SQL,
        "rule_description_pattern": RULE_DESCRIPTION_PATTERN_SQL,
        "rule_fallback": RULE_FALLBACK_SQL,
        "budget_group": BUDGET_GROUP_SQL,
        "csv_scan_preamble": CSV_SCAN_PREAMBLE_SQL,
        "load_preamble_export": LOAD_PREAMBLE_EXPORT_SQL,
        "rename_columns": RENAME_COLUMNS_SQL,
    }
)

# Ledger rows without ids, keyed by file and line.
LEDGER_ROWS_SQL = (
    _WITH
    + """SELECT file_name, line_no, account_id, category, booking_date, sender_or_recipient, booking_type, description,
       currency, amount, amount_cents, transaction_type, parent_category FROM rows"""
)

# Absolute spending per account, calendar month and budget group.
SPEND_BY_ACCOUNT_MONTH_SQL = (
    _WITH
    + """SELECT account_id, strftime(booking_date, '%Y-%m') AS year_month, parent_category,
       CAST(abs(sum(amount)) AS DECIMAL(28,3)) AS total
FROM ledger WHERE transaction_type = 'expense' GROUP BY 1, 2, 3"""
)

# The export lines exactly as stored, every copy kept.
EXPORT_LINES_SQL = "SELECT * FROM bank_export"

RAW_TABLE_REPLACE_SQL = (
    _LOADED
    + """, statements AS (
  SELECT DISTINCT * FROM statement_lines WHERE line_no > 5 AND file_name IN
    (SELECT file_name FROM export_deliveries WHERE source = 'comdirect'))
SELECT 'tomorrow' AS namespace, 'raw_transactions' AS "table", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM loaded
UNION ALL
SELECT 'comdirect', 'raw_transactions', CAST(count(*) AS BIGINT), CAST(count(DISTINCT file_name) AS BIGINT) FROM statements"""
)

TABLE_SCAN_SQL = LOAD_CATEGORISED_EXPORT_SQL

_ID_ORDER = """booking_date ASC NULLS LAST, amount ASC NULLS LAST,
           account_id ASC NULLS LAST, sender_or_recipient ASC NULLS LAST, booking_type ASC NULLS LAST,
           description ASC NULLS LAST, currency ASC NULLS LAST, raw_category ASC NULLS LAST,
           file_name, line_no"""

STAGING_VIEW_SQL = (
    _WITH
    + f"""SELECT CAST(row_number() OVER (ORDER BY {_ID_ORDER}) AS BIGINT) AS id,
       file_name, line_no, account_id, account_type, booking_date, valuta_date, sender_or_recipient, iban, booking_type,
       description, currency, amount, amount_cents, raw_category, transaction_type, category,
       CAST(rule_priority AS BIGINT) AS rule_priority, parent_category FROM rows"""
)

LEDGER_WRITE_SQL = LEDGER_SQL

BY_QUERY.update(
    {
        "raw_table_replace": RAW_TABLE_REPLACE_SQL,
        "table_scan": TABLE_SCAN_SQL,
        "staging_view": STAGING_VIEW_SQL,
        "ledger_write": LEDGER_WRITE_SQL,
    }
)

RECURRING_PAYMENTS_SQL = (
    _WITH
    + """, pairs AS (
  SELECT account_id, lower(trim(sender_or_recipient)) AS counterparty,
         count(DISTINCT strftime(booking_date, '%Y-%m')) AS months, count(*) AS bookings,
         min(strftime(booking_date, '%Y-%m')) AS first_month, max(strftime(booking_date, '%Y-%m')) AS last_month,
         abs(sum(amount)) AS total, min(abs(amount)) AS smallest, max(abs(amount)) AS largest
  FROM ledger WHERE transaction_type = 'expense' AND sender_or_recipient IS NOT NULL GROUP BY 1, 2)
SELECT account_id, counterparty, CAST(months AS BIGINT) AS months, first_month, last_month,
       CAST(total AS DECIMAL(28,3)) AS total, CAST(total AS DOUBLE) / bookings AS mean_amount
FROM pairs
WHERE months >= 3 AND bookings = months AND CAST(largest AS DOUBLE) <= CAST(smallest AS DOUBLE) * 1.1"""
)

BY_QUERY["recurring_payments"] = RECURRING_PAYMENTS_SQL

# An account's own rules first, by priority and id, then the shared ones.
CATEGORIZE_BY_ACCOUNT_RULES_SQL = (
    _WITH
    + """, own AS (
  SELECT s.file_name, s.line_no, min({'priority': r.priority, 'rule_id': r.rule_id, 'category': r.category}) AS rule
  FROM staged s JOIN account_rules r ON r.account_id = s.account_id AND """
    + _MATCH
    + """
  GROUP BY ALL)
SELECT c.file_name, c.line_no, c.account_id,
       CASE WHEN o.rule IS NULL THEN c.category ELSE o.rule.category END AS category,
       coalesce(g.parent_category, 'unknown') AS parent_category,
       CASE WHEN o.rule IS NOT NULL THEN 'account' WHEN c.rule_priority IS NOT NULL THEN 'shared' ELSE 'bank' END AS rule_source,
       o.rule.rule_id AS rule_id
FROM rows c LEFT JOIN own o USING (file_name, line_no)
LEFT JOIN category_groups g ON g.category = CASE WHEN o.rule IS NULL THEN c.category ELSE o.rule.category END"""
)

# Months of each account's range without a delivery that some reader takes.
MISSING_EXPORT_MONTHS_SQL = """
WITH months AS (
  SELECT account_id, CAST(unnest(generate_series(date_trunc('month', min(period_start)), max(period_start), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM export_deliveries GROUP BY account_id)
SELECT m.account_id, m.month, CAST(count(d.delivery_id) AS BIGINT) AS refused_deliveries
FROM months m LEFT JOIN export_deliveries d ON d.account_id = m.account_id AND date_trunc('month', d.period_start) = m.month
GROUP BY 1, 2 HAVING NOT coalesce(bool_or(d.source IN ('tomorrow', 'comdirect')), false)"""

CATEGORY_DRIFT_BY_MONTH_SQL = (
    _WITH
    + """, b AS (SELECT raw_category, strftime(booking_date, '%Y-%m') AS year_month, category, sender_or_recipient AS who FROM rows),
merchants AS (SELECT DISTINCT * FROM b WHERE who IS NOT NULL),
changed AS (
  SELECT m.raw_category, m.year_month, m.category, count(*) AS n FROM merchants m
  WHERE EXISTS (SELECT 1 FROM merchants e WHERE e.who = m.who AND e.year_month < m.year_month)
    AND NOT EXISTS (SELECT 1 FROM merchants e WHERE e.who = m.who AND e.year_month < m.year_month
                    AND e.raw_category IS NOT DISTINCT FROM m.raw_category)
  GROUP BY ALL),
counts AS (SELECT raw_category, year_month, category, count(*) AS bookings FROM b GROUP BY ALL)
SELECT c.raw_category, c.year_month, c.category, CAST(bookings AS BIGINT) AS bookings,
       bookings / CAST(sum(bookings) OVER (PARTITION BY c.raw_category, c.year_month) AS DOUBLE) AS share,
       CAST(coalesce(n, 0) AS BIGINT) AS changed_merchants
FROM counts c LEFT JOIN changed d ON c.raw_category IS NOT DISTINCT FROM d.raw_category
 AND c.year_month = d.year_month AND c.category IS NOT DISTINCT FROM d.category"""
)

REFRESH_LEDGER_SQL = (
    _WITH
    + """, fresh AS (
  SELECT file_name FROM export_deliveries WHERE source = 'tomorrow'
  GROUP BY file_name HAVING min(delivered_at) >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
marked AS (SELECT *, file_name IN (SELECT file_name FROM fresh) AS is_new, strftime(booking_date, '%Y-%m') AS year_month FROM rows),
spent AS (SELECT *, transaction_type = 'expense' AS expense, transaction_type = 'expense' AND parent_category = 'needs' AS need FROM marked)
SELECT account_id, year_month, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_bookings,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT expense AND NOT is_new), 0) AS DECIMAL(28,3)) AS income_before,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE expense AND NOT is_new), 0)) AS DECIMAL(28,3)) AS expense_before,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE need AND NOT is_new), 0)) AS DECIMAL(28,3)) AS needs_before,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT expense), 0) AS DECIMAL(28,3)) AS total_income,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE expense), 0)) AS DECIMAL(28,3)) AS total_expense,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE need), 0)) AS DECIMAL(28,3)) AS needs
FROM spent GROUP BY account_id, year_month HAVING count(*) FILTER (WHERE is_new) > 0"""
)

# The second bank's rows typed like the first one's; its rules can only see texts and amounts.
_SECOND_BANK = (
    """, second AS (
  SELECT p.file_name, p.line_no, o.account_id, CAST(strptime(nullif(buchungstag, 'offen'), '%d.%m.%Y') AS DATE) AS booking_date,
         CAST(NULL AS VARCHAR) AS sender_or_recipient, vorgang AS booking_type, buchungstext AS description, 'EUR' AS currency,
         CAST(NULLIF(replace(replace(umsatz_in_eur, '.', ''), ',', '.'), '') AS DECIMAL(18,3)) AS amount,
         CAST(NULL AS VARCHAR) AS raw_category
  FROM ("""
    + LOAD_PREAMBLE_EXPORT_SQL
    + """) p LEFT JOIN (SELECT file_name, min(account_id) AS account_id FROM export_deliveries GROUP BY 1) o USING (file_name)),
won AS (SELECT s.file_name, s.line_no, min(r.priority) AS priority FROM second s JOIN category_rules r ON """
    + _MATCH
    + """ GROUP BY ALL)"""
)
TWO_BANK_LEDGER_SQL = (
    _WITH
    + _SECOND_BANK
    + """
SELECT 'tomorrow' AS source, file_name, line_no, account_id, category, booking_date, sender_or_recipient, booking_type,
       description, currency, amount, amount_cents, transaction_type, parent_category FROM rows
UNION ALL
SELECT 'comdirect', s.file_name, s.line_no, s.account_id, r.category, booking_date, sender_or_recipient, booking_type,
       description, currency, amount, CAST(round(amount * 100) AS BIGINT), CASE WHEN amount < 0 THEN 'expense' ELSE 'income' END,
       coalesce(g.parent_category, 'unknown')
FROM second s LEFT JOIN won w USING (file_name, line_no) LEFT JOIN category_rules r ON r.priority = w.priority
LEFT JOIN category_groups g ON g.category = r.category"""
)

BY_QUERY.update(
    {
        "categorize_by_account_rules": CATEGORIZE_BY_ACCOUNT_RULES_SQL,
        "missing_export_months": MISSING_EXPORT_MONTHS_SQL,
        "category_drift_by_month": CATEGORY_DRIFT_BY_MONTH_SQL,
        "refresh_ledger": REFRESH_LEDGER_SQL,
        "two_bank_ledger": TWO_BANK_LEDGER_SQL,
    }
)
