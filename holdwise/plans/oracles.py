"""Reference SQL for the exact jobs, as DuckDB queries over the same tables.

Each constant states, in plain SQL over views named after the tables
(``positions``, ``exports``, ``sheet_rows``, ``cash_list``, ``nicknames``),
what one job returns. The test suite runs them in DuckDB and compares the
rows with the Spark job's. They are written for clarity, not speed: lines
are de-duplicated with ``DISTINCT *`` and classes are unpivoted by a cross
join with the eight-row class list.
"""

from __future__ import annotations

from holdwise.schema import NULL_TOKENS

# --- shared fragments --------------------------------------------------------

_LINES = "lines AS (SELECT DISTINCT * FROM positions WHERE symbol IS NOT NULL)"
_CASH = "cash AS (SELECT DISTINCT symbol AS cash_symbol FROM cash_list)"
_FLAGGED = (
    "flagged AS (SELECT l.*, c.cash_symbol IS NOT NULL AS is_cash "
    "FROM lines l LEFT JOIN cash c ON l.symbol = c.cash_symbol)"
)
_CLASSES = (
    "cls(class_ord, asset_class) AS (VALUES (1, 'Domestic Stock'), (2, 'Foreign Stock'), "
    "(3, 'Bonds'), (4, 'Short_term'), (5, 'Unknown'), (6, 'Other'), (7, 'Convertibles'), "
    "(8, 'Preferred'))"
)
_CATEGORIES = "cat(category_ord, category) AS (VALUES (1, 'Stock'), (2, 'Bonds or CDs'), (3, 'Other'))"
_AMOUNT = (
    "CASE class_ord WHEN 1 THEN domestic_stock WHEN 2 THEN foreign_stock WHEN 3 THEN bonds "
    "WHEN 4 THEN short_term WHEN 5 THEN unknown_class WHEN 6 THEN other_class "
    "WHEN 7 THEN convertibles ELSE preferred END"
)
_CATEGORY_OF = "CASE WHEN class_ord <= 2 THEN 1 WHEN class_ord <= 4 THEN 2 ELSE 3 END"
_TOTAL = (
    "(coalesce(domestic_stock, 0) + coalesce(foreign_stock, 0) + coalesce(bonds, 0) "
    "+ coalesce(short_term, 0) + coalesce(unknown_class, 0) + coalesce(other_class, 0) "
    "+ coalesce(convertibles, 0) + coalesce(preferred, 0))"
)
_WS = r"[\s\x0B\x{85}\p{Z}]"
_KEY = "replace(regexp_replace(account, '^" + _WS + "+|" + _WS + "+$', '', 'g'), '*', '')"
_DELIVERIES = (
    "deliveries AS (SELECT export_id, household_id, file_name, layout, exported_at, received_at FROM exports "
    "QUALIFY row_number() OVER (PARTITION BY export_id "
    "ORDER BY received_at, exported_at, household_id, layout, file_name) = 1)"
)
_LATEST = (
    "latest AS (SELECT household_id, arg_max(export_id, (exported_at, export_id)) AS export_id, "
    "max(exported_at) AS exported_at, count(*) AS exports_seen FROM deliveries GROUP BY household_id)"
)


def _pct(part: str, whole: str) -> str:
    """Share in percent: double ratio times 10000, rounded half to even, over 100."""
    return (
        f"CASE WHEN {whole} <> 0 THEN round_even(CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE)"
        " * 100 * 100, 0) / 100 END"
    )


def _class_allocation(keys: list[str], source: str, where: str = "TRUE") -> str:
    """Class dollars and shares per key over ``source`` rows; ``where`` picks summed rows."""
    k = ", ".join(keys)
    kp = f"{k}, " if keys else ""
    groups = f"groups AS (SELECT DISTINCT {k} FROM {source})" if keys else "groups AS (SELECT 1 AS one)"
    join = "USING (" + k + ")" if keys else "ON TRUE"
    long_sel = f"SELECT {kp}class_ord, CASE WHEN {where} THEN {_AMOUNT} END AS amt FROM {source}, cls"
    return f"""{groups},
long AS ({long_sel}),
sums AS (SELECT {kp}class_ord, coalesce(sum(amt), 0) AS dollars FROM long GROUP BY ALL),
grid AS (SELECT {"".join(f"groups.{c}, " for c in keys)}cls.class_ord, cls.asset_class, coalesce(s.dollars, 0) AS dollars
         FROM groups CROSS JOIN cls LEFT JOIN sums s ON s.class_ord = cls.class_ord
         {"".join(f" AND s.{c} = groups.{c}" for c in keys)}),
tot AS (SELECT {kp}sum(dollars) AS total FROM grid GROUP BY ALL)
SELECT {kp}class_ord, asset_class, CAST(dollars AS DECIMAL(38,2)) AS dollars,
       {_pct("dollars", "total")} AS percentage
FROM grid {"JOIN tot " + join if keys else "CROSS JOIN tot"}"""


def _category_allocation(keys: list[str], source: str, where: str) -> str:
    k = ", ".join(keys)
    kp = f"{k}, " if keys else ""
    groups = f"groups AS (SELECT DISTINCT {k} FROM {source})" if keys else "groups AS (SELECT 1 AS one)"
    return f"""{groups},
long AS (SELECT {kp}{_CATEGORY_OF} AS category_ord, CASE WHEN {where} THEN {_AMOUNT} END AS amt
         FROM {source}, cls),
sums AS (SELECT {kp}category_ord, coalesce(sum(amt), 0) AS dollars FROM long GROUP BY ALL),
grid AS (SELECT {"".join(f"groups.{c}, " for c in keys)}cat.category_ord, cat.category, coalesce(s.dollars, 0) AS dollars
         FROM groups CROSS JOIN cat LEFT JOIN sums s ON s.category_ord = cat.category_ord
         {"".join(f" AND s.{c} = groups.{c}" for c in keys)}),
tot AS (SELECT {kp}sum(dollars) AS total FROM grid GROUP BY ALL)
SELECT {kp}category_ord, category, CAST(dollars AS DECIMAL(38,2)) AS dollars,
       {_pct("dollars", "total")} AS percentage
FROM grid {"JOIN tot USING (" + k + ")" if keys else "CROSS JOIN tot"}"""


def _invested(keys: list[str]) -> str:
    k = ", ".join(keys)
    kp = f"{k}, " if keys else ""
    group = "GROUP BY ALL" if keys else ""
    return f"""w AS (SELECT {kp}coalesce(sum(CASE WHEN NOT is_cash THEN {_TOTAL} END), 0) AS invested,
                   coalesce(sum(CASE WHEN is_cash THEN {_TOTAL} END), 0) AS cash
            FROM flagged {group})
SELECT {kp}1 AS status_ord, 'Invested' AS status, CAST(invested AS DECIMAL(38,2)) AS dollars,
       {_pct("invested", "invested + cash")} AS percentage FROM w
UNION ALL
SELECT {kp}2, 'Not Invested (Cash)', CAST(cash AS DECIMAL(38,2)),
       {_pct("cash", "invested + cash")} FROM w"""


# --- allocation --------------------------------------------------------------

CLASS_TOTALS_SQL = f"""WITH {_LINES}, {_CLASSES}
SELECT export_id, class_ord, asset_class, CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(38,2)) AS dollars
FROM lines, cls GROUP BY export_id, class_ord, asset_class"""

PORTFOLIO_TOTALS_SQL = f"""WITH {_LINES}
SELECT export_id, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS dollars, count(*) AS holding_lines
FROM lines GROUP BY export_id"""

ALLOCATION_SUMMARY_SQL = f"WITH {_LINES}, {_CLASSES}, " + _class_allocation([], "lines")

ALLOCATION_BY_EXPORT_SQL = f"WITH {_LINES}, {_CLASSES}, " + _class_allocation(["export_id"], "lines")

ALLOCATION_EX_CASH_SQL = f"WITH {_LINES}, {_CASH}, {_FLAGGED}, {_CLASSES}, " + _class_allocation(
    ["export_id"], "flagged", "NOT is_cash"
)

ALLOCATION_EX_CASH_POOLED_SQL = (
    f"WITH {_LINES}, {_CASH}, {_FLAGGED}, {_CLASSES}, "
    + _class_allocation([], "flagged", "NOT is_cash")
)

CATEGORY_ALLOCATION_SQL = (
    f"WITH {_LINES}, {_CASH}, {_FLAGGED}, {_CLASSES}, {_CATEGORIES}, "
    + _category_allocation(["export_id"], "flagged", "NOT is_cash")
)

CATEGORY_ALLOCATION_POOLED_SQL = (
    f"WITH {_LINES}, {_CASH}, {_FLAGGED}, {_CLASSES}, {_CATEGORIES}, "
    + _category_allocation([], "flagged", "NOT is_cash")
)

INVESTED_VS_CASH_SQL = f"WITH {_LINES}, {_CASH}, {_FLAGGED}, " + _invested(["export_id"])

INVESTED_VS_CASH_POOLED_SQL = f"WITH {_LINES}, {_CASH}, {_FLAGGED}, " + _invested([])

ALLOCATION_WITH_TOTALS_SQL = f"""WITH alloc AS ({ALLOCATION_BY_EXPORT_SQL})
SELECT export_id, class_ord, asset_class, dollars, percentage, FALSE AS is_total FROM alloc
UNION ALL
SELECT export_id, 9, 'TOTAL', CAST(sum(dollars) AS DECIMAL(38,2)), 100.0, TRUE FROM alloc GROUP BY export_id"""

PERCENTAGE_ROUNDING_GAPS_SQL = f"""WITH alloc AS ({ALLOCATION_BY_EXPORT_SQL}),
s AS (SELECT export_id, sum(CAST(percentage AS DECIMAL(10,2))) AS pct_sum, sum(dollars) AS total
      FROM alloc GROUP BY export_id)
SELECT export_id, CAST(pct_sum AS DECIMAL(10,2)) AS pct_sum, CAST(pct_sum - 100 AS DECIMAL(10,2)) AS gap
FROM s WHERE total <> 0 AND pct_sum <> 100"""

_ACCOUNT_LINES = f"acct AS (SELECT *, {_KEY} AS account_key FROM lines WHERE account IS NOT NULL)"
_ACCOUNT_FLAGGED = f"acct AS (SELECT *, {_KEY} AS account_key FROM flagged WHERE account IS NOT NULL)"

ALLOCATION_BY_ACCOUNT_SQL = f"WITH {_LINES}, {_ACCOUNT_LINES}, {_CLASSES}, " + _class_allocation(
    ["export_id", "account_key"], "acct"
)

STOCK_BOND_SPLIT_BY_ACCOUNT_SQL = (
    f"WITH {_LINES}, {_CASH}, {_FLAGGED}, {_CLASSES}, {_CATEGORIES}, "
    f"nc AS (SELECT *, {_KEY} AS account_key FROM flagged WHERE account IS NOT NULL AND NOT is_cash), "
    + _category_allocation(["export_id", "account_key"], "nc", "TRUE")
)

ACCOUNT_CASH_SHARE_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}, {_ACCOUNT_FLAGGED},
w AS (SELECT export_id, account_key, coalesce(sum(CASE WHEN is_cash THEN {_TOTAL} END), 0) AS cash,
             sum({_TOTAL}) AS total FROM acct GROUP BY ALL)
SELECT export_id, account_key, CAST(cash AS DECIMAL(38,2)) AS cash, CAST(total AS DECIMAL(38,2)) AS total,
       {_pct("cash", "total")} AS percentage FROM w"""

REPORT_AMOUNT_TEXT_SQL = f"""WITH alloc AS ({ALLOCATION_BY_EXPORT_SQL})
SELECT export_id, class_ord, '$' || format('{{:,.2f}}', CAST(dollars AS DOUBLE)) AS dollars_text,
       CASE WHEN percentage IS NOT NULL THEN printf('%.2f%%', percentage) END AS percentage_text
FROM alloc"""

# --- cash --------------------------------------------------------------------

CASH_BY_ACCOUNT_SYMBOL_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}
SELECT export_id, account, symbol, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS dollars
FROM flagged WHERE is_cash AND account IS NOT NULL GROUP BY ALL"""

CASH_BY_ACCOUNT_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}
SELECT export_id, account, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS dollars
FROM flagged WHERE is_cash AND account IS NOT NULL GROUP BY ALL"""

CASH_POSITIONS_ORDERED_SQL = f"""WITH c AS ({CASH_BY_ACCOUNT_SYMBOL_SQL})
SELECT export_id, CAST(row_number() OVER (PARTITION BY export_id
         ORDER BY CAST(account AS BLOB), dollars DESC, CAST(symbol AS BLOB)) AS INTEGER) AS position,
       account, symbol, dollars FROM c"""

CASH_ACCOUNTS_ORDERED_SQL = f"""WITH c AS ({CASH_BY_ACCOUNT_SQL})
SELECT export_id, CAST(row_number() OVER (PARTITION BY export_id
         ORDER BY dollars DESC, CAST(account AS BLOB)) AS INTEGER) AS position,
       account, dollars FROM c"""

CASH_LINES_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}
SELECT export_id, row_ord, symbol, account, CAST({_TOTAL} AS DECIMAL(38,2)) AS total FROM flagged WHERE is_cash"""

NON_CASH_LINES_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}
SELECT export_id, row_ord, symbol, account, CAST({_TOTAL} AS DECIMAL(38,2)) AS total
FROM flagged WHERE NOT is_cash"""

# --- accounts ----------------------------------------------------------------

ACCOUNT_DIRECTORY_SQL = f"""WITH {_LINES}
SELECT export_id, account, count(*) AS holdings, min(row_ord) AS first_row
FROM lines WHERE account IS NOT NULL GROUP BY ALL"""

ACCOUNT_DIRECTORY_ORDERED_SQL = f"""WITH d AS ({ACCOUNT_DIRECTORY_SQL})
SELECT export_id, CAST(row_number() OVER (PARTITION BY export_id ORDER BY first_row) AS INTEGER) AS position,
       account, holdings, first_row FROM d"""

ACCOUNT_LABELS_SQL = f"""WITH d AS ({ACCOUNT_DIRECTORY_SQL})
SELECT d.export_id, d.account,
       CASE WHEN n.nickname IS NOT NULL THEN n.nickname || ' (' || replace(d.account, '*', '') || ')'
            ELSE replace(d.account, '*', '') END AS label,
       d.holdings
FROM d LEFT JOIN nicknames n ON n.account = d.account"""

UNMATCHED_NICKNAMES_SQL = f"""WITH raw AS (SELECT DISTINCT account FROM positions WHERE account IS NOT NULL),
keys AS (SELECT {_KEY} AS account_key, count(*) AS same_key FROM raw GROUP BY ALL)
SELECT n.account, n.nickname, coalesce(k.same_key, 0) AS same_key
FROM nicknames n LEFT JOIN keys k ON k.account_key = replace(regexp_replace(n.account,
     '^{_WS}+|{_WS}+$', '', 'g'), '*', '')
WHERE n.account NOT IN (SELECT account FROM raw)"""

MASKED_ACCOUNT_COLLISIONS_SQL = f"""WITH {_LINES}, {_ACCOUNT_LINES}
SELECT export_id, account_key, list_sort(list(DISTINCT account)) AS raw_ids, count(*) AS lines
FROM acct GROUP BY ALL HAVING count(DISTINCT account) > 1"""

ACCOUNT_KEYS_SQL = f"""SELECT account, {_KEY} AS account_key, count(*) AS lines
FROM positions WHERE account IS NOT NULL GROUP BY account"""

# --- lines -------------------------------------------------------------------

HOLDING_LINES_SQL = f"WITH {_LINES} SELECT * FROM lines"

HOLDINGS_DETAIL_SQL = f"""WITH {_LINES}
SELECT export_id, row_ord, symbol, description, domestic_stock, foreign_stock, bonds, short_term,
       unknown_class, other_class, convertibles, preferred FROM lines"""

LINE_TOTALS_SQL = f"""WITH {_LINES}
SELECT export_id, row_ord, symbol, account, CAST({_TOTAL} AS DECIMAL(38,2)) AS total FROM lines"""

# The registered scoped jobs request the accounts that have a nickname.
SCOPED_LINES_SQL = f"""WITH {_LINES},
req AS (SELECT DISTINCT replace(account, '*', '') AS k FROM nicknames)
SELECT export_id, row_ord, symbol, account FROM lines
WHERE account IS NOT NULL AND {_KEY} IN (SELECT k FROM req)"""

# --- quality -----------------------------------------------------------------

REPEATED_LINES_SQL = """SELECT export_id, row_ord, count(*) AS copies,
       count(DISTINCT (symbol, description, account, domestic_stock, foreign_stock, bonds, short_term,
                       unknown_class, other_class, convertibles, preferred)) = 1 AS identical
FROM positions GROUP BY export_id, row_ord HAVING count(*) > 1"""

NEAR_MISS_CASH_SYMBOLS_SQL = f"""WITH {_LINES}, {_CASH},
forms AS (SELECT DISTINCT upper(regexp_replace(cash_symbol, '[^\\p{{L}}\\p{{N}}]', '', 'g')) AS nf FROM cash),
per AS (SELECT symbol, upper(regexp_replace(symbol, '[^\\p{{L}}\\p{{N}}]', '', 'g')) AS normal_form,
               count(*) AS lines, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS dollars FROM lines GROUP BY symbol)
SELECT symbol, normal_form, lines, dollars FROM per
WHERE symbol NOT IN (SELECT cash_symbol FROM cash) AND normal_form IN (SELECT nf FROM forms)"""

EXPORT_LINE_QUALITY_SQL = f"""WITH {_CASH},
d AS (SELECT DISTINCT * FROM positions),
r AS (SELECT export_id, count(*) AS rows FROM positions GROUP BY export_id)
SELECT d.export_id, any_value(r.rows) AS rows, count(*) AS lines, any_value(r.rows) - count(*) AS repeats,
  count(*) FILTER (WHERE symbol IS NULL) AS no_symbol,
  count(*) FILTER (WHERE symbol IS NOT NULL AND account IS NULL) AS no_account,
  count(*) FILTER (WHERE symbol IS NOT NULL AND domestic_stock IS NULL AND foreign_stock IS NULL
        AND bonds IS NULL AND short_term IS NULL AND unknown_class IS NULL AND other_class IS NULL
        AND convertibles IS NULL AND preferred IS NULL) AS no_amount,
  count(*) FILTER (WHERE symbol IS NOT NULL AND (domestic_stock < 0 OR foreign_stock < 0 OR bonds < 0
        OR short_term < 0 OR unknown_class < 0 OR other_class < 0 OR convertibles < 0
        OR preferred < 0)) AS negative,
  count(*) FILTER (WHERE symbol IN (SELECT cash_symbol FROM cash)) AS cash_lines
FROM d JOIN r USING (export_id) GROUP BY d.export_id"""

SYMBOL_DESCRIPTION_CONFLICTS_SQL = """SELECT symbol, count(DISTINCT description) AS descriptions, count(*) AS lines
FROM positions WHERE symbol IS NOT NULL AND description IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT description) > 1"""

LATE_EXPORTS_SQL = f"""WITH {_DELIVERIES}
SELECT export_id, household_id, exported_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(exported_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM deliveries WHERE epoch_us(received_at) - epoch_us(exported_at) > 86400000000"""

EXPORT_REDELIVERIES_SQL = """SELECT export_id, count(*) AS deliveries,
       count(DISTINCT (household_id, file_name, layout, exported_at, received_at)) = 1 AS identical
FROM exports GROUP BY export_id HAVING count(*) > 1"""

EMPTY_EXPORTS_SQL = f"""WITH {_DELIVERIES}, e AS (SELECT export_id, layout FROM deliveries),
p AS (SELECT export_id, count(*) FILTER (WHERE symbol IS NOT NULL) AS holding FROM positions GROUP BY export_id),
s AS (SELECT DISTINCT export_id FROM sheet_rows WHERE row_ord >= 2)
SELECT e.export_id, e.layout,
  CASE WHEN e.layout = 'table' AND p.export_id IS NULL THEN 'no_lines'
       WHEN e.layout = 'table' AND p.holding = 0 THEN 'no_holdings'
       WHEN e.layout = 'sheet' AND s.export_id IS NULL THEN 'no_lines' END AS reason
FROM e LEFT JOIN p USING (export_id) LEFT JOIN s USING (export_id)
WHERE reason IS NOT NULL"""

ORPHAN_LINES_SQL = """SELECT 'positions' AS source, export_id, count(*) AS rows FROM positions
WHERE export_id NOT IN (SELECT export_id FROM exports WHERE layout = 'table') GROUP BY export_id
UNION ALL
SELECT 'sheet_rows', export_id, count(*) FROM sheet_rows
WHERE export_id NOT IN (SELECT export_id FROM exports WHERE layout = 'sheet') GROUP BY export_id"""

# --- delivery log and history -----------------------------------------------

LATEST_SNAPSHOT_UPSERT_SQL = f"""WITH {_DELIVERIES}, {_LATEST}
SELECT l.household_id, l.export_id, l.exported_at, d.received_at, l.exports_seen
FROM latest l JOIN deliveries d USING (export_id)"""

STREAMING_EXPORT_DEDUP_SQL = f"WITH {_DELIVERIES} SELECT * FROM deliveries"

STREAMING_DAILY_ARRIVALS_SQL = """WITH first AS (SELECT export_id, min(received_at) AS r FROM exports GROUP BY export_id),
days AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS files,
                count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(exported_at) > 86400000000) AS late
         FROM exports GROUP BY 1),
news AS (SELECT CAST(r AS DATE) AS day, count(*) AS new_exports FROM first GROUP BY 1)
SELECT day, files, coalesce(new_exports, 0) AS new_exports, files - coalesce(new_exports, 0) AS redeliveries, late
FROM days LEFT JOIN news USING (day)"""

_TAKING_PART = (
    "part AS (SELECT d.household_id, d.export_id, d.exported_at, t.* EXCLUDE (export_id) "
    "FROM deliveries d JOIN per_export t USING (export_id))"
)
_PREV = "OVER (PARTITION BY household_id ORDER BY exported_at, export_id)"

PORTFOLIO_VALUE_HISTORY_SQL = f"""WITH {_LINES}, {_DELIVERIES},
per_export AS (SELECT export_id, sum({_TOTAL}) AS dollars FROM lines GROUP BY export_id), {_TAKING_PART}
SELECT household_id, export_id, exported_at, CAST(dollars AS DECIMAL(38,2)) AS dollars,
       CAST(lag(dollars) {_PREV} AS DECIMAL(38,2)) AS previous_dollars,
       CAST(dollars - lag(dollars) {_PREV} AS DECIMAL(38,2)) AS change
FROM part"""

CASH_SHARE_HISTORY_SQL = f"""WITH {_LINES}, {_CASH}, {_FLAGGED}, {_DELIVERIES},
per_export AS (SELECT export_id, coalesce(sum(CASE WHEN is_cash THEN {_TOTAL} END), 0) AS cash,
                      sum({_TOTAL}) AS total FROM flagged GROUP BY export_id), {_TAKING_PART},
shares AS (SELECT *, {_pct("cash", "total")} AS percentage FROM part)
SELECT household_id, export_id, exported_at, CAST(cash AS DECIMAL(38,2)) AS cash,
       CAST(total AS DECIMAL(38,2)) AS total, percentage, lag(percentage) {_PREV} AS previous_percentage
FROM shares"""

ALLOCATION_DRIFT_SQL = f"""WITH alloc AS ({ALLOCATION_BY_EXPORT_SQL}), {_DELIVERIES},
per_export AS (SELECT DISTINCT export_id FROM alloc),
seq AS (SELECT d.household_id, d.export_id, lag(d.export_id) {_PREV} AS previous_export_id
        FROM deliveries d JOIN per_export USING (export_id))
SELECT s.household_id, s.export_id, s.previous_export_id, a.class_ord, a.percentage,
       p.percentage AS previous_percentage, a.percentage - p.percentage AS drift
FROM seq s JOIN alloc a ON a.export_id = s.export_id
JOIN alloc p ON p.export_id = s.previous_export_id AND p.class_ord = a.class_ord"""

LATEST_HOUSEHOLD_ALLOCATION_SQL = (
    f"WITH {_DELIVERIES}, {_LATEST}, "
    "lines AS (SELECT DISTINCT p.*, l.household_id FROM positions p JOIN latest l USING (export_id) "
    f"WHERE p.symbol IS NOT NULL), {_CLASSES}, "
    + _class_allocation(["household_id", "export_id"], "lines")
)

SYMBOL_EXPOSURE_SQL = f"""WITH {_DELIVERIES}, {_LATEST},
lines AS (SELECT DISTINCT p.*, l.household_id FROM positions p JOIN latest l USING (export_id)
          WHERE p.symbol IS NOT NULL)
SELECT symbol, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS dollars, count(DISTINCT household_id) AS households,
       count(*) AS lines FROM lines GROUP BY symbol"""

TOP_CASH_ACCOUNTS_SQL = f"""WITH {_DELIVERIES}, {_LATEST}, {_CASH},
lines AS (SELECT DISTINCT p.*, l.household_id FROM positions p JOIN latest l USING (export_id)
          WHERE p.symbol IS NOT NULL),
g AS (SELECT household_id, account, sum({_TOTAL}) AS dollars FROM lines
      WHERE account IS NOT NULL AND symbol IN (SELECT cash_symbol FROM cash) GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY dollars DESC, household_id, CAST(account AS BLOB)) AS INTEGER)
             AS rank, household_id, account, CAST(dollars AS DECIMAL(38,2)) AS dollars FROM g)
SELECT * FROM r WHERE rank <= 100"""

ACCOUNT_VALUE_HISTORY_SQL = f"""WITH {_LINES}, {_DELIVERIES},
per AS (SELECT export_id, {_KEY} AS account_key, sum({_TOTAL}) AS dollars FROM lines
        WHERE account IS NOT NULL GROUP BY ALL),
h AS (SELECT d.household_id, p.account_key, p.export_id, d.exported_at, p.dollars
      FROM per p JOIN deliveries d USING (export_id))
SELECT household_id, account_key, export_id, exported_at, CAST(dollars AS DECIMAL(38,2)) AS dollars,
  CAST(lag(dollars) OVER w AS DECIMAL(38,2)) AS previous_dollars,
  CAST(dollars - lag(dollars) OVER w AS DECIMAL(38,2)) AS change
FROM h WINDOW w AS (PARTITION BY household_id, account_key ORDER BY exported_at, export_id)"""

ACCOUNT_ALLOCATION_HISTORY_SQL = f"""WITH alloc AS ({ALLOCATION_BY_ACCOUNT_SQL}), {_DELIVERIES},
accts AS (SELECT DISTINCT export_id, account_key FROM alloc),
seq AS (SELECT d.household_id, a.account_key, a.export_id,
               lag(a.export_id) OVER (PARTITION BY d.household_id, a.account_key
                                      ORDER BY d.exported_at, a.export_id) AS previous_export_id
        FROM accts a JOIN deliveries d USING (export_id))
SELECT s.household_id, s.account_key, s.export_id, s.previous_export_id, a.class_ord, a.percentage,
       p.percentage AS previous_percentage, a.percentage - p.percentage AS drift
FROM seq s JOIN alloc a ON a.export_id = s.export_id AND a.account_key = s.account_key
JOIN alloc p ON p.export_id = s.previous_export_id AND p.account_key = s.account_key
     AND p.class_ord = a.class_ord"""

CASH_SWEEP_DRIFT_SQL = f"""WITH shares AS ({ACCOUNT_CASH_SHARE_SQL}), {_DELIVERIES},
seq AS (SELECT d.household_id, s.account_key, s.export_id, s.cash, s.percentage,
               lag(s.export_id) OVER w AS previous_export_id, lag(s.cash) OVER w AS previous_cash,
               lag(s.percentage) OVER w AS previous_percentage
        FROM shares s JOIN deliveries d USING (export_id)
        WINDOW w AS (PARTITION BY d.household_id, s.account_key ORDER BY d.exported_at, s.export_id))
SELECT household_id, account_key, export_id, previous_export_id, cash, previous_cash,
       CAST(cash - previous_cash AS DECIMAL(38,2)) AS cash_change, percentage, previous_percentage
FROM seq WHERE percentage > previous_percentage"""

SYMBOL_TURNOVER_SQL = f"""WITH {_LINES}, {_DELIVERIES},
per AS (SELECT export_id, symbol, sum({_TOTAL}) AS dollars FROM lines GROUP BY ALL),
seq AS (SELECT d.household_id, e.export_id,
               lag(e.export_id) OVER (PARTITION BY d.household_id ORDER BY d.exported_at, e.export_id)
                 AS previous_export_id
        FROM (SELECT DISTINCT export_id FROM per) e JOIN deliveries d USING (export_id)),
pairs AS (SELECT * FROM seq WHERE previous_export_id IS NOT NULL)
SELECT p.household_id, p.export_id, p.previous_export_id, c.symbol, 'entered' AS change,
       CAST(c.dollars AS DECIMAL(38,2)) AS dollars
FROM pairs p JOIN per c ON c.export_id = p.export_id
WHERE NOT EXISTS (SELECT 1 FROM per b WHERE b.export_id = p.previous_export_id AND b.symbol = c.symbol)
UNION ALL
SELECT p.household_id, p.export_id, p.previous_export_id, b.symbol, 'left',
       CAST(b.dollars AS DECIMAL(38,2))
FROM pairs p JOIN per b ON b.export_id = p.previous_export_id
WHERE NOT EXISTS (SELECT 1 FROM per c WHERE c.export_id = p.export_id AND c.symbol = b.symbol)"""

CLASS_DRIFT_ALERTS_SQL = f"""WITH cats AS ({CATEGORY_ALLOCATION_SQL}), {_DELIVERIES},
stock AS (SELECT export_id, percentage AS stock_share FROM cats WHERE category_ord = 1),
seq AS (SELECT d.household_id, s.export_id, s.stock_share,
               lag(s.export_id) OVER w AS previous_export_id, lag(s.stock_share) OVER w AS previous_stock_share
        FROM stock s JOIN deliveries d USING (export_id)
        WINDOW w AS (PARTITION BY d.household_id ORDER BY d.exported_at, s.export_id))
SELECT household_id, export_id, previous_export_id, stock_share, previous_stock_share,
       stock_share - previous_stock_share AS drift
FROM seq WHERE previous_export_id IS NOT NULL AND abs(stock_share - previous_stock_share) > 5.0"""

HOUSEHOLD_CONCENTRATION_SQL = f"""WITH {_DELIVERIES}, {_LATEST},
lines AS (SELECT DISTINCT p.* FROM positions p JOIN latest l USING (export_id) WHERE p.symbol IS NOT NULL),
per AS (SELECT export_id, symbol, sum({_TOTAL}) AS dollars FROM lines GROUP BY ALL),
ranked AS (SELECT export_id, symbol, dollars,
                  row_number() OVER (PARTITION BY export_id ORDER BY dollars DESC, CAST(symbol AS BLOB)) AS rn,
                  sum(dollars) OVER (PARTITION BY export_id) AS total
           FROM per)
SELECT l.household_id, r.export_id, r.symbol, CAST(r.dollars AS DECIMAL(38,2)) AS dollars,
       CAST(r.total AS DECIMAL(38,2)) AS total, {_pct("r.dollars", "r.total")} AS percentage
FROM ranked r JOIN latest l USING (export_id) WHERE r.rn = 1"""

EXPORT_COMPLETENESS_SQL = f"""WITH {_LINES}, {_DELIVERIES},
totals AS (SELECT export_id, sum({_TOTAL}) AS dollars FROM lines GROUP BY export_id),
pairs AS (SELECT DISTINCT export_id, {_KEY} AS account_key FROM lines WHERE account IS NOT NULL),
counts AS (SELECT export_id, count(*) AS accounts FROM pairs GROUP BY export_id),
per AS (SELECT t.export_id, t.dollars, coalesce(c.accounts, 0) AS accounts
        FROM totals t LEFT JOIN counts c USING (export_id)),
seq AS (SELECT d.household_id, p.export_id, p.dollars, p.accounts,
               lag(p.export_id) OVER w AS previous_export_id, lag(p.dollars) OVER w AS previous_dollars,
               lag(p.accounts) OVER w AS previous_accounts
        FROM per p JOIN deliveries d USING (export_id)
        WINDOW w AS (PARTITION BY d.household_id ORDER BY d.exported_at, p.export_id)),
missing AS (SELECT s.export_id, count(*) AS missing_accounts
            FROM seq s JOIN pairs b ON b.export_id = s.previous_export_id
            WHERE NOT EXISTS (SELECT 1 FROM pairs c WHERE c.export_id = s.export_id
                              AND c.account_key = b.account_key)
            GROUP BY s.export_id)
SELECT s.household_id, s.export_id, s.previous_export_id, s.accounts, s.previous_accounts,
       m.missing_accounts, CAST(s.dollars AS DECIMAL(38,2)) AS dollars,
       CAST(s.previous_dollars AS DECIMAL(38,2)) AS previous_dollars
FROM seq s JOIN missing m USING (export_id)"""

EXPORT_STREAM_INGEST_SQL = f"""WITH {_DELIVERIES},
lines AS (SELECT DISTINCT * FROM positions)
SELECT l.export_id, l.row_ord, d.household_id, d.exported_at, d.received_at, l.symbol, l.description,
       l.account, l.domestic_stock, l.foreign_stock, l.bonds, l.short_term, l.unknown_class,
       l.other_class, l.convertibles, l.preferred
FROM lines l JOIN deliveries d USING (export_id)"""

# --- sheets ------------------------------------------------------------------

SHEET_HEADER_CHECK_SQL = r"""WITH sheets AS (SELECT export_id, count(*) FILTER (WHERE row_ord >= 2) AS data_rows
                FROM sheet_rows GROUP BY export_id),
hdr AS (SELECT export_id, list_transform(cells, lambda x: regexp_replace(x,
          '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS names
        FROM sheet_rows WHERE row_ord = 1)
SELECT s.export_id,
  CASE WHEN h.names IS NULL THEN 'no_header'
       WHEN NOT (list_contains(h.names, 'Symbol') AND list_contains(h.names, 'Description')
                 AND list_contains(h.names, 'Account')) THEN 'missing_identity'
       WHEN list_count(h.names) < len(h.names) OR list_contains(h.names, '')
            OR len(list_distinct(h.names)) < len(h.names) THEN 'bad_name'
       ELSE 'ok' END AS status,
  coalesce(list_filter(h.names, lambda x: x IS NOT NULL AND x <> ''
           AND x NOT IN ('Symbol', 'Description', 'Account')), []) AS classes,
  s.data_rows
FROM sheets s LEFT JOIN hdr h USING (export_id)"""


# --- the book of all households, sheets and tables alike --------------------------

_NULL_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)
_SHEET_LINES = f"""headers AS (SELECT export_id, list_transform(cells, lambda c: regexp_replace(c, '^{_WS}+|{_WS}+$', '', 'g')) AS names
  FROM sheet_rows WHERE row_ord = 1),
usable_headers AS (SELECT export_id, names FROM headers
  WHERE list_has_all(names, ['Symbol', 'Description', 'Account']) AND len(list_distinct(names)) = len(names)
    AND len(list_filter(names, lambda n: n IS NULL OR n = '')) = 0),
cells AS (SELECT s.export_id, s.row_ord, s.cells[list_position(names, 'Symbol')] AS symbol, s.cells[list_position(names, 'Account')] AS account,
    unnest(names) AS asset_class, unnest(list_transform(range(1, len(names) + 1), lambda i: s.cells[i])) AS cell
  FROM sheet_rows s JOIN usable_headers USING (export_id) WHERE s.row_ord >= 2),
sheet_lines AS (SELECT export_id, row_ord, symbol, CASE WHEN account NOT IN ({_NULL_TOKENS}) THEN account END AS account, asset_class, cell,
    regexp_replace(cell, '^{_WS}+|{_WS}+$', '', 'g') AS plain,
    CASE WHEN cell NOT IN ({_NULL_TOKENS}) AND regexp_full_match(plain, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(plain AS DECIMAL(24, 6)) END AS amount
  FROM cells WHERE symbol NOT IN ({_NULL_TOKENS}) AND asset_class NOT IN ('Symbol', 'Description', 'Account'))"""
_BOOK = f"""{_DELIVERIES}, {_LINES}, {_CLASSES}, {_SHEET_LINES},
amounts AS (SELECT d.*, account, symbol, asset_class, amount FROM deliveries d JOIN (
    SELECT export_id, 'table' AS layout, account, symbol, asset_class, {_AMOUNT} AS amount FROM lines CROSS JOIN cls
    UNION ALL SELECT export_id, 'sheet', account, symbol, asset_class, amount FROM sheet_lines) USING (export_id, layout)
  WHERE amount IS NOT NULL),
usable AS (SELECT export_id, household_id, exported_at, received_at, CAST(sum(amount) AS DECIMAL(38, 6)) AS dollars FROM amounts GROUP BY ALL)"""

HOUSEHOLD_BOOK_SQL = f"""WITH {_BOOK}, {_CASH},
shown AS (SELECT household_id, arg_max(export_id, (exported_at, export_id)) AS export_id FROM usable GROUP BY household_id)
SELECT a.household_id, export_id, {_KEY} AS account_key, symbol, asset_class, symbol IN (SELECT cash_symbol FROM cash) AS is_cash,
  CAST(sum(amount) AS DECIMAL(38, 6)) AS dollars
FROM amounts a JOIN shown USING (export_id) GROUP BY ALL"""

LATE_FILE_RESTATEMENTS_SQL = f"""WITH {_BOOK},
cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2029-01-01', INTERVAL 1 MONTH)) AS cutoff),
seen AS (SELECT household_id, cutoff, arg_max(export_id, (exported_at, export_id)) AS export_id,
    arg_max(export_id, (exported_at, export_id)) FILTER (WHERE received_at < cutoff) AS reported_export_id
  FROM usable JOIN cutoffs ON exported_at < cutoff GROUP BY ALL)
SELECT s.household_id, cutoff, s.export_id, reported_export_id, t.dollars, r.dollars AS reported_dollars,
  CAST(t.dollars - coalesce(r.dollars, 0) AS DECIMAL(38, 6)) AS correction
FROM seen s JOIN usable t USING (export_id) LEFT JOIN usable r ON r.export_id = reported_export_id
WHERE s.export_id IS DISTINCT FROM reported_export_id"""

MONTHLY_BOOK_VALUE_SQL = f"""WITH {_BOOK},
months AS (SELECT unnest(generate_series(min(date_trunc('month', exported_at)), max(date_trunc('month', exported_at)), INTERVAL 1 MONTH)) AS m FROM usable),
counted AS (SELECT m, household_id, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM usable JOIN months ON exported_at < m + INTERVAL 1 MONTH GROUP BY ALL),
sums AS (SELECT m, asset_class, sum(amount) AS dollars FROM counted JOIN amounts USING (export_id) GROUP BY ALL),
named AS (SELECT m, asset_class FROM months CROSS JOIN cls UNION SELECT m, asset_class FROM sums),
totals AS (SELECT m, sum(dollars) AS total FROM sums GROUP BY m),
heads AS (SELECT m, count(*) AS households FROM counted GROUP BY m)
SELECT CAST(m AS DATE) AS month, asset_class, CAST(coalesce(dollars, 0) AS DECIMAL(38, 6)) AS dollars,
  {_pct("coalesce(dollars, 0)", "total")} AS percentage, households
FROM named LEFT JOIN sums USING (m, asset_class) LEFT JOIN totals USING (m) LEFT JOIN heads USING (m)"""

REBALANCE_PLAN_SQL = f"""WITH book AS ({HOUSEHOLD_BOOK_SQL}),
mix(category_ord, category, target) AS (VALUES (1, 'Stock', 80), (2, 'Bonds or CDs', 20), (3, 'Other', 0)),
classed AS (SELECT household_id, CASE WHEN is_cash THEN 0 ELSE dollars END AS dollars,
    CASE WHEN asset_class IN ('Domestic Stock', 'Foreign Stock') THEN 1 WHEN asset_class IN ('Bonds', 'Short_term') THEN 2 ELSE 3 END AS c FROM book),
sums AS (SELECT household_id, category_ord, category, target, sum(CASE WHEN c = category_ord THEN dollars ELSE 0 END) AS dollars,
    CAST(sum(dollars) AS DECIMAL(30, 6)) AS total FROM classed CROSS JOIN mix GROUP BY household_id, category_ord, category, target)
SELECT household_id, category_ord, category, dollars, total * target * 0.01 AS target_dollars, total * target * 0.01 - dollars AS move FROM sums"""


UNREAD_SHEET_AMOUNTS_SQL = f"""WITH {_SHEET_LINES},
bare AS (SELECT *, regexp_replace(cell, '[$,]|{_WS}', '', 'g') AS text FROM sheet_lines WHERE amount IS NULL AND cell NOT IN ({_NULL_TOKENS})),
signed AS (SELECT *, regexp_full_match(text, '[(].*[)]') AS negative, CASE WHEN negative THEN text[2:-2] ELSE text END AS number FROM bare)
SELECT export_id, row_ord, asset_class, symbol, cell, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(number AS DECIMAL(24, 6)) * CASE WHEN negative THEN -1 ELSE 1 END END AS meant FROM signed"""

POSITIONS_BY_ACCOUNT_HISTORY_SQL = f"""WITH {_DELIVERIES}, {_LINES},
snapshots AS (SELECT household_id, export_id, exported_at, row_number() OVER (PARTITION BY household_id ORDER BY exported_at, export_id) AS n
  FROM deliveries WHERE export_id IN (SELECT export_id FROM lines)),
held AS (SELECT household_id, n, {_KEY} AS account_key, symbol, sum({_TOTAL}) AS dollars
  FROM lines JOIN snapshots USING (export_id) WHERE account IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY household_id, account_key, symbol ORDER BY n) AS run FROM held),
since AS (SELECT r.*, min(exported_at) OVER (PARTITION BY r.household_id, account_key, symbol, run) AS held_since
  FROM runs r JOIN snapshots USING (household_id, n)),
pairs AS (SELECT h.household_id, h.n, h.account_key, h.symbol, h.dollars, p.dollars AS previous_dollars, h.held_since FROM since h LEFT JOIN held p
    ON (h.household_id, h.n, h.account_key, h.symbol) = (p.household_id, p.n + 1, p.account_key, p.symbol)
  UNION ALL SELECT p.household_id, p.n + 1, p.account_key, p.symbol, NULL, p.dollars, NULL FROM held p
    WHERE (p.household_id, p.n + 1, p.account_key, p.symbol) NOT IN (SELECT (household_id, n, account_key, symbol) FROM held))
SELECT household_id, export_id, account_key, symbol, exported_at, dollars, previous_dollars,
  CASE WHEN n > 1 THEN coalesce(dollars, 0) - coalesce(previous_dollars, 0) END AS change, held_since
FROM pairs JOIN snapshots USING (household_id, n)"""

_CLASS_COLUMNS = ("domestic_stock", "foreign_stock", "bonds", "short_term", "unknown_class", "other_class", "convertibles", "preferred")
_CLASS_SHARES = ", ".join(f"{_pct(f'coalesce(sum({c}), 0)', f'sum({_TOTAL})')} AS {c}" for c in _CLASS_COLUMNS)
SECURITY_MASTER_SQL = f"""WITH {_DELIVERIES}, {_LINES},
names AS (SELECT symbol, description FROM lines WHERE description IS NOT NULL GROUP BY symbol, description
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, encode(description)) = 1),
seen AS (SELECT symbol, count(DISTINCT household_id) AS households, min(exported_at) AS first_seen, max(exported_at) AS last_seen
  FROM lines JOIN deliveries USING (export_id) GROUP BY symbol),
shares AS (SELECT symbol, {_CLASS_SHARES}, count(*) AS lines
  FROM lines GROUP BY symbol HAVING count(coalesce({", ".join(_CLASS_COLUMNS)})) > 0)
SELECT symbol, description, {", ".join(_CLASS_COLUMNS)}, lines, coalesce(households, 0) AS households, first_seen, last_seen
FROM shares LEFT JOIN names USING (symbol) LEFT JOIN seen USING (symbol)"""


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL, for every job that has one."""
    return {
        "class_totals": CLASS_TOTALS_SQL,
        "portfolio_totals": PORTFOLIO_TOTALS_SQL,
        "allocation_summary": ALLOCATION_SUMMARY_SQL,
        "allocation_by_export": ALLOCATION_BY_EXPORT_SQL,
        "allocation_ex_cash": ALLOCATION_EX_CASH_SQL,
        "category_allocation": CATEGORY_ALLOCATION_SQL,
        "invested_vs_cash": INVESTED_VS_CASH_SQL,
        "allocation_with_totals": ALLOCATION_WITH_TOTALS_SQL,
        "percentage_rounding_gaps": PERCENTAGE_ROUNDING_GAPS_SQL,
        "allocation_by_account": ALLOCATION_BY_ACCOUNT_SQL,
        "cash_by_account_symbol": CASH_BY_ACCOUNT_SYMBOL_SQL,
        "cash_by_account": CASH_BY_ACCOUNT_SQL,
        "cash_positions_ordered": CASH_POSITIONS_ORDERED_SQL,
        "cash_accounts_ordered": CASH_ACCOUNTS_ORDERED_SQL,
        "account_directory": ACCOUNT_DIRECTORY_SQL,
        "account_directory_ordered": ACCOUNT_DIRECTORY_ORDERED_SQL,
        "account_labels": ACCOUNT_LABELS_SQL,
        "report_amount_text": REPORT_AMOUNT_TEXT_SQL,
        "unmatched_nicknames": UNMATCHED_NICKNAMES_SQL,
        "masked_account_collisions": MASKED_ACCOUNT_COLLISIONS_SQL,
        "portfolio_value_history": PORTFOLIO_VALUE_HISTORY_SQL,
        "cash_share_history": CASH_SHARE_HISTORY_SQL,
        "allocation_drift": ALLOCATION_DRIFT_SQL,
        "symbol_exposure": SYMBOL_EXPOSURE_SQL,
        "top_cash_accounts": TOP_CASH_ACCOUNTS_SQL,
        "stock_bond_split_by_account": STOCK_BOND_SPLIT_BY_ACCOUNT_SQL,
        "late_exports": LATE_EXPORTS_SQL,
        "export_redeliveries": EXPORT_REDELIVERIES_SQL,
        "empty_exports": EMPTY_EXPORTS_SQL,
        "orphan_lines": ORPHAN_LINES_SQL,
        "sheet_header_check": SHEET_HEADER_CHECK_SQL,
        "account_value_history": ACCOUNT_VALUE_HISTORY_SQL,
        "account_allocation_history": ACCOUNT_ALLOCATION_HISTORY_SQL,
        "cash_sweep_drift": CASH_SWEEP_DRIFT_SQL,
        "symbol_turnover": SYMBOL_TURNOVER_SQL,
        "class_drift_alerts": CLASS_DRIFT_ALERTS_SQL,
        "household_concentration": HOUSEHOLD_CONCENTRATION_SQL,
        "export_completeness": EXPORT_COMPLETENESS_SQL,
        "unread_sheet_amounts": UNREAD_SHEET_AMOUNTS_SQL,
        "positions_by_account_history": POSITIONS_BY_ACCOUNT_HISTORY_SQL,
        "security_master": SECURITY_MASTER_SQL,
        "household_book": HOUSEHOLD_BOOK_SQL,
        "late_file_restatements": LATE_FILE_RESTATEMENTS_SQL,
        "monthly_book_value": MONTHLY_BOOK_VALUE_SQL,
        "rebalance_plan": REBALANCE_PLAN_SQL,
        "latest_household_allocation": LATEST_HOUSEHOLD_ALLOCATION_SQL,
        "holding_lines": HOLDING_LINES_SQL,
        "scoped_lines": SCOPED_LINES_SQL,
        "holdings_detail": HOLDINGS_DETAIL_SQL,
        "line_totals": LINE_TOTALS_SQL,
        "account_keys": ACCOUNT_KEYS_SQL,
        "cash_lines": CASH_LINES_SQL,
        "non_cash_lines": NON_CASH_LINES_SQL,
        "repeated_lines": REPEATED_LINES_SQL,
        "near_miss_cash_symbols": NEAR_MISS_CASH_SYMBOLS_SQL,
        "export_line_quality": EXPORT_LINE_QUALITY_SQL,
        "allocation_ex_cash_pooled": ALLOCATION_EX_CASH_POOLED_SQL,
        "category_allocation_pooled": CATEGORY_ALLOCATION_POOLED_SQL,
        "invested_vs_cash_pooled": INVESTED_VS_CASH_POOLED_SQL,
        "account_cash_share": ACCOUNT_CASH_SHARE_SQL,
        "symbol_description_conflicts": SYMBOL_DESCRIPTION_CONFLICTS_SQL,
    }
