"""What the jobs compute, stated as plain SQL.

Each statement runs on DuckDB over views named after the input tables
(``card_holders``, ``bank_accounts``, ``bank_cards``, ``txn_feed``,
``terminal_feed``, ``blacklist_feed``).  They are written in the naive form on
purpose — plain self-joins, whole-day windows, and a day-by-day recursive
simulation of the terminal history — so they check the bucketed, folded Spark
plans independently.  The tests compare each job with its statement.
"""

from __future__ import annotations


def _first(table: str, alias: str) -> str:
    return rf"""{alias} AS (
  SELECT t.*, CAST(strptime(regexp_extract(t.source_file, '_([0-9]{{8}})\.', 1), '%d%m%Y') AS DATE) AS feed_date
  FROM {table} t
  JOIN (SELECT source_file, min(arrived_at) AS first_at FROM {table} GROUP BY source_file) f
    ON t.source_file = f.source_file AND t.arrived_at = f.first_at
)"""


TXN_FIRST = _first("txn_feed", "txn_first")
TERM_FIRST = _first("terminal_feed", "term_first")
BL_FIRST = _first("blacklist_feed", "bl_first")

FACT = """fact AS (
  SELECT transaction_id, transaction_date,
         CAST(replace(trim(amount), ',', '.') AS DECIMAL(18,2)) AS amount,
         card_num, oper_type, oper_result, terminal,
         CAST(transaction_date AS DATE) AS txn_day, feed_date
  FROM txn_first WHERE transaction_id IS NOT NULL
)"""

DAYS = """days AS (SELECT min(feed_date) AS d0, max(feed_date) AS d1 FROM txn_first)"""

DAY_FACT = """day_fact AS (SELECT f.* FROM fact f, days WHERE f.txn_day BETWEEN days.d0 AND days.d1)"""

OWNERS = """owners AS (
  SELECT c.card_num, a.account, a.valid_to AS account_valid_to, h.client_id, h.passport_num,
         h.passport_valid_to, h.first_name || ' ' || h.patronymic || ' ' || h.last_name AS fio, h.phone
  FROM bank_cards c
  JOIN bank_accounts a ON c.account = a.account
  JOIN card_holders h ON a.client = h.client_id
)"""

BL_LINES = """bl_lines AS (
  SELECT passport AS passport_num, date AS entry_dt, feed_date, row_no FROM bl_first WHERE passport IS NOT NULL
)"""


def _history(null_safe: bool) -> str:
    if null_safe:
        differs = (
            "(r.c_type IS DISTINCT FROM s.terminal_type OR r.c_city IS DISTINCT FROM s.terminal_city "
            "OR r.c_addr IS DISTINCT FROM s.terminal_address)"
        )
    else:
        differs = (
            "coalesce(r.c_type <> s.terminal_type OR r.c_city <> s.terminal_city "
            "OR r.c_addr <> s.terminal_address, false)"
        )
    opens = f"(s.terminal_id IS NOT NULL AND (NOT r.has_open OR {differs}))"
    return f"""snaps AS (
  SELECT feed_date, terminal_id, terminal_type, terminal_city, terminal_address FROM term_first
),
tcal AS (
  SELECT feed_date, CAST(row_number() OVER (ORDER BY feed_date) AS INTEGER) AS idx
  FROM (SELECT DISTINCT feed_date FROM snaps)
),
s_idx AS (SELECT s.*, c.idx FROM snaps s JOIN tcal c USING (feed_date)),
rec(terminal_id, idx, has_open, c_type, c_city, c_addr, c_from) AS (
  SELECT terminal_id, idx, true, terminal_type, terminal_city, terminal_address, CAST(feed_date AS TIMESTAMP)
  FROM (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY idx) AS k FROM s_idx) WHERE k = 1
  UNION ALL
  SELECT r.terminal_id, c.idx,
         s.terminal_id IS NOT NULL,
         CASE WHEN s.terminal_id IS NULL THEN NULL WHEN {opens} THEN s.terminal_type ELSE r.c_type END,
         CASE WHEN s.terminal_id IS NULL THEN NULL WHEN {opens} THEN s.terminal_city ELSE r.c_city END,
         CASE WHEN s.terminal_id IS NULL THEN NULL WHEN {opens} THEN s.terminal_address ELSE r.c_addr END,
         CASE WHEN s.terminal_id IS NULL THEN NULL WHEN {opens} THEN CAST(c.feed_date AS TIMESTAMP) ELSE r.c_from END
  FROM rec r
  JOIN tcal c ON c.idx = r.idx + 1
  LEFT JOIN s_idx s ON s.terminal_id = r.terminal_id AND s.idx = c.idx
),
vers AS (
  SELECT terminal_id, c_from, any_value(c_type) AS c_type, any_value(c_city) AS c_city,
         any_value(c_addr) AS c_addr, max(idx) AS last_idx
  FROM rec WHERE has_open GROUP BY terminal_id, c_from
),
hist AS (
  SELECT v.terminal_id, v.c_type AS terminal_type, v.c_city AS terminal_city, v.c_addr AS terminal_address,
         CAST(CASE WHEN nx.idx IS NULL THEN 0 WHEN sp.terminal_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS deleted_flg,
         v.c_from AS effective_from,
         CASE WHEN nx.idx IS NULL THEN TIMESTAMP '2999-12-31 23:59:59'
              ELSE CAST(nx.feed_date AS TIMESTAMP) - INTERVAL 1 SECOND END AS effective_to
  FROM vers v
  LEFT JOIN tcal nx ON nx.idx = v.last_idx + 1
  LEFT JOIN s_idx sp ON sp.terminal_id = v.terminal_id AND sp.idx = v.last_idx + 1
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(parts) + "\n"


ENRICHED = """enr AS (
  SELECT f.transaction_id, f.transaction_date, f.txn_day, f.card_num, o.client_id, o.passport_num, o.fio, o.phone,
         f.terminal, h.terminal_city
  FROM fact f
  JOIN owners o ON f.card_num = o.card_num
  JOIN hist h ON f.terminal = h.terminal_id AND f.transaction_date BETWEEN h.effective_from AND h.effective_to
)"""

ENRICHED_CURRENT = """enr AS (
  SELECT f.transaction_id, f.transaction_date, f.txn_day, f.card_num, o.client_id, o.passport_num, o.fio, o.phone,
         f.terminal, h.terminal_city
  FROM fact f
  JOIN owners o ON f.card_num = o.card_num
  JOIN hist h ON f.terminal = h.terminal_id AND h.effective_to = TIMESTAMP '2999-12-31 23:59:59'
)"""

DAY_ENR = """day_enr AS (SELECT e.* FROM enr e, days WHERE e.txn_day BETWEEN days.d0 AND days.d1)"""

_BAD_PASSPORT_SELECT = """SELECT f.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'BAD_PASSPORT' AS event_type, f.txn_day AS report_dt
FROM day_fact f JOIN owners o ON f.card_num = o.card_num
WHERE (o.passport_valid_to IS NOT NULL AND o.passport_valid_to <= f.txn_day)
   OR EXISTS (SELECT 1 FROM bl_lines b WHERE b.passport_num = o.passport_num AND b.feed_date <= f.txn_day)"""

_BAD_ACCOUNT_SELECT = """SELECT f.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'BAD_ACCOUNT' AS event_type, f.txn_day AS report_dt
FROM day_fact f JOIN owners o ON f.card_num = o.card_num
WHERE o.account_valid_to <= f.txn_day"""

_ANCHOR_SELECT = """SELECT greatest(a.transaction_date, min(b.transaction_date)) AS event_dt, a.passport_num AS passport,
       a.fio, a.phone, 'DIFF_CITIES' AS event_type, a.txn_day AS report_dt
FROM day_enr a JOIN day_enr b
  ON a.client_id = b.client_id AND a.txn_day = b.txn_day AND a.terminal_city <> b.terminal_city
 AND abs(date_diff('second', a.transaction_date, b.transaction_date)) <= 3600
GROUP BY a.client_id, a.txn_day, a.terminal_city, a.transaction_date, a.passport_num, a.fio, a.phone"""

_PAIR_SELECT = """SELECT greatest(a.transaction_date, b.transaction_date) AS event_dt, a.passport_num AS passport,
       a.fio, a.phone, 'DIFF_CITIES' AS event_type, a.txn_day AS report_dt
FROM day_enr a JOIN day_enr b
  ON a.client_id = b.client_id AND a.txn_day = b.txn_day AND a.terminal_city <> b.terminal_city
 AND abs(date_diff('second', a.transaction_date, b.transaction_date)) <= 3600
 AND a.transaction_id < b.transaction_id"""

_CONSECUTIVE_SELECT = """SELECT transaction_date AS event_dt, passport_num AS passport, fio, phone,
       'DIFF_CITIES' AS event_type, txn_day AS report_dt
FROM (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(transaction_date) OVER w AS prev_date
  FROM day_enr
  WINDOW w AS (PARTITION BY client_id, txn_day ORDER BY transaction_date, transaction_id)
)
WHERE prev_city <> terminal_city AND date_diff('second', prev_date, transaction_date) <= 3600"""


def _probing_select(per_card: bool, n_ops: int) -> str:
    part = "PARTITION BY card_num, txn_day" if per_card else "PARTITION BY txn_day"
    source = "day_fact WHERE card_num IS NOT NULL" if per_card else "day_fact"
    k = n_ops - 1
    lags = ", ".join(
        f"lag(amount, {i}) OVER w AS a{i}, lag(oper_result, {i}) OVER w AS r{i}, lag(transaction_date, {i}) OVER w AS t{i}"
        for i in range(1, k + 1)
    )
    conds = ["x.oper_result = 'SUCCESS'", f"date_diff('second', x.t{k}, x.transaction_date) <= 1200", "x.a1 > x.amount"]
    for i in range(1, k + 1):
        conds.append(f"x.r{i} = 'REJECT'")
        if i > 1:
            conds.append(f"x.a{i} > x.a{i - 1}")
    return f"""SELECT x.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'AMOUNT_PROBING' AS event_type, x.txn_day AS report_dt
FROM (
  SELECT *, {lags}
  FROM {source}
  WINDOW w AS ({part} ORDER BY transaction_date, transaction_id)
) x JOIN owners o ON x.card_num = o.card_num
WHERE {' AND '.join(conds)}"""


_BASE = [TXN_FIRST, FACT, DAYS, DAY_FACT, OWNERS]
_HIST = [TERM_FIRST, _history(False)]
_HIST_NULL_SAFE = [TERM_FIRST, _history(True)]

CARD_OWNERS = _with(OWNERS) + "SELECT * FROM owners"

FACT_ROWS = _with(TXN_FIRST, FACT) + "SELECT * FROM fact"

LATE_LINES = _with(TXN_FIRST) + """SELECT source_file, line_no, transaction_id, transaction_date,
       CAST(transaction_date AS DATE) AS txn_day, feed_date,
       CAST(feed_date - CAST(transaction_date AS DATE) AS INTEGER) AS days_late
FROM txn_first
WHERE transaction_date IS NOT NULL AND CAST(transaction_date AS DATE) < feed_date"""

TXN_LINE_PROBLEMS = _with(TXN_FIRST) + r"""SELECT source_file, line_no, transaction_id, 'null_id' AS reason FROM txn_first WHERE transaction_id IS NULL
UNION ALL
SELECT source_file, line_no, transaction_id, 'repeated_id' FROM txn_first
WHERE transaction_id IN (SELECT transaction_id FROM txn_first WHERE transaction_id IS NOT NULL
                         GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL
SELECT source_file, line_no, transaction_id, 'null_date' FROM txn_first WHERE transaction_date IS NULL
UNION ALL
SELECT source_file, line_no, transaction_id, 'bad_amount' FROM txn_first
WHERE amount IS NULL OR NOT regexp_full_match(trim(amount), '[0-9]+([.,][0-9]{1,2})?')"""

FEED_DELIVERIES = r"""SELECT source_file, arrived_at,
       regexp_extract(source_file, '^(.*)_[0-9]{8}\.[^.]+$', 1) AS entity,
       CAST(strptime(regexp_extract(source_file, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE) AS feed_date,
       regexp_extract(source_file, '\.([^.]+)$', 1) AS ext,
       count(*) AS n_lines,
       arrived_at = min(arrived_at) OVER (PARTITION BY source_file) AS is_first
FROM (SELECT source_file, arrived_at FROM txn_feed
      UNION ALL SELECT source_file, arrived_at FROM terminal_feed
      UNION ALL SELECT source_file, arrived_at FROM blacklist_feed)
GROUP BY source_file, arrived_at"""

MASTER_ORPHAN_ROWS = """SELECT 'account_without_client' AS problem, account AS key, client AS ref FROM bank_accounts a
WHERE NOT EXISTS (SELECT 1 FROM card_holders h WHERE h.client_id = a.client)
UNION ALL
SELECT 'card_without_account', card_num, account FROM bank_cards c
WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = c.account)"""

BLACKLIST_ROWS = _with(BL_FIRST, BL_LINES) + """SELECT passport_num, entry_dt, first_feed_date FROM (
  SELECT passport_num, entry_dt, min(feed_date) OVER (PARTITION BY passport_num) AS first_feed_date,
         row_number() OVER (PARTITION BY passport_num ORDER BY feed_date DESC, row_no DESC) AS rn
  FROM bl_lines
) WHERE rn = 1"""

BLACKLIST_EACH_DAY = _with(TXN_FIRST, DAYS, BL_FIRST, BL_LINES) + """, cal AS (
  SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS as_of FROM days
)
SELECT as_of, passport_num, entry_dt, first_feed_date FROM (
  SELECT c.as_of, l.passport_num, l.entry_dt,
         min(l.feed_date) OVER (PARTITION BY c.as_of, l.passport_num) AS first_feed_date,
         row_number() OVER (PARTITION BY c.as_of, l.passport_num ORDER BY l.feed_date DESC, l.row_no DESC) AS rn
  FROM cal c JOIN bl_lines l ON l.feed_date <= c.as_of
) WHERE rn = 1"""

SNAPSHOT_KEY_PROBLEMS = _with(TERM_FIRST) + """SELECT source_file, terminal_id, count(*) AS n_lines FROM term_first
GROUP BY source_file, terminal_id HAVING terminal_id IS NULL OR count(*) > 1"""

TERMINAL_HISTORY = _with(*_HIST) + "SELECT * FROM hist"

TERMINAL_HISTORY_NULL_SAFE = _with(*_HIST_NULL_SAFE) + "SELECT * FROM hist"

TERMINALS_AT_LAST_NOON = _with(*_HIST) + """SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM hist
WHERE (SELECT max(feed_date) FROM snaps) + INTERVAL 12 HOUR BETWEEN effective_from AND effective_to"""

SNAPSHOT_CHANGES = _with(*_HIST) + """SELECT c.feed_date, coalesce(k.s_id, k.r_id) AS terminal_id,
       CASE WHEN k.r_id IS NULL THEN 'new' WHEN k.s_id IS NULL THEN 'deleted' ELSE 'changed' END AS change_type,
       k.terminal_type, k.terminal_city, k.terminal_address
FROM tcal c
JOIN (
  SELECT coalesce(s.idx, r.idx + 1) AS idx, s.terminal_id AS s_id, r.terminal_id AS r_id,
         s.terminal_type, s.terminal_city, s.terminal_address, r.c_type, r.c_city, r.c_addr
  FROM s_idx s
  FULL JOIN (SELECT * FROM rec WHERE has_open) r ON s.terminal_id = r.terminal_id AND s.idx = r.idx + 1
) k ON k.idx = c.idx
WHERE k.r_id IS NULL OR k.s_id IS NULL
   OR coalesce(k.c_type <> k.terminal_type OR k.c_city <> k.terminal_city OR k.c_addr <> k.terminal_address, false)"""

HISTORY_DEFECTS = _with(*_HIST) + """SELECT terminal_id, 'many_open' AS problem, count(*) AS n FROM hist
WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' GROUP BY terminal_id HAVING count(*) > 1
UNION ALL
SELECT terminal_id, 'inverted', count(*) FROM hist WHERE effective_to < effective_from GROUP BY terminal_id
UNION ALL
SELECT terminal_id, 'bad_flag', count(*) FROM hist
WHERE deleted_flg NOT IN (0, 1) OR (effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 1)
GROUP BY terminal_id
UNION ALL
SELECT a.terminal_id, 'overlap', count(DISTINCT a.effective_from) FROM hist a JOIN hist b
  ON a.terminal_id = b.terminal_id AND a.effective_from <> b.effective_from
 AND a.effective_from <= b.effective_to AND b.effective_from <= a.effective_to
 AND a.effective_from <= a.effective_to AND b.effective_from <= b.effective_to
GROUP BY a.terminal_id"""

SNAPSHOT_MISMATCHES = _with(*_HIST_NULL_SAFE) + """, at_load AS (
  SELECT c.feed_date, h.* FROM tcal c JOIN hist h
    ON CAST(c.feed_date AS TIMESTAMP) BETWEEN h.effective_from AND h.effective_to
)
SELECT coalesce(s.feed_date, a.feed_date) AS feed_date, coalesce(s.terminal_id, a.terminal_id) AS terminal_id,
       CASE WHEN a.terminal_id IS NULL THEN 'missing' WHEN s.terminal_id IS NULL THEN 'extra' ELSE 'differs' END AS problem
FROM snaps s FULL JOIN at_load a ON s.feed_date = a.feed_date AND s.terminal_id = a.terminal_id
WHERE a.terminal_id IS NULL OR s.terminal_id IS NULL
   OR s.terminal_type IS DISTINCT FROM a.terminal_type OR s.terminal_city IS DISTINCT FROM a.terminal_city
   OR s.terminal_address IS DISTINCT FROM a.terminal_address"""

ENRICHED_TRANSACTIONS = _with(*_BASE, *_HIST, ENRICHED) + "SELECT * FROM enr"

UNATTRIBUTED_TRANSACTIONS = _with(*_BASE, *_HIST) + """SELECT transaction_id, txn_day, card_num, terminal, 'no_owner' AS reason FROM fact f
WHERE card_num IS NULL OR NOT EXISTS (SELECT 1 FROM owners o WHERE o.card_num = f.card_num)
UNION ALL
SELECT transaction_id, txn_day, card_num, terminal, 'no_terminal' FROM fact f
WHERE terminal IS NULL OR NOT EXISTS (
  SELECT 1 FROM hist h WHERE h.terminal_id = f.terminal
     AND f.transaction_date BETWEEN h.effective_from AND h.effective_to)"""

NEXT_CLIENT_OPERATION = _with(*_BASE, *_HIST, ENRICHED) + """SELECT transaction_id, client_id, transaction_date, terminal_city,
       lead(transaction_id) OVER w AS next_id, lead(transaction_date) OVER w AS next_date,
       lead(terminal_city) OVER w AS next_city
FROM enr
WINDOW w AS (PARTITION BY client_id, txn_day ORDER BY transaction_date, transaction_id)"""

BAD_PASSPORT_ROWS = _with(*_BASE, BL_FIRST, BL_LINES) + _BAD_PASSPORT_SELECT
BAD_ACCOUNT_ROWS = _with(*_BASE) + _BAD_ACCOUNT_SELECT
CITY_ANCHOR_ROWS = _with(*_BASE, *_HIST, ENRICHED, DAY_ENR) + _ANCHOR_SELECT
CITY_PAIR_ROWS = _with(*_BASE, *_HIST, ENRICHED, DAY_ENR) + _PAIR_SELECT
CITY_CONSECUTIVE_ROWS = _with(*_BASE, *_HIST, ENRICHED, DAY_ENR) + _CONSECUTIVE_SELECT
CITY_ANCHOR_CURRENT_TERMINAL_ROWS = _with(*_BASE, *_HIST, ENRICHED_CURRENT, DAY_ENR) + _ANCHOR_SELECT
PROBING_DAY_WIDE_ROWS = _with(*_BASE) + _probing_select(False, 3)
PROBING_PER_CARD_ROWS = _with(*_BASE) + _probing_select(True, 4)
PROBING_PER_CARD_SHORT_ROWS = _with(*_BASE) + _probing_select(True, 3)

FRAUD_REPORT_ALL_DAYS = (
    _with(*_BASE, BL_FIRST, BL_LINES, *_HIST, ENRICHED, DAY_ENR)
    + "\nUNION ALL\n".join(
        [_BAD_PASSPORT_SELECT, _BAD_ACCOUNT_SELECT, _ANCHOR_SELECT, _probing_select(False, 3)]
    )
)

FRAUD_REPORT_LAST_DAY = (
    "SELECT * FROM (\n" + FRAUD_REPORT_ALL_DAYS + "\n) WHERE report_dt = (SELECT max(CAST(strptime("
    r"regexp_extract(source_file, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE)) FROM txn_feed)"
)

_ON_TIME_FACT = """day_fact AS (SELECT f.* FROM fact f, days WHERE f.txn_day BETWEEN days.d0 AND days.d1 AND f.feed_date <= f.txn_day)"""
_ON_TIME_ENR = """day_enr AS (
  SELECT e.* FROM enr e JOIN fact f USING (transaction_id), days
  WHERE e.txn_day BETWEEN days.d0 AND days.d1 AND f.feed_date <= f.txn_day
)"""

# Each date reported right after its own load: only lines that arrived by then.
FRAUD_REPORT_AS_RUN_DAILY = (
    _with(TXN_FIRST, FACT, DAYS, _ON_TIME_FACT, OWNERS, BL_FIRST, BL_LINES, *_HIST, ENRICHED, _ON_TIME_ENR)
    + "\nUNION ALL\n".join(
        [_BAD_PASSPORT_SELECT, _BAD_ACCOUNT_SELECT, _ANCHOR_SELECT, _probing_select(False, 3)]
    )
)

FRAUD_REPORT_FIRST_THREE_DAYS_AS_RUN = (
    "SELECT * FROM (\n" + FRAUD_REPORT_AS_RUN_DAILY + "\n) WHERE report_dt < (SELECT min(CAST(strptime("
    r"regexp_extract(source_file, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE)) + INTERVAL 3 DAY FROM txn_feed)"
)

REPORT_RERUN_CHANGES = (
    "WITH daily AS (\n" + FRAUD_REPORT_AS_RUN_DAILY + "\n), backfill AS (\n" + FRAUD_REPORT_ALL_DAYS + """
), tagged AS (
  SELECT *, 1 AS d, 0 AS b FROM daily UNION ALL SELECT *, 0, 1 FROM backfill
)
SELECT event_dt, passport, fio, phone, event_type, report_dt, sum(d)::BIGINT AS n_daily, sum(b)::BIGINT AS n_backfill
FROM tagged GROUP BY ALL HAVING sum(d) <> sum(b)"""
)

REPORT_EXPORT_TEXT = (
    "SELECT strftime(event_dt, '%Y-%m-%d %H:%M:%S') AS event_dt, passport, fio, phone, event_type, "
    "strftime(report_dt, '%Y-%m-%d') AS report_dt FROM (\n" + FRAUD_REPORT_ALL_DAYS + "\n)"
)

LAST_FEED_DATE_FACT_ROWS = (
    _with(TXN_FIRST, FACT) + "SELECT * FROM fact WHERE feed_date = (SELECT max(feed_date) FROM txn_first)"
)

QUARANTINED_LINES = _with(TXN_FIRST) + """SELECT source_file, line_no, transaction_id, transaction_date, amount, card_num,
       oper_type, oper_result, terminal, feed_date
FROM txn_first WHERE transaction_id IS NULL"""

STAGED_LINES = _with(TXN_FIRST) + """SELECT source_file, line_no, transaction_id, transaction_date, amount, card_num,
       oper_type, oper_result, terminal, feed_date
FROM txn_first"""

# The master tables after their change logs: each row is compared with the one before it.
MASTERS_AFTER_CHANGES = """
WITH history AS (
  SELECT 'client' AS master, client_id AS id, NULL::VARCHAR AS ref, passport_valid_to AS valid_to, last_name, first_name,
         patronymic, date_of_birth, passport_num, phone, create_dt AS day, update_dt, -1 AS no FROM card_holders
  UNION ALL
  SELECT 'client', client_id, NULL, passport_valid_to, last_name, first_name,
         patronymic, date_of_birth, passport_num, phone, change_day, NULL, change_no FROM holder_changes
  UNION ALL
  SELECT 'account', account, client, valid_to, NULL, NULL, NULL, NULL, NULL, NULL, create_dt, update_dt, -1 FROM bank_accounts
  UNION ALL
  SELECT 'account', account, client, valid_to, NULL, NULL, NULL, NULL, NULL, NULL, change_day, NULL, change_no FROM account_changes
  UNION ALL
  SELECT 'card', card_num, account, NULL, NULL, NULL, NULL, NULL, NULL, NULL, create_dt, update_dt, -1 FROM bank_cards
  UNION ALL
  SELECT 'card', card_num, account, NULL, NULL, NULL, NULL, NULL, NULL, NULL, change_day, NULL, change_no FROM card_changes
), carried AS (
  SELECT *, row(ref, valid_to, last_name, first_name, patronymic, date_of_birth, passport_num, phone) AS vals FROM history
), steps AS (
  SELECT *, CASE WHEN lag(no) OVER w IS NOT NULL AND lag(vals) OVER w IS DISTINCT FROM vals THEN day ELSE update_dt END AS changed,
         first_value(day) OVER w AS create_day, row_number() OVER (PARTITION BY master, id ORDER BY no DESC) AS from_last
  FROM carried WINDOW w AS (PARTITION BY master, id ORDER BY no)
), latest_change AS (
  SELECT master, id, arg_max(changed, no) FILTER (WHERE changed IS NOT NULL) AS update_dt FROM steps GROUP BY master, id
)
SELECT s.master, s.id, ref, valid_to, last_name, first_name, patronymic, date_of_birth, passport_num, phone,
       create_day AS create_dt, c.update_dt
FROM steps s JOIN latest_change c ON s.master = c.master AND s.id = c.id WHERE from_last = 1
"""

REPEATED_CHARGES = _with(TXN_FIRST, FACT) + """, accepted AS (
  SELECT *, coalesce(date_diff('second', lag(transaction_date) OVER w, transaction_date) > 60, true) AS begins
  FROM fact WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL AND terminal IS NOT NULL AND oper_type IS NOT NULL
    AND amount IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY card_num, terminal, oper_type, amount ORDER BY transaction_date, transaction_id)
), series AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY card_num, terminal, oper_type, amount ORDER BY transaction_date, transaction_id) AS n FROM accepted
)
SELECT transaction_id, first_value(transaction_id) OVER s AS original_id,
       date_diff('second', first_value(transaction_date) OVER s, transaction_date) AS seconds_after,
       transaction_date, amount, card_num, terminal, oper_type
FROM series
WINDOW s AS (PARTITION BY card_num, terminal, oper_type, amount, n ORDER BY transaction_date, transaction_id)
QUALIFY NOT begins"""

TERMINALS_OF_MISUSED_CARDS = _with(*_BASE, *_HIST, ENRICHED, DAY_ENR) + """, chain AS (
  SELECT *, lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(oper_result, 1) OVER w AS r1,
         lag(oper_result, 2) OVER w AS r2, lag(transaction_date, 2) OVER w AS t2
  FROM day_fact WHERE transaction_date IS NOT NULL WINDOW w AS (PARTITION BY txn_day ORDER BY transaction_date, transaction_id)
), hit AS (
  SELECT card_num, min(txn_day) AS hit_day FROM (
    SELECT card_num, txn_day FROM chain
    WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND a2 > a1 AND a1 > amount
      AND date_diff('second', t2, transaction_date) <= 1200 AND card_num IN (SELECT card_num FROM owners)
    UNION ALL
    SELECT a.card_num, a.txn_day FROM day_enr a JOIN day_enr b
      ON a.client_id = b.client_id AND a.txn_day = b.txn_day AND a.terminal_city <> b.terminal_city
     AND abs(date_diff('second', a.transaction_date, b.transaction_date)) <= 3600
  ) GROUP BY card_num
)
SELECT terminal, count(DISTINCT f.card_num) AS n_cards, count(DISTINCT f.card_num) FILTER (txn_day < hit_day) AS n_hit_cards,
       count(DISTINCT f.card_num) FILTER (txn_day < hit_day) / count(DISTINCT f.card_num) AS share,
       min(transaction_date) FILTER (txn_day < hit_day) AS first_use, max(transaction_date) FILTER (txn_day < hit_day) AS last_use
FROM fact f LEFT JOIN hit h ON f.card_num = h.card_num
WHERE terminal IS NOT NULL AND f.card_num IS NOT NULL GROUP BY terminal"""

REPEATED_DELIVERIES = """WITH lines AS (
  SELECT source_file, arrived_at, row(transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal)::VARCHAR AS line FROM txn_feed
  UNION ALL SELECT source_file, arrived_at, row(terminal_id, terminal_type, terminal_city, terminal_address)::VARCHAR FROM terminal_feed
  UNION ALL SELECT source_file, arrived_at, row(passport, date)::VARCHAR FROM blacklist_feed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, arrived_at, line) AS copy FROM lines
), arrived AS (
  SELECT source_file, arrived_at, count(line) AS n_lines
  FROM (SELECT * FROM lines UNION ALL SELECT source_file, arrived_at, NULL FROM feed_files) GROUP BY ALL
), loaded AS (
  SELECT source_file, arrived_at AS loaded_at, n_lines AS n_loaded FROM arrived
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n_lines = 0, arrived_at) = 1
)
SELECT a.source_file, a.arrived_at, l.loaded_at, a.n_lines, l.n_loaded,
       (SELECT count(*) FROM numbered x WHERE x.source_file = a.source_file AND x.arrived_at = a.arrived_at AND NOT EXISTS (
          SELECT 1 FROM numbered y WHERE y.source_file = x.source_file AND y.arrived_at = l.loaded_at AND y.line = x.line AND y.copy = x.copy)) AS n_added,
       (SELECT count(*) FROM numbered x WHERE x.source_file = a.source_file AND x.arrived_at = l.loaded_at AND NOT EXISTS (
          SELECT 1 FROM numbered y WHERE y.source_file = x.source_file AND y.arrived_at = a.arrived_at AND y.line = x.line AND y.copy = x.copy)) AS n_removed
FROM arrived a JOIN loaded l ON a.source_file = l.source_file WHERE a.arrived_at <> l.loaded_at"""
