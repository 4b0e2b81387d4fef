"""Reference SQL, for DuckDB, stating what several jobs compute.

Each constant is an independent formulation of a job's result over the
input tables, registered as views under their table names. The tests run
the job with Spark and the SQL with DuckDB and compare the rows. They are
written row-at-a-time and with plain window functions, as a specification,
not for speed.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TYPED = ["unit_price", "quantity", "tax", "total", "date", "time", "cogs",
          "gross_margin_percentage", "gross_income", "rating"]
_ALL = ["invoice_id", "branch", "city", "customer_type", "gender", "product_line", "unit_price",
        "quantity", "tax", "total", "date", "time", "payment", "cogs", "gross_margin_percentage",
        "gross_income", "rating"]


def _double_state(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN NOT regexp_full_match({c}, '{_NUMBER}') THEN '22P02' "
        f"WHEN TRY_CAST({c} AS DOUBLE) IS NULL OR isinf(TRY_CAST({c} AS DOUBLE)) THEN '22003' END"
    )


_INT_STATE = (
    "CASE WHEN quantity IS NULL THEN NULL "
    "WHEN NOT regexp_full_match(quantity, '[+-]?[0-9]+') THEN '22P02' "
    "WHEN TRY_CAST(quantity AS HUGEINT) IS NULL "
    "OR TRY_CAST(quantity AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 THEN '22003' END"
)

_DATE_PARTS = """
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(regexp_extract(date, '/([0-9]{4})$', 1) AS INTEGER)
         WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(regexp_extract(date, '^([0-9]{4})', 1) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(regexp_extract(date, '^([0-9]{1,2})/', 1) AS INTEGER)
         WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(regexp_extract(date, '^[0-9]{4}-([0-9]{1,2})', 1) AS INTEGER) END AS mo,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(regexp_extract(date, '^[0-9]{1,2}/([0-9]{1,2})/', 1) AS INTEGER)
         WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(regexp_extract(date, '-([0-9]{1,2})$', 1) AS INTEGER) END AS dd,
    CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN CAST(regexp_extract(time, '^([0-9]{1,2})', 1) AS INTEGER) END AS th,
    CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN CAST(regexp_extract(time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INTEGER) END AS tm,
    CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(regexp_extract(time, ':([0-9]{2})$', 1) AS INTEGER) ELSE 0 END AS ts
"""

_DATE_STATE = (
    "CASE WHEN date IS NULL THEN NULL WHEN y IS NULL THEN '22007' "
    "WHEN mo NOT BETWEEN 1 AND 12 OR dd < 1 OR dd > day(last_day(make_date(y, mo, 1))) THEN '22008' END"
)
_TIME_STATE = (
    "CASE WHEN time IS NULL THEN NULL WHEN th IS NULL THEN '22007' "
    "WHEN th > 23 OR tm > 59 OR ts > 59 THEN '22008' END"
)

_STATES = {c: _double_state(c) for c in _TYPED if c not in ("quantity", "date", "time")}
_STATES.update({"quantity": _INT_STATE, "date": _DATE_STATE, "time": _TIME_STATE})

# Every raw row with its outcome: first parse failure, else first null, else repeated fitted id.
VALIDATED_ROWS_SQL = (
    "WITH parts AS (SELECT *, " + _DATE_PARTS + " FROM raw_receipts), "
    "states AS (SELECT *, COALESCE(" + ", ".join(_STATES[c] for c in _TYPED) + ") AS cast_state, "
    "CASE WHEN " + " OR ".join(f"{c} IS NULL" for c in _ALL) + " THEN '23502' END AS null_state, "
    "rpad(invoice_id, 11, ' ') AS fitted_id FROM parts), "
    "ranked AS (SELECT *, CASE WHEN cast_state IS NULL AND null_state IS NULL THEN "
    "row_number() OVER (PARTITION BY fitted_id, cast_state IS NULL AND null_state IS NULL ORDER BY src_seq) END AS rn "
    "FROM states) "
    "SELECT *, COALESCE(cast_state, null_state, CASE WHEN rn > 1 THEN '23505' END) AS sql_state FROM ranked"
)


def _over_validated(select: str) -> str:
    return f"WITH validated AS ({VALIDATED_ROWS_SQL}) {select}"


# Per raw row: valid or error, with the SQLSTATE.
VALIDATE_SPLIT_SQL = _over_validated(
    "SELECT src_seq, CASE WHEN sql_state IS NULL THEN 'valid' ELSE 'error' END AS outcome, sql_state FROM validated"
)

# Rejected rows per SQLSTATE.
REJECT_SUMMARY_SQL = _over_validated(
    "SELECT sql_state, CAST(count(*) AS BIGINT) AS rows FROM validated WHERE sql_state IS NOT NULL GROUP BY sql_state"
)

# Rows with a null field: the first one in column order and how many.
NOT_NULL_CHECK_SQL = (
    "SELECT src_seq, COALESCE(" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _ALL) + ") AS null_column, "
    "CAST(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _ALL) + " AS INTEGER) AS null_fields "
    "FROM raw_receipts WHERE " + " OR ".join(f"{c} IS NULL" for c in _ALL)
)

# Labels fitted to their stored widths.
BOUNDED_STRINGS_SQL = (
    "SELECT src_seq, rpad(invoice_id, 11, ' ') AS invoice_id, rpad(branch, 1, ' ') AS branch, "
    "substr(city, 1, 20) AS city, substr(customer_type, 1, 10) AS customer_type, "
    "substr(gender, 1, 10) AS gender, substr(product_line, 1, 255) AS product_line, "
    "substr(payment, 1, 32) AS payment FROM raw_receipts"
)

# Raw invoice ids held by several rows, or null.
PRIMARY_KEY_CHECK_SQL = (
    "SELECT invoice_id, CAST(count(*) AS BIGINT) AS rows_with_key FROM raw_receipts "
    "GROUP BY invoice_id HAVING count(*) > 1 OR invoice_id IS NULL"
)

# Valid rows with mart labels and money, the input of the reports.
_SALES = _over_validated(
    "SELECT src_seq, substr(customer_type, 1, 10) AS customer_type, substr(gender, 1, 10) AS gender, "
    "substr(product_line, 1, 255) AS product_line, substr(payment, 1, 32) AS payment, "
    "make_date(y, mo, dd) AS d, th AS hour, CAST(quantity AS INTEGER) AS quantity, "
    "CAST(round(CAST(unit_price AS DOUBLE) * CAST(quantity AS INTEGER) / 100 * 5, 4) AS DECIMAL(18,4)) AS gross_income, "
    "CAST(round(CAST(unit_price AS DOUBLE) * CAST(quantity AS INTEGER) + "
    "CAST(unit_price AS DOUBLE) * CAST(quantity AS INTEGER) / 100 * 5, 4) AS DECIMAL(18,4)) AS total "
    "FROM validated WHERE sql_state IS NULL"
)


def _over_sales(select: str) -> str:
    return f"WITH sales AS ({_SALES}) {select}"


REPORT_SQL = {
    "total_gross_income": _over_sales("SELECT CAST(sum(gross_income) AS DECIMAL(18,4)) AS gross_income FROM sales"),
    "gross_income_by_week": _over_sales(
        "SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(sum(gross_income) AS DECIMAL(18,4)) AS gross_income "
        "FROM sales GROUP BY 1"),
    "total_items_sold": _over_sales("SELECT CAST(sum(quantity) AS BIGINT) AS quantity FROM sales"),
    "quantity_by_product_line": _over_sales(
        "SELECT product_line, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales GROUP BY 1"),
    "gross_income_by_week_product_line": _over_sales(
        "SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, product_line, "
        "CAST(sum(gross_income) AS DECIMAL(18,4)) AS gross_income FROM sales GROUP BY 1, 2"),
    "total_by_gender_customer_type": _over_sales(
        "SELECT gender, customer_type, CAST(sum(total) AS DECIMAL(18,4)) AS total FROM sales GROUP BY 1, 2"),
    "total_by_gender_payment": _over_sales(
        "SELECT gender, payment, CAST(sum(total) AS DECIMAL(18,4)) AS total FROM sales GROUP BY 1, 2"),
    "payment_product_line_heatmap": _over_sales(
        "SELECT payment, product_line, CAST(sum(total) AS DECIMAL(18,4)) AS total FROM sales GROUP BY 1, 2"),
    "activity_by_hour": _over_sales("SELECT hour, CAST(count(*) AS BIGINT) AS purchases FROM sales GROUP BY 1"),
    "activity_by_day_of_week": _over_sales(
        "SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, "
        "CAST(count(*) AS BIGINT) AS purchases FROM sales GROUP BY 1, 2"),
}


def _dictionary_sql(name: str, width: int) -> str:
    return _over_validated(
        f"SELECT CAST(row_number() OVER (ORDER BY min(src_seq)) AS BIGINT) AS id, substr({name}, 1, {width}) AS {name} "
        f"FROM validated WHERE sql_state IS NULL GROUP BY 2"
    )


DICTIONARY_SQL = {
    "nds_city": _dictionary_sql("city", 20),
    "nds_customer_type": _dictionary_sql("customer_type", 10),
    "nds_gender": _dictionary_sql("gender", 10),
    "nds_product_line": _dictionary_sql("product_line", 255),
    "nds_payment": _dictionary_sql("payment", 32),
}

# Branch pairs numbered by first appearance, with their city's id.
NDS_BRANCH_SQL = _over_validated(
    "SELECT b.id, b.branch, c.id AS city_id FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY min(src_seq)) AS BIGINT) AS id, rpad(branch, 1, ' ') AS branch, "
    "substr(city, 1, 20) AS city FROM validated WHERE sql_state IS NULL GROUP BY 2, 3) b JOIN ("
    "SELECT CAST(row_number() OVER (ORDER BY min(src_seq)) AS BIGINT) AS id, substr(city, 1, 20) AS city "
    "FROM validated WHERE sql_state IS NULL GROUP BY 2) c ON b.city = c.city"
)


def _scd2_feed_sql(table: str, key: str, attrs: list[str], order: list[str], day: str) -> str:
    a = ", ".join(attrs)
    o = ", ".join(order)
    return (
        f"WITH e AS (SELECT *, row_number() OVER (PARTITION BY {key}, {a} ORDER BY {o}) AS rn "
        f"FROM {table} WHERE {key} IS NOT NULL), "
        f"n AS (SELECT CAST(row_number() OVER (ORDER BY {o}, {key}) AS BIGINT) AS id, {key}, {a}, "
        f"CAST({day} AS DATE) AS start_ts FROM e WHERE rn = 1) "
        f"SELECT id, {key}, {a}, start_ts, "
        f"COALESCE(lead(start_ts) OVER (PARTITION BY {key} ORDER BY id), DATE '2999-01-01') AS end_ts, "
        f"lead(id) OVER (PARTITION BY {key} ORDER BY id) IS NULL AS is_current FROM n "
        f"UNION ALL SELECT 0, NULL, " + ", ".join("NULL" for _ in attrs) + ", NULL, NULL, NULL"
    )


# Store dimension built from the whole change feed.
SCD2_BRANCH_FEED_SQL = _scd2_feed_sql(
    "branch_feed", "store_id", ["branch", "city"], ["changed_at NULLS FIRST", "feed_offset NULLS FIRST"], "changed_at")
# User event-type dimension built from the event table.
SCD2_EVENTS_FEED_SQL = _scd2_feed_sql(
    "events", "user_id", ["event_type"], ["ts NULLS FIRST", "event_id NULLS FIRST", "event_type NULLS FIRST"], "ts")
BRANCH_FEED_CURRENT_SQL = (
    f"SELECT store_id, id, branch, city, start_ts FROM ({SCD2_BRANCH_FEED_SQL}) WHERE is_current AND id <> 0"
)
BRANCH_VERSION_AS_OF_SQL = (
    f"SELECT store_id, id, branch, city FROM ({SCD2_BRANCH_FEED_SQL}) "
    "WHERE id <> 0 AND start_ts <= DATE '2024-06-30' AND DATE '2024-06-30' < end_ts"
)

# Delivered files repeating an earlier file's lines exactly.
RESENT_FILES_SQL = (
    "WITH f AS (SELECT src_file, min(loaded_at) AS la, list([CAST(src_line AS VARCHAR), "
    + ", ".join(_ALL) + "] ORDER BY src_line) AS content FROM raw_receipts GROUP BY src_file), "
    "g AS (SELECT src_file, first_value(src_file) OVER (PARTITION BY content ORDER BY la, src_file) AS original FROM f) "
    "SELECT src_file, original FROM g WHERE src_file <> original"
)

# Announced or delivered files against their line outcomes.
LOAD_RECONCILIATION_SQL = _over_validated(
    "SELECT COALESCE(v.src_file, m.src_file) AS src_file, CAST(m.declared_rows AS BIGINT) AS declared, "
    "CAST(COALESCE(v.delivered, 0) AS BIGINT) AS delivered, CAST(COALESCE(v.valid, 0) AS BIGINT) AS valid, "
    "CAST(COALESCE(v.rejected, 0) AS BIGINT) AS rejected, "
    "CASE WHEN v.src_file IS NULL THEN 'missing' WHEN m.src_file IS NULL THEN 'unannounced' "
    "WHEN m.declared_rows IS NULL THEN 'undeclared' WHEN v.delivered < m.declared_rows THEN 'short' "
    "WHEN v.delivered > m.declared_rows THEN 'long' ELSE 'ok' END AS status "
    "FROM (SELECT src_file, count(*) AS delivered, count(*) FILTER (WHERE sql_state IS NULL) AS valid, "
    "count(*) FILTER (WHERE sql_state IS NOT NULL) AS rejected FROM validated GROUP BY src_file) v "
    "FULL OUTER JOIN drop_manifest m ON v.src_file = m.src_file"
)


# Valid rows with their typed values, fitted labels and dense ids.
_VALID = _over_validated(
    "SELECT src_seq, src_file, loaded_at, rpad(invoice_id, 11, ' ') AS invoice_id, rpad(branch, 1, ' ') AS branch, "
    "substr(city, 1, 20) AS city, substr(customer_type, 1, 10) AS customer_type, substr(gender, 1, 10) AS gender, "
    "substr(product_line, 1, 255) AS product_line, substr(payment, 1, 32) AS payment, "
    "CAST(unit_price AS DOUBLE) AS unit_price, CAST(quantity AS INTEGER) AS quantity, CAST(rating AS DOUBLE) AS rating, "
    "make_date(y, mo, dd) AS d, CAST(make_date(y, mo, dd) AS TIMESTAMP) + to_seconds(th * 3600 + tm * 60 + ts) AS dt, "
    "CAST(row_number() OVER (ORDER BY src_seq) AS BIGINT) AS fact_id "
    "FROM validated WHERE sql_state IS NULL"
)


def _over_valid(select: str) -> str:
    return f"WITH valid AS ({_VALID}) {select}"


def _entry_ids(name: str, width: int) -> str:
    return (f"(SELECT substr({name}, 1, {width}) AS v, row_number() OVER (ORDER BY min(src_seq)) AS id "
            f"FROM validated WHERE sql_state IS NULL GROUP BY 1)")


_BRANCH_IDS = ("(SELECT rpad(branch, 1, ' ') AS b, substr(city, 1, 20) AS c, row_number() OVER (ORDER BY min(src_seq)) AS id "
               "FROM validated WHERE sql_state IS NULL GROUP BY 1, 2)")

# Valid rows with the dictionary id of each label (which is also the dimension
# version id after one full load).
_KEYED = _over_validated(
    "SELECT v.src_seq, v.fact_id, v.invoice_id, v.d, v.dt, v.unit_price, v.quantity, v.rating, v.branch, v.city, "
    "v.customer_type, v.gender, v.product_line, v.payment, "
    "CAST(b.id AS BIGINT) AS branch_id, CAST(ct.id AS BIGINT) AS customer_type_id, CAST(g.id AS BIGINT) AS gender_id, "
    "CAST(pl.id AS BIGINT) AS product_line_id, CAST(pm.id AS BIGINT) AS payment_id "
    f"FROM ({_VALID.split('WITH validated AS (' + VALIDATED_ROWS_SQL + ') ', 1)[1]}) v "
    f"JOIN {_BRANCH_IDS} b ON v.branch = b.b AND v.city = b.c "
    f"JOIN {_entry_ids('customer_type', 10)} ct ON v.customer_type = ct.v "
    f"JOIN {_entry_ids('gender', 10)} g ON v.gender = g.v "
    f"JOIN {_entry_ids('product_line', 255)} pl ON v.product_line = pl.v "
    f"JOIN {_entry_ids('payment', 32)} pm ON v.payment = pm.v"
)


def _over_keyed(select: str) -> str:
    return f"WITH keyed AS ({_KEYED}) {select}"


_MONEY = (
    "unit_price * quantity AS cogs, unit_price * quantity / 100 * 5 AS tax, "
    "unit_price * quantity + unit_price * quantity / 100 * 5 AS total, "
    "CASE WHEN unit_price * quantity + unit_price * quantity / 100 * 5 <> 0 THEN "
    "((unit_price * quantity + unit_price * quantity / 100 * 5) - unit_price * quantity) / "
    "(unit_price * quantity + unit_price * quantity / 100 * 5) * 100 END AS gross_margine_percentage, "
    "unit_price * quantity / 100 * 5 AS gross_income"
)

PER_ROW_SQL = {
    # Dense ids of the valid rows in arrival order.
    "surrogate_keys": _over_valid("SELECT src_seq, fact_id AS id FROM valid"),
    # Calendar key of each valid sale.
    "date_key": _over_valid("SELECT src_seq, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key FROM valid"),
    # Sale date plus time of day.
    "combine_date_time": _over_valid("SELECT src_seq, dt AS datetime FROM valid"),
    # Epoch seconds, hour and minute of each sale.
    "time_parts": _over_valid(
        "SELECT src_seq, CAST(epoch(dt) AS BIGINT) AS epoch, CAST(hour(dt) AS INTEGER) AS hour, "
        "CAST(minute(dt) AS INTEGER) AS minute FROM valid"),
    # Money recomputed from price and quantity.
    "sales_measures": _over_valid(f"SELECT src_seq, {_MONEY} FROM valid"),
    # The valid layer after all batches.
    "layer_append": _over_valid("SELECT src_seq, invoice_id, loaded_at FROM valid"),
    "layer_replace": _over_valid("SELECT src_seq, invoice_id FROM valid"),
    # Facts and the version each sale resolves to (version id equals entry id after one load).
    "fact_sales": _over_keyed(
        "SELECT fact_id AS id, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date, dt AS datetime, invoice_id, branch_id, "
        "customer_type_id, gender_id, product_line_id, payment_id, unit_price, quantity, rating FROM keyed"),
    "dim_branch_lookup": _over_keyed("SELECT src_seq, branch_id FROM keyed"),
    "dim_customer_type_lookup": _over_keyed("SELECT src_seq, customer_type_id FROM keyed"),
    "dim_gender_lookup": _over_keyed("SELECT src_seq, gender_id FROM keyed"),
    "dim_product_line_lookup": _over_keyed("SELECT src_seq, product_line_id FROM keyed"),
    "dim_payment_lookup": _over_keyed("SELECT src_seq, payment_id FROM keyed"),
    "star_join": _over_keyed(
        "SELECT fact_id AS id, d AS date, branch, city, customer_type, gender, product_line, payment FROM keyed"),
    "snowflake_join": _over_keyed(
        "SELECT src_seq, invoice_id, branch, city, customer_type, gender, product_line, payment, dt AS datetime, "
        "unit_price, quantity, rating FROM keyed"),
    "nds_sales": _over_keyed(
        "SELECT src_seq, invoice_id, branch_id, customer_type_id AS customer_type, gender_id AS gender, "
        "product_line_id AS product_line, payment_id AS payment, dt AS datetime, unit_price, quantity, rating FROM keyed"),
    "mart_partitioned_sink": _over_keyed("SELECT fact_id AS id, d AS date, CAST(year(d) AS INTEGER) AS year_actual FROM keyed"),
    "mart_year_partition_refresh": _over_keyed(
        "SELECT fact_id AS id, invoice_id, d AS date, CAST(year(d) AS INTEGER) AS year_actual FROM keyed"),
    "incremental_batch_load": _over_keyed(
        "SELECT fact_id AS id, invoice_id, dt AS datetime, branch, city, product_line, payment, "
        "CAST(round(unit_price * quantity + unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS total FROM keyed"),
    "resume_interrupted_load": _over_keyed(
        "SELECT fact_id AS id, invoice_id, dt AS datetime, branch, city, product_line, payment, "
        "CAST(round(unit_price * quantity + unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS total FROM keyed"),
    "mart_type_projection": _over_keyed(
        "SELECT fact_id AS id, dt AS datetime, CAST(epoch(dt) AS BIGINT) AS epoch, "
        "CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price, quantity, "
        "CAST(round(unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS tax, "
        "CAST(round(unit_price * quantity + unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS total, "
        "CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) AS cogs, "
        "CAST(round(CASE WHEN unit_price * quantity <> 0 THEN 5.0 / 105 * 100 END, 10) AS DECIMAL(18,10)) AS gross_margine_percentage, "
        "CAST(round(unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS gross_income, "
        "CAST(round(rating, 1) AS DECIMAL(18,1)) AS rating FROM keyed"),
}


def _dimension_sql(exprs: dict[str, str], key: str) -> str:
    selected = ", ".join(f"{e} AS {name}" for name, e in exprs.items())
    grouped = ", ".join(exprs.values())
    nulls = ", ".join("NULL" for _ in exprs)
    return _over_validated(
        f"SELECT CAST(row_number() OVER (ORDER BY min(src_seq)) AS BIGINT) AS id, "
        f"CAST(row_number() OVER (ORDER BY min(src_seq)) AS BIGINT) AS {key}, {selected}, "
        "(SELECT CAST(max(loaded_at) AS DATE) FROM raw_receipts) AS start_ts, DATE '2999-01-01' AS end_ts, "
        f"TRUE AS is_current FROM validated WHERE sql_state IS NULL GROUP BY {grouped} "
        f"UNION ALL SELECT 0, NULL, {nulls}, NULL, NULL, NULL"
    )


# Each dimension after one full load: one open version per dictionary entry,
# starting on the day the last file arrived, plus the unknown member.
DIMENSION_SQL = {
    "scd2_branch": _dimension_sql({"branch": "rpad(branch, 1, ' ')", "city": "substr(city, 1, 20)"}, "branch_id"),
    "scd2_customer_type": _dimension_sql({"customer_type": "substr(customer_type, 1, 10)"}, "customer_type_id"),
    "scd2_gender": _dimension_sql({"gender": "substr(gender, 1, 10)"}, "gender_id"),
    "scd2_product_line": _dimension_sql({"product_line": "substr(product_line, 1, 255)"}, "product_line_id"),
    "scd2_payment": _dimension_sql({"payment": "substr(payment, 1, 32)"}, "payment_id"),
}

# Orphans: valid sales outside the calendar, raw rows of unannounced files.
FOREIGN_KEY_CHECK_SQL = _over_validated(
    "SELECT 'calendar' AS relationship, src_seq FROM validated WHERE sql_state IS NULL "
    "AND make_date(y, mo, dd) NOT BETWEEN DATE '2019-01-01' AND DATE '2068-12-31' "
    "UNION ALL SELECT 'manifest', r.src_seq FROM raw_receipts r "
    "WHERE NOT EXISTS (SELECT 1 FROM drop_manifest m WHERE m.src_file = r.src_file)"
)

# Rows rejected as repeated ids, with the kept row and whether all 17 fields are equal.
DUPLICATE_AUDIT_SQL = _over_validated(
    "SELECT e.src_seq, k.src_seq AS kept_src_seq, "
    + " AND ".join(f"(e.{c} IS NOT DISTINCT FROM k.{c})" for c in _ALL) + " AS same_content, "
    "CAST(CAST(e.loaded_at AS DATE) - CAST(k.loaded_at AS DATE) AS INTEGER) AS loaded_gap_days "
    "FROM validated e JOIN validated k ON k.sql_state IS NULL AND k.fitted_id = e.fitted_id "
    "WHERE e.sql_state = '23505'"
)

# Earliest otherwise valid row per fitted id is kept.
UNIQUE_FIRST_WINS_SQL = _over_validated(
    "SELECT src_seq, fitted_id AS invoice_id, rn = 1 AS kept FROM validated "
    "WHERE cast_state IS NULL AND null_state IS NULL"
)


_CALENDAR = (
    "CAST(day(d) AS VARCHAR) || CASE WHEN day(d) % 100 BETWEEN 11 AND 13 THEN 'th' WHEN day(d) % 10 = 1 THEN 'st' "
    "WHEN day(d) % 10 = 2 THEN 'nd' WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix, "
    "dayname(d) AS day_name, CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month, "
    "CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INTEGER) AS day_of_quarter, "
    "CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month, "
    "CAST(week(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_actual, "
    "monthname(d) AS month_name, strftime(d, '%b') AS month_name_short, CAST(quarter(d) AS INTEGER) AS quarter_actual, "
    "['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name, CAST(year(d) AS INTEGER) AS year_actual, "
    "CAST(date_trunc('week', d) AS DATE) AS first_day_of_week, CAST(date_trunc('week', d) AS DATE) + 6 AS last_day_of_week, "
    "CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month, "
    "CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter, "
    "last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) AS last_day_of_quarter, "
    "CAST(date_trunc('year', d) AS DATE) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year, "
    "strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y') AS mmddyyyy, isodow(d) >= 6 AS weekend"
)

# The 46-column wide view: time parts, calendar attributes, labels, recomputed money.
FACT_SALES_WIDE_SQL = _over_keyed(
    "SELECT fact_id AS id, invoice_id, d AS date, CAST(epoch(dt) AS BIGINT) AS datetime, CAST(epoch(dt) AS BIGINT) AS epoch, "
    "CAST(hour(dt) AS INTEGER) AS hour, CAST(minute(dt) AS INTEGER) AS minute, " + _CALENDAR + ", "
    "branch, city, customer_type, gender, product_line, payment, unit_price, quantity, "
    "unit_price * quantity / 100 * 5 AS tax, unit_price * quantity + unit_price * quantity / 100 * 5 AS total, "
    "unit_price * quantity AS cogs, CASE WHEN unit_price * quantity <> 0 THEN 5.0 / 105 * 100 END AS gross_margine_percentage, "
    "unit_price * quantity / 100 * 5 AS gross_income, rating FROM keyed"
)

# The published mart: the wide view in mart types.
FULL_REFRESH_MART_SQL = _over_keyed(
    "SELECT fact_id AS id, invoice_id, d AS date, dt AS datetime, CAST(epoch(dt) AS BIGINT) AS epoch, "
    "CAST(hour(dt) AS INTEGER) AS hour, CAST(minute(dt) AS INTEGER) AS minute, " + _CALENDAR + ", "
    "branch, city, customer_type, gender, product_line, payment, "
    "CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price, quantity, "
    "CAST(round(unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS tax, "
    "CAST(round(unit_price * quantity + unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS total, "
    "CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) AS cogs, "
    "CAST(round(CASE WHEN unit_price * quantity <> 0 THEN 5.0 / 105 * 100 END, 10) AS DECIMAL(18,10)) AS gross_margine_percentage, "
    "CAST(round(unit_price * quantity / 100 * 5, 4) AS DECIMAL(18,4)) AS gross_income, "
    "CAST(round(rating, 1) AS DECIMAL(18,1)) AS rating FROM keyed"
)


# The latest version of every receipt by its distinct contents, with the id of its first valid row.
_CONTENTS = (
    "SELECT rpad(substr(invoice_id, 1, 11), 11, ' ') AS fitted, min(src_seq) AS seen "
    f"FROM validated WHERE sql_state IS NULL OR sql_state = '23505' GROUP BY {', '.join(_ALL)}"
)
RECEIPT_VERSIONS_SQL = _over_validated(
    "SELECT CAST(row_number() OVER (ORDER BY min(seen)) AS BIGINT) AS id, fitted AS invoice_id, max(seen) AS src_seq, "
    f"CAST(count(*) - 1 AS INTEGER) AS corrections FROM ({_CONTENTS}) GROUP BY fitted"
)


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "validate_split": VALIDATE_SPLIT_SQL,
        "reject_summary": REJECT_SUMMARY_SQL,
        "not_null_check": NOT_NULL_CHECK_SQL,
        "bounded_strings": BOUNDED_STRINGS_SQL,
        "primary_key_check": PRIMARY_KEY_CHECK_SQL,
        **REPORT_SQL,
        **DICTIONARY_SQL,
        "nds_branch": NDS_BRANCH_SQL,
        "resent_file_detection": RESENT_FILES_SQL,
        "load_reconciliation": LOAD_RECONCILIATION_SQL,
        **PER_ROW_SQL,
        **DIMENSION_SQL,
        "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
        "duplicate_invoice_audit": DUPLICATE_AUDIT_SQL,
        "unique_first_wins": UNIQUE_FIRST_WINS_SQL,
        "fact_sales_wide": FACT_SALES_WIDE_SQL,
        "full_refresh_load": FULL_REFRESH_MART_SQL,
        "csv_warehouse_load": FULL_REFRESH_MART_SQL,
    }
