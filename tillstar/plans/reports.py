"""Sales reports over the published mart.

Ten reports describe the sales: gross income in total, per week and per
week and product line; units sold in total and per product line; receipt
totals by gender and customer type, by gender and payment method, and by
payment method and product line (the cells of a heat map); and purchases
per hour of day and per weekday. Money is summed from the mart's decimals,
which are rounded per row, so sums are exact. Labels group exactly as
stored. Weeks run Monday to Sunday and are keyed by their Monday, never by
year and week number.

``dashboard`` computes all ten in one job: a single scan of the mart feeds
one grouping-sets aggregate, so the mart is read once and every report is
reduced map-side before the one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import week_start
from tillstar.plans.built import full_warehouse


def total_gross_income(mart: DataFrame) -> DataFrame:
    return mart.agg(F.sum("gross_income").cast("decimal(18,4)").alias("gross_income"))


def gross_income_by_week(mart: DataFrame) -> DataFrame:
    return mart.groupBy(F.col("first_day_of_week").alias("week_start")).agg(
        F.sum("gross_income").cast("decimal(18,4)").alias("gross_income"))


def total_items_sold(mart: DataFrame) -> DataFrame:
    return mart.agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))


def quantity_by_product_line(mart: DataFrame) -> DataFrame:
    return mart.groupBy("product_line").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))


def gross_income_by_week_product_line(mart: DataFrame) -> DataFrame:
    return mart.groupBy(F.col("first_day_of_week").alias("week_start"), "product_line").agg(
        F.sum("gross_income").cast("decimal(18,4)").alias("gross_income"))


def total_by_gender_customer_type(mart: DataFrame) -> DataFrame:
    return mart.groupBy("gender", "customer_type").agg(F.sum("total").cast("decimal(18,4)").alias("total"))


def total_by_gender_payment(mart: DataFrame) -> DataFrame:
    return mart.groupBy("gender", "payment").agg(F.sum("total").cast("decimal(18,4)").alias("total"))


def payment_product_line_heatmap(mart: DataFrame) -> DataFrame:
    return mart.groupBy("payment", "product_line").agg(F.sum("total").cast("decimal(18,4)").alias("total"))


def payment_product_line_matrix(mart: DataFrame) -> DataFrame:
    """Receipt totals pivoted: one row per payment method, one column per product line.

    The product lines present become the columns (Spark finds them with one
    distinct query); a cell without sales is null.
    """
    return mart.groupBy("payment").pivot("product_line").agg(F.sum("total").cast("decimal(18,4)"))


def activity_by_hour(mart: DataFrame) -> DataFrame:
    return mart.groupBy("hour").agg(F.count(F.lit(1)).alias("purchases"))


def activity_by_day_of_week(mart: DataFrame) -> DataFrame:
    return mart.groupBy("day_of_week", "day_name").agg(F.count(F.lit(1)).alias("purchases"))


TIME_LEVELS = ["year_actual", "quarter_actual", "month_actual"]
PLACE_LEVELS = ["city", "branch"]


def sales_subtotals(mart: DataFrame) -> DataFrame:
    """Sales figures for every level of the calendar with every level of place, totals included.

    A column that a row's levels do not name is null. One scan feeds all twelve
    groupings, and each is reduced map-side before the one shuffle.
    """
    levels = [TIME_LEVELS[:t] + PLACE_LEVELS[:p] for t in range(4) for p in range(3)]
    purchases = F.count(F.lit(1))
    return mart.groupingSets(levels, *TIME_LEVELS, *PLACE_LEVELS).agg(
        purchases.alias("purchases"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("total").cast("decimal(18,4)").alias("total"),
        F.sum("gross_income").cast("decimal(18,4)").alias("gross_income"),
        (F.sum("rating").cast("double") / purchases).alias("avg_rating"),
    ).filter("purchases > 0")


def weekly_income_restatement(mart: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Gross income per sale week as each week's deliveries changed it.

    ``arrivals`` (id, loaded_at) says when each sale was delivered. The running
    sum goes over one row for each pair of weeks.
    """
    loaded = arrivals.select("id", week_start(F.to_date("loaded_at")).alias("load_week"))
    weeks = mart.select("id", F.col("first_day_of_week").alias("week_start"), "gross_income").join(loaded, "id").groupBy("week_start", "load_week").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("gross_income").cast("decimal(18,4)").alias("added_income"))
    so_far = Window.partitionBy("week_start").orderBy("load_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.withColumn("known_income", F.sum("added_income").over(so_far).cast("decimal(18,4)"))


REPORTS = {
    "total_gross_income": total_gross_income,
    "gross_income_by_week": gross_income_by_week,
    "total_items_sold": total_items_sold,
    "quantity_by_product_line": quantity_by_product_line,
    "gross_income_by_week_product_line": gross_income_by_week_product_line,
    "total_by_gender_customer_type": total_by_gender_customer_type,
    "total_by_gender_payment": total_by_gender_payment,
    "payment_product_line_heatmap": payment_product_line_heatmap,
    "activity_by_hour": activity_by_hour,
    "activity_by_day_of_week": activity_by_day_of_week,
}

# The grouping sets of the combined dashboard query, each named by the report it serves.
# Both whole-period totals come from the empty grouping set, named "totals".
DASHBOARD_GROUPS = {
    "totals": [],
    "gross_income_by_week": ["week_start"],
    "quantity_by_product_line": ["product_line"],
    "gross_income_by_week_product_line": ["week_start", "product_line"],
    "total_by_gender_customer_type": ["gender", "customer_type"],
    "total_by_gender_payment": ["gender", "payment"],
    "payment_product_line_heatmap": ["payment", "product_line"],
    "activity_by_hour": ["hour"],
    "activity_by_day_of_week": ["day_of_week", "day_name"],
}
# The dashboard rows that hold each report.
REPORT_ROWS = {name: name for name in DASHBOARD_GROUPS} | {"total_gross_income": "totals", "total_items_sold": "totals"}
DIMENSION_COLUMNS = [
    "week_start", "product_line", "gender", "customer_type", "payment", "hour", "day_of_week", "day_name",
]


def dashboard(mart: DataFrame) -> DataFrame:
    """All ten reports in one long table from one scan of the mart.

    Columns: ``report`` (see ``REPORT_ROWS``), the breakdown columns (null
    where a report does not use them) and the measures ``gross_income``,
    ``quantity``, ``total`` and ``purchases``. Every grouping set carries all
    four measures, which costs nothing extra.
    """
    gid = F.grouping_id(*DIMENSION_COLUMNS)
    m = mart.select(
        F.col("first_day_of_week").alias("week_start"), "product_line", "gender", "customer_type",
        "payment", "hour", "day_of_week", "day_name", "gross_income", "quantity", "total",
    )
    sets = [[F.col(c) for c in cols] for cols in DASHBOARD_GROUPS.values()]
    grouped = m.groupingSets(sets, *DIMENSION_COLUMNS).agg(
        F.sum("gross_income").cast("decimal(18,4)").alias("gross_income"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("total").cast("decimal(18,4)").alias("total"),
        F.count(F.lit(1)).alias("purchases"),
        gid.alias("_gid"),
    )
    names = None
    for name, cols in DASHBOARD_GROUPS.items():
        cond = F.col("_gid") == _grouping_id(cols)
        names = F.when(cond, F.lit(name)) if names is None else names.when(cond, F.lit(name))
    return grouped.select(names.alias("report"), *DIMENSION_COLUMNS, "gross_income", "quantity", "total", "purchases")


def _grouping_id(cols: list[str]) -> int:
    """Spark's grouping id: bit set for each dimension column not grouped, first column highest."""
    n = len(DIMENSION_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(DIMENSION_COLUMNS) if c not in cols)


def _report_job(name: str):
    report = REPORTS[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(full_warehouse(spark, data_dir).mart())

    run.__name__ = f"run_{name}"
    run.__doc__ = (report.__doc__ or name.replace("_", " ").capitalize()) + " (over a full load's mart)."
    return run


run_total_gross_income = _report_job("total_gross_income")
run_gross_income_by_week = _report_job("gross_income_by_week")
run_total_items_sold = _report_job("total_items_sold")
run_quantity_by_product_line = _report_job("quantity_by_product_line")
run_gross_income_by_week_product_line = _report_job("gross_income_by_week_product_line")
run_total_by_gender_customer_type = _report_job("total_by_gender_customer_type")
run_total_by_gender_payment = _report_job("total_by_gender_payment")
run_payment_product_line_heatmap = _report_job("payment_product_line_heatmap")
run_activity_by_hour = _report_job("activity_by_hour")
run_activity_by_day_of_week = _report_job("activity_by_day_of_week")


def run_payment_product_line_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt totals as a payment-by-product-line matrix."""
    return payment_product_line_matrix(full_warehouse(spark, data_dir).mart())


def run_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures with subtotals along the calendar and the places."""
    return sales_subtotals(full_warehouse(spark, data_dir).mart())


def run_weekly_income_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each week's gross income grew with later deliveries."""
    wh = full_warehouse(spark, data_dir)
    return weekly_income_restatement(wh.mart(), wh.read("valid").select("id", "loaded_at"))


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten reports from one read of the published mart."""
    return dashboard(full_warehouse(spark, data_dir).mart())


def weekly_income_by_product_line(sales: DataFrame, tax_rate: float = 5) -> DataFrame:
    """Weekly gross income per product line straight from typed sales rows.

    ``sales`` has ``src_seq``, ``invoice_id``, ``date``, ``product_line``,
    ``unit_price`` and ``quantity``. The earliest row per invoice id (by
    ``src_seq``) is kept, each row's gross income is rounded to a
    ``decimal(18,4)`` and the decimals are summed per Monday week and
    product line: the report without building the warehouse first.
    """
    from tillstar.functions.money import sales_measures, to_decimal

    first = F.min_by(F.struct("date", "product_line", "unit_price", "quantity"), "src_seq")
    kept = sales.groupBy("invoice_id").agg(first.alias("first")).select("first.*")
    income = sales_measures(F.col("unit_price"), F.col("quantity"), tax_rate)["gross_income"]
    return kept.groupBy(week_start(F.col("date")).alias("week_start"), "product_line").agg(
        F.sum(to_decimal(income, "decimal(18,4)")).cast("decimal(18,4)").alias("gross_income")
    )
