"""Raw sale lines: validation, current versions, daily roll-up and arrival reports.

Sale lines arrive in deliveries. A line can be sent again (same content),
corrected (other units) or repeated inside one delivery; the version with the
latest ``Received_At`` (ties: larger ``Batch_ID``) is current. Text fields are
dirty, so every line is checked against the load rules before it counts.

Skew: one product can carry a large share of all lines. Every per-product
step here is an aggregation with a map-side partial (sum, count, HyperLogLog),
so a hot product is combined inside each map task before any shuffle; the
per-line steps shuffle on ``Line_ID``, which is spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.calendar import parse_iso_date
from demandkit.schemas import LINE_COLUMNS, MAX_PRODUCT_LENGTH

# Rule names, in the order the rules are checked.
REASONS = ["bad_date", "bad_product", "unknown_product", "bad_units", "bad_price"]

VALIDATED_COLUMNS = [
    "Line_ID", "Batch_ID", "Received_At", "Sale_Date", "Product", "Units_Sold", "Unit_Price", "Reason",
]


# Catalogues with up to this many names are broadcast to every task (a few
# tens of MB at most); larger ones are joined with a salted shuffle.
BROADCAST_NAMES_LIMIT = 250_000
# Salt buckets for the shuffle lookup: a product carrying a large share of
# all lines is spread over this many tasks.
SALT_BUCKETS = 32


def catalogue_names(products: DataFrame) -> DataFrame:
    """Distinct catalogue product names, as the lookup side of the product rule."""
    return products.select(F.col("Product").alias("__known")).where(F.col("__known").isNotNull()).distinct()


def lookup_catalogue(staged: DataFrame, products: DataFrame,
                     broadcast_limit: int = BROADCAST_NAMES_LIMIT) -> DataFrame:
    """Left-join lines (trimmed ``Product``) to the catalogue names, adding ``__known``.

    The catalogue is counted first. Within ``broadcast_limit`` names they are
    broadcast, so the lines are never shuffled for the lookup. Beyond it each
    line gets a salt hashed from its identity and every name is repeated once
    per salt, so the rows of one hot product are split over ``SALT_BUCKETS``
    join tasks instead of one. Names are distinct, so no line is multiplied.
    """
    names = catalogue_names(products)
    on_name = F.col("Product") == F.col("__known")
    # Non-NULL catalogue rows bound the distinct names; counting them needs no shuffle.
    if products.where(F.col("Product").isNotNull()).count() <= broadcast_limit:
        return staged.join(F.broadcast(names), on_name, "left")
    salt = F.pmod(F.xxhash64("Line_ID", "Batch_ID", "Received_At"), F.lit(SALT_BUCKETS)).cast("int")
    salted = names.select("__known", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).alias("__nsalt"))
    joined = staged.withColumn("__salt", salt).join(
        salted, on_name & (F.col("__salt") == F.col("__nsalt")), "left"
    )
    return joined.drop("__salt", "__nsalt")


def check_lines(lines: DataFrame, products: DataFrame,
                broadcast_limit: int = BROADCAST_NAMES_LIMIT) -> DataFrame:
    """Every raw line with ``Sale_Date``, trimmed ``Product``, ``Reason`` and the raw text kept.

    The product rule looks the trimmed name up in the catalogue
    (``lookup_catalogue``); the other rules are plain column expressions. A price
    is bad if it is NULL, NaN, negative or infinite.
    """
    raw_product = F.col("Product")
    name = F.trim(raw_product)
    price = F.col("Unit_Price")
    staged = lines.select(
        *[F.col(c).alias(f"Raw_{c}") if c in ("Date", "Product") else F.col(c) for c in LINE_COLUMNS],
        parse_iso_date("Date").alias("Sale_Date"),
        name.alias("Product"),
    )
    looked_up = lookup_catalogue(staged, products, broadcast_limit)
    reason = (
        F.when(F.col("Sale_Date").isNull(), F.lit("bad_date"))
        .when(
            F.col("Raw_Product").isNull() | (F.col("Product") == "")
            | (F.length("Product") > MAX_PRODUCT_LENGTH),
            F.lit("bad_product"),
        )
        .when(F.col("__known").isNull(), F.lit("unknown_product"))
        .when(F.col("Units_Sold").isNull(), F.lit("bad_units"))
        .when(price.isNull() | F.isnan(price) | (price < 0) | (price == float("inf")), F.lit("bad_price"))
    )
    return looked_up.withColumn("Reason", reason).drop("__known")


def validate_demand_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per raw line with its parsed date, trimmed product and the first failed rule (or NULL)."""
    return check_lines(lines, products).select(*VALIDATED_COLUMNS)


CHECKED_LINES_SQL = """
WITH l AS (SELECT *, trim(Date) AS d, trim(Product) AS p FROM demand_lines),
     k AS (SELECT DISTINCT Product FROM products WHERE Product IS NOT NULL),
     v AS (SELECT l.*, CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS Sale_Date,
                  k.Product IS NOT NULL AS known
           FROM l LEFT JOIN k ON l.p = k.Product)
SELECT Line_ID, Batch_ID, Received_At, Sale_Date, p AS Product, Units_Sold, Unit_Price, Channel, Order_Ref,
       CASE WHEN Sale_Date IS NULL THEN 'bad_date'
            WHEN p IS NULL OR p = '' OR length(p) > 50 THEN 'bad_product'
            WHEN NOT known THEN 'unknown_product'
            WHEN Units_Sold IS NULL THEN 'bad_units'
            WHEN Unit_Price IS NULL OR isnan(Unit_Price) OR isinf(Unit_Price) OR Unit_Price < 0 THEN 'bad_price' END AS Reason
FROM v
"""

VALIDATE_DEMAND_LINES_SQL = f"""
SELECT Line_ID, Batch_ID, Received_At, Sale_Date, Product, Units_Sold, Unit_Price, Reason
FROM ({CHECKED_LINES_SQL}) c
"""


def reason_counts(checked: DataFrame) -> DataFrame:
    """Row count per validation outcome (``Reason`` NULL means valid)."""
    return checked.groupBy("Reason").agg(F.count(F.lit(1)).alias("Rows"))


def _pick_one_per_line(df: DataFrame, latest: bool) -> DataFrame:
    received, batch = F.col("Received_At"), F.col("Batch_ID")
    order = [received.desc(), batch.desc()] if latest else [received.asc(), batch.asc()]
    w = Window.partitionBy("Line_ID").orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_versions(df: DataFrame) -> DataFrame:
    """Keep each Line_ID's latest version (latest Received_At, then larger Batch_ID)."""
    return _pick_one_per_line(df, latest=True)


def first_arrivals(df: DataFrame) -> DataFrame:
    """Keep each Line_ID's earliest-arriving row (earliest Received_At, then smaller Batch_ID)."""
    return _pick_one_per_line(df, latest=False)


def dedupe_demand_lines(lines: DataFrame) -> DataFrame:
    """One current version per Line_ID with all its columns; nothing else is changed or filtered."""
    return current_versions(lines).select(*LINE_COLUMNS)


DEDUPE_DEMAND_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At DESC, Batch_ID DESC) AS rn
  FROM demand_lines) t WHERE rn = 1
"""


def line_cents(price: F.Column) -> F.Column:
    """Price rounded half away from zero to whole cents, as a whole number of cents."""
    return (F.round(price.cast("decimal(38,10)"), 2) * 100).cast("long")


def daily_rollup(valid_current: DataFrame) -> DataFrame:
    """Roll current, valid lines up to (Date, Product): units, revenue, average price, line count.

    Revenue is exact: each line's price is rounded to cents and summed as
    integer cents. The average price is revenue over units truncated toward
    zero to whole cents, NULL when units sum to 0.
    """
    cents = F.col("Units_Sold").cast("long") * line_cents(F.col("Unit_Price"))
    return priced(valid_current.groupBy(F.col("Sale_Date").alias("Date"), "Product").agg(
        F.sum(F.col("Units_Sold").cast("long")).alias("Units_Sold"),
        F.sum(cents).alias("Cents"),
        F.count(F.lit(1)).alias("Line_Count"),
    ))


def priced(daily: DataFrame) -> DataFrame:
    """Daily sums with their revenue and average price in place of the revenue in whole ``Cents``."""
    avg_cents = F.call_function("div", F.col("Cents"), F.nullif(F.col("Units_Sold"), F.lit(0)))
    return daily.select(
        "Date", "Product", "Units_Sold",
        (F.col("Cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("Revenue"),
        (avg_cents.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("Unit_Price"),
        "Line_Count",
    )


def valid_current_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The current version of every line, kept only if it passes every rule.

    An older valid version never stands in for an invalid current one. The
    versions are reduced first (one shuffle on Line_ID, with a map-side
    top-1), so the catalogue lookup only sees one row per line.
    """
    return check_lines(current_versions(lines), products).where(F.col("Reason").isNull())


def daily_demand_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Current, valid lines rolled up to one row per sale day and product."""
    return daily_rollup(valid_current_lines(lines, products))


DAILY_DEMAND_FROM_LINES_SQL = f"""
WITH v AS ({VALIDATE_DEMAND_LINES_SQL}),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At DESC, Batch_ID DESC) AS rn
                          FROM v) t WHERE rn = 1 AND Reason IS NULL),
     g AS (SELECT Sale_Date AS Date, Product, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold,
                  CAST(sum(CAST(Units_Sold AS HUGEINT) * CAST(round(CAST(Unit_Price AS DECIMAL(38, 10)), 2) * 100 AS HUGEINT)) AS HUGEINT) AS cents,
                  count(*) AS Line_Count
           FROM c GROUP BY 1, 2)
SELECT Date, Product, Units_Sold, CAST(CAST(cents AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) AS Revenue,
       CAST(CAST(CASE WHEN Units_Sold <> 0 THEN cents // Units_Sold END AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS Unit_Price,
       Line_Count
FROM g
"""


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per sale day: distinct lines, lines first arriving 48 hours or more after the day ended, and the worst delay.

    Each Line_ID counts once, by its earliest-arriving row; only the date
    rule applies.
    """
    first = first_arrivals(lines.select("Line_ID", "Batch_ID", "Received_At", "Date"))
    dated = first.select("Line_ID", "Received_At", parse_iso_date("Date").alias("Sale_Date")).where(
        F.col("Sale_Date").isNotNull()
    )
    day_end = F.to_timestamp_ntz(F.date_add("Sale_Date", 1))
    late_from = F.to_timestamp_ntz(F.date_add("Sale_Date", 3))
    delay_hours = F.timestamp_diff("MICROSECOND", day_end, F.col("Received_At")) / 3.6e9
    return dated.groupBy(F.col("Sale_Date").alias("Date")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("Received_At") >= late_from).alias("Late_Lines"),
        F.max(delay_hours).alias("Max_Delay_Hours"),
    )


LATE_LINE_REPORT_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At, Batch_ID) AS rn
                          FROM demand_lines) t WHERE rn = 1),
     d AS (SELECT Received_At, CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    THEN CAST(try_strptime(trim(Date), '%Y-%m-%d') AS DATE) END AS Sale_Date FROM f)
SELECT Sale_Date AS Date, count(*) AS Lines,
       count(*) FILTER (WHERE Received_At >= Sale_Date + INTERVAL 3 DAY) AS Late_Lines,
       max(epoch_us(Received_At) - epoch_us(CAST(Sale_Date + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS Max_Delay_Hours
FROM d WHERE Sale_Date IS NOT NULL GROUP BY 1
"""


def approx_daily_distinct_products(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trimmed products and orders per parsed sale day (HyperLogLog++, mergeable)."""
    dated = lines.select(parse_iso_date("Date").alias("Date"), F.trim("Product").alias("__p"), "Order_Ref").where(
        F.col("Date").isNotNull()
    )
    return dated.groupBy("Date").agg(
        F.approx_count_distinct("__p", rsd).alias("Products"),
        F.approx_count_distinct("Order_Ref", rsd).alias("Orders"),
    )


def unknown_product_rows(h: DataFrame, p: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Names in history, predictions and (trimmed) sale lines that the catalogue does not know.

    Each table is aggregated per name first (map-side combined, so a hot
    product costs one row per task), then the small per-name tables are
    checked against the catalogue with an anti join.
    """
    named = [
        h.select(F.lit("demand_history").alias("Table_Name"), F.col("Product")),
        p.select(F.lit("demand_predictions").alias("Table_Name"), F.col("Product")),
        lines.select(F.lit("demand_lines").alias("Table_Name"), F.trim("Product").alias("Product")),
    ]
    counts = [df.where(F.col("Product").isNotNull()).groupBy("Table_Name", "Product").agg(
        F.count(F.lit(1)).alias("Rows")) for df in named]
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return union.join(catalogue_names(products), F.col("Product") == F.col("__known"), "left_anti")


UNKNOWN_PRODUCT_ROWS_SQL = """
WITH n AS (SELECT 'demand_history' AS Table_Name, Product FROM demand_history
           UNION ALL SELECT 'demand_predictions', Product FROM demand_predictions
           UNION ALL SELECT 'demand_lines', trim(Product) FROM demand_lines)
SELECT Table_Name, Product, count(*) AS Rows FROM n
WHERE Product IS NOT NULL AND Product NOT IN (SELECT Product FROM products WHERE Product IS NOT NULL)
GROUP BY 1, 2
"""


def line_rejections_by_delivery(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rows per delivery (Batch_ID) and failed rule, to trace which feed sent bad lines."""
    rejected = check_lines(lines, products).where(F.col("Reason").isNotNull())
    return rejected.groupBy("Batch_ID", "Reason").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min("Received_At").alias("Received_At"),
    )


LINE_REJECTIONS_BY_DELIVERY_SQL = f"""
SELECT v.Batch_ID, v.Reason, count(*) AS Rows, min(v.Received_At) AS Received_At
FROM ({VALIDATE_DEMAND_LINES_SQL}) v WHERE v.Reason IS NOT NULL GROUP BY 1, 2
"""


def channel_mix_by_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale month and channel: lines, units, exact revenue and the channel's share of the month's units.

    Uses the current, valid version of every line; a NULL channel is its own
    group. The monthly total is a second, tiny aggregate joined back on the
    month, so no window spans a whole month of lines.
    """
    valid = valid_current_lines(lines, products).withColumn("Month", F.date_format("Sale_Date", "yyyy-MM"))
    cents = F.col("Units_Sold").cast("long") * line_cents(F.col("Unit_Price"))
    mix = valid.groupBy("Month", "Channel").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum(F.col("Units_Sold").cast("long")).alias("Units_Sold"),
        F.sum(cents).alias("__cents"),
    )
    totals = mix.groupBy("Month").agg(F.sum("Units_Sold").alias("__month_units"))
    return mix.join(totals, "Month").select(
        "Month", "Channel", "Lines", "Units_Sold",
        (F.col("__cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("Revenue"),
        F.try_divide(F.col("Units_Sold").cast("double"), F.col("__month_units").cast("double")).alias("Unit_Share"),
    )


CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH v AS ({CHECKED_LINES_SQL}),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At DESC, Batch_ID DESC) AS rn
                          FROM v) t WHERE rn = 1 AND Reason IS NULL),
     m AS (SELECT strftime(Sale_Date, '%Y-%m') AS Month, Channel, count(*) AS Lines,
                  CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold,
                  sum(CAST(Units_Sold AS HUGEINT) * CAST(round(CAST(Unit_Price AS DECIMAL(38, 10)), 2) * 100 AS HUGEINT)) AS cents
           FROM c GROUP BY 1, 2)
SELECT Month, Channel, Lines, Units_Sold,
       CAST(CAST(cents AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) AS Revenue,
       CASE WHEN sum(Units_Sold) OVER (PARTITION BY Month) <> 0
            THEN Units_Sold / sum(Units_Sold) OVER (PARTITION BY Month) END AS Unit_Share
FROM m
"""
