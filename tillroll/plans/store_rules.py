"""Rule checks and guarded loads for the store tables.

Key, value and reference rules of the store schema, checked as distributed
queries; a load batch is appended only when none of its rows breaks a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.store import KEYS, NULLABLE, ORDER_STATUSES
from tillroll.sources import PublishedTables, Tables, new_work_dir

DEFAULT_BATCH = 1


def _violations(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(table_name, row_key, rule, rows)`` for rows where a rule is false.

    Each row is tagged with the names of the rules it breaks (one pass), then
    rows are counted per key and rule.
    """
    key = KEYS[table]
    broken = F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules.items()]),
                      lambda r: r.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(broken).alias("rule"))
            .groupBy("row_key", "rule").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "row_key", "rule", "rows"))


def check_rules(table: str) -> dict[str, Column]:
    """Value rules of a table; each is true when the row passes. NULL values pass."""
    c = F.col
    if table == "store_products":
        return {"unit_price>0": c("unit_price") > 0, "stock_qty>=0": c("stock_qty") >= 0}
    if table == "store_orders":
        return {"total_amount>=0": c("total_amount") >= 0, "status_in_list": c("status").isin(*ORDER_STATUSES)}
    if table == "store_order_lines":
        return {"quantity>0": c("quantity") > 0, "unit_price>0": c("unit_price") > 0,
                "discount_pct_0_100": c("discount_pct").between(0, 100)}
    return {}


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking value rules (prices, stock, totals, quantities, discounts, status)."""
    parts = [_violations(name, tables[name], check_rules(name))
             for name in ("store_products", "store_orders", "store_order_lines")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_violations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return check_violations({n: t[n] for n in KEYS})


CHECK_VIOLATIONS_SQL = """
WITH tagged AS (
  SELECT 'store_products' AS table_name, product_id AS row_key, 'unit_price>0' AS rule FROM store_products WHERE unit_price <= 0
  UNION ALL SELECT 'store_products', product_id, 'stock_qty>=0' FROM store_products WHERE stock_qty < 0
  UNION ALL SELECT 'store_orders', order_id, 'total_amount>=0' FROM store_orders WHERE total_amount < 0
  UNION ALL SELECT 'store_orders', order_id, 'status_in_list' FROM store_orders
    WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
  UNION ALL SELECT 'store_order_lines', item_id, 'quantity>0' FROM store_order_lines WHERE quantity <= 0
  UNION ALL SELECT 'store_order_lines', item_id, 'unit_price>0' FROM store_order_lines WHERE unit_price <= 0
  UNION ALL SELECT 'store_order_lines', item_id, 'discount_pct_0_100' FROM store_order_lines
    WHERE NOT (discount_pct BETWEEN 0 AND 100))
SELECT table_name, row_key, rule, CAST(count(*) AS BIGINT) AS rows FROM tagged GROUP BY ALL
"""


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking primary-key, unique-email or not-null rules, counted per key and rule.

    A primary key is broken by a NULL key or by a key on more than one row;
    counting rows per key gives both at once without joining back.
    """
    parts = []
    for table, df in tables.items():
        key = KEYS[table]
        per_key = (df.groupBy(F.col(key).cast("bigint").alias("row_key"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .filter(F.col("row_key").isNull() | (F.col("rows") > 1))
                   .select(F.lit(table).alias("table_name"), "row_key", F.lit("primary_key").alias("rule"), "rows"))
        parts.append(per_key)
        not_null = {f"not_null:{c}": F.col(c).isNotNull() for c in df.columns if c not in NULLABLE}
        parts.append(_violations(table, df, not_null))
        if table == "store_customers":
            repeated = (df.groupBy("email").agg(F.count(F.lit(1)).alias("__n"))
                        .filter((F.col("__n") > 1) & F.col("email").isNotNull()).select("email"))
            dup = (df.join(repeated, "email", "left_semi")
                   .groupBy(F.col(key).cast("bigint").alias("row_key")).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(table).alias("table_name"), "row_key", F.lit("unique_email").alias("rule"), "rows"))
            parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return key_violations({n: t[n] for n in KEYS})


def _not_null_sql(table: str, key: str, columns: list[str]) -> str:
    return "\n".join(
        f"  UNION ALL SELECT '{table}', {key}, 'not_null:{c}' FROM {table} WHERE {c} IS NULL"
        for c in columns if c not in NULLABLE)


KEY_VIOLATIONS_SQL = """
WITH tagged AS (
  SELECT 'store_customers' AS table_name, customer_id AS row_key, 'unique_email' AS rule FROM store_customers
    WHERE email IN (SELECT email FROM store_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
""" + "\n".join(
    _not_null_sql(t, KEYS[t], cols) for t, cols in {
        "store_customers": ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date",
                            "is_premium"],
        "store_products": ["product_id", "product_name", "category", "brand", "unit_price", "stock_qty"],
        "store_orders": ["order_id", "customer_id", "order_date", "status", "total_amount", "batch_no"],
        "store_order_lines": ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
                              "batch_no"],
    }.items()) + """
), pk AS (
  SELECT 'store_customers' AS table_name, customer_id AS row_key, count(*) AS rows FROM store_customers GROUP BY 2
  UNION ALL SELECT 'store_products', product_id, count(*) FROM store_products GROUP BY 2
  UNION ALL SELECT 'store_orders', order_id, count(*) FROM store_orders GROUP BY 2
  UNION ALL SELECT 'store_order_lines', item_id, count(*) FROM store_order_lines GROUP BY 2)
SELECT table_name, row_key, rule, CAST(count(*) AS BIGINT) AS rows FROM tagged GROUP BY ALL
UNION ALL
SELECT table_name, row_key, 'primary_key', CAST(rows AS BIGINT) FROM pk WHERE row_key IS NULL OR rows > 1
"""


def _references(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, DataFrame, str, str]]:
    """(child table, child, child column, parent, parent column, reference name)."""
    return [
        ("store_orders", tables["store_orders"], "customer_id", tables["store_customers"], "customer_id", "customer"),
        ("store_order_lines", tables["store_order_lines"], "order_id", tables["store_orders"], "order_id", "order"),
        ("store_order_lines", tables["store_order_lines"], "product_id", tables["store_products"], "product_id",
         "product"),
    ]


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row whose non-NULL reference has no parent row."""
    parts = []
    for child_name, child, col, parent, pcol, ref in _references(tables):
        parents = parent.select(F.col(pcol).alias(col)).distinct()
        orphans = child.filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        parts.append(orphans.select(F.lit(child_name).alias("table_name"),
                                    F.col(KEYS[child_name]).cast("bigint").alias("row_key"),
                                    F.lit(ref).alias("reference"), F.col(col).cast("bigint").alias("missing_key")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'store_orders' AS table_name, order_id AS row_key, 'customer' AS reference, customer_id AS missing_key
FROM store_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'store_order_lines', item_id, 'order', order_id FROM store_order_lines l WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'store_order_lines', item_id, 'product', product_id FROM store_order_lines l WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_products p WHERE p.product_id = l.product_id)
"""


def foreign_key_violations_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return foreign_key_violations({n: t[n] for n in KEYS})


def batch_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per load batch: rows, and rows breaking key, value and reference rules.

    Keys are judged over all rows of all batches. Each row is tagged once with
    three flags, then rows are summed per batch (no per-row join back).
    """
    orders, lines = tables["store_orders"], tables["store_order_lines"]

    def key_flag(df: DataFrame, key: str) -> DataFrame:
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).select(key)
        return (df.join(dup.withColumn("__dup", F.lit(True)), key, "left")
                .withColumn("__key_break", F.col(key).isNull() | F.coalesce(F.col("__dup"), F.lit(False))))

    def any_false(rules: dict[str, Column]) -> Column:
        out = F.lit(False)
        for ok in rules.values():
            out = out | ~F.coalesce(ok, F.lit(True))
        return out

    customers = tables["store_customers"].select("customer_id").distinct().withColumn("__has_c", F.lit(True))
    order_ids = orders.select("order_id").distinct().withColumn("__has_o", F.lit(True))
    product_ids = tables["store_products"].select("product_id").distinct().withColumn("__has_p", F.lit(True))

    o = (key_flag(orders, "order_id").join(customers, "customer_id", "left")
         .select("batch_no", F.lit(1).alias("order_rows"), F.lit(0).alias("line_rows"), "__key_break",
                 any_false(check_rules("store_orders")).alias("__check_break"),
                 (F.col("customer_id").isNotNull() & F.col("__has_c").isNull()).alias("__ref_break")))
    lf = (key_flag(lines, "item_id").join(order_ids, "order_id", "left").join(product_ids, "product_id", "left"))
    ln = lf.select("batch_no", F.lit(0).alias("order_rows"), F.lit(1).alias("line_rows"), "__key_break",
                   any_false(check_rules("store_order_lines")).alias("__check_break"),
                   ((F.col("order_id").isNotNull() & F.col("__has_o").isNull())
                    | (F.col("product_id").isNotNull() & F.col("__has_p").isNull())).alias("__ref_break"))
    rows = o.unionByName(ln)
    per = rows.groupBy("batch_no").agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"), F.sum("line_rows").cast("bigint").alias("line_rows"),
        F.count_if("__key_break").alias("key_breaks"), F.count_if("__check_break").alias("check_breaks"),
        F.count_if("__ref_break").alias("reference_breaks"))
    clean = (F.col("key_breaks") == 0) & (F.col("check_breaks") == 0) & (F.col("reference_breaks") == 0)
    return per.select(F.col("batch_no").cast("int"), "order_rows", "line_rows", "key_breaks", "check_breaks",
                      "reference_breaks", clean.alias("clean"))


BATCH_VALIDATION_REPORT_SQL = """
WITH od AS (SELECT order_id FROM store_orders GROUP BY 1 HAVING count(*) > 1),
ld AS (SELECT item_id FROM store_order_lines GROUP BY 1 HAVING count(*) > 1),
o AS (
  SELECT batch_no, 1 AS order_rows, 0 AS line_rows,
         order_id IS NULL OR order_id IN (SELECT order_id FROM od) AS kb,
         coalesce(total_amount < 0, false) OR coalesce(status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'), false) AS cb,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customers WHERE customer_id IS NOT NULL) AS rb
  FROM store_orders),
l AS (
  SELECT batch_no, 0, 1,
         item_id IS NULL OR item_id IN (SELECT item_id FROM ld),
         coalesce(quantity <= 0, false) OR coalesce(unit_price <= 0, false) OR coalesce(NOT (discount_pct BETWEEN 0 AND 100), false),
         (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL))
         OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM store_products WHERE product_id IS NOT NULL))
  FROM store_order_lines)
SELECT CAST(batch_no AS INT) AS batch_no, CAST(sum(order_rows) AS BIGINT) AS order_rows,
       CAST(sum(line_rows) AS BIGINT) AS line_rows,
       CAST(count(*) FILTER (WHERE kb) AS BIGINT) AS key_breaks,
       CAST(count(*) FILTER (WHERE cb) AS BIGINT) AS check_breaks,
       CAST(count(*) FILTER (WHERE rb) AS BIGINT) AS reference_breaks,
       count(*) FILTER (WHERE kb OR cb OR rb) = 0 AS clean
FROM (SELECT * FROM o UNION ALL SELECT * FROM l) GROUP BY batch_no
"""


def batch_validation_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batch_validation_report({n: t[n] for n in KEYS})


# ---------------------------------------------------------------------------
# Stock and batch loads

def decrement_stock(products: DataFrame, lines: DataFrame, batch_no: int = DEFAULT_BATCH) -> DataFrame:
    """Each product's stock lowered by the quantity bought in batch ``batch_no``.

    Lines are summed per product first, so the join is one row per product.
    No rule is checked here, so stock may go negative.
    """
    bought = (lines.filter(F.col("batch_no") == batch_no).groupBy("product_id")
              .agg(F.sum("quantity").alias("__bought")))
    return (products.join(bought, "product_id", "left")
            .select("product_id",
                    (F.col("stock_qty") - F.coalesce(F.col("__bought"), F.lit(0))).cast("int").alias("stock_qty")))


DECREMENT_STOCK_SQL = """
SELECT p.product_id, CAST(p.stock_qty - coalesce(b.q, 0) AS INT) AS stock_qty
FROM store_products p LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM store_order_lines WHERE batch_no = 1
                                 GROUP BY 1) b ON p.product_id = b.product_id
"""


def decrement_stock_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return decrement_stock(t.store_products, t.store_order_lines)


def batch_breaks(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                 batch_no: int) -> tuple[DataFrame, DataFrame]:
    """Batch order rows and line rows, each with ``__broken`` (breaks at least one rule).

    Existing data is everything of an earlier batch. Rules: ids repeated within
    existing plus batch rows; unknown customer, order or product; quantity and
    price above 0; discount 0-100 (NULL as 0); total at least 0; status in the
    list (NULL as Pending); and product stock that the batch would drive below 0.
    """
    o_all = orders.filter(F.col("batch_no") <= batch_no)
    l_all = lines.filter(F.col("batch_no") <= batch_no)
    o_dup = o_all.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select(
        "order_id", F.lit(True).alias("__dup"))
    l_dup = l_all.groupBy("item_id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select(
        "item_id", F.lit(True).alias("__dup"))
    known_c = customers.select("customer_id").distinct().withColumn("__kc", F.lit(True))
    known_o = o_all.select("order_id").distinct().withColumn("__ko", F.lit(True))
    bought = (l_all.filter(F.col("batch_no") == batch_no).groupBy("product_id")
              .agg(F.sum("quantity").alias("__bought")))
    stock = (products.select("product_id", "stock_qty").withColumn("__kp", F.lit(True))
             .join(bought, "product_id", "left")
             .withColumn("__short", (F.col("stock_qty") - F.coalesce(F.col("__bought"), F.lit(0))) < 0))
    status = F.coalesce(F.col("status"), F.lit("Pending"))
    b_orders = (orders.filter(F.col("batch_no") == batch_no)
                .join(o_dup, "order_id", "left").join(known_c, "customer_id", "left")
                .withColumn("__broken",
                            F.col("order_id").isNull() | F.col("__dup").isNotNull() | F.col("__kc").isNull()
                            | ~F.coalesce(F.col("total_amount") >= 0, F.lit(False))
                            | ~status.isin(*ORDER_STATUSES)))
    disc = F.coalesce(F.col("discount_pct"), F.lit(0))
    b_lines = (lines.filter(F.col("batch_no") == batch_no)
               .join(l_dup, "item_id", "left").join(known_o, "order_id", "left")
               .join(stock.select("product_id", "__kp", "__short"), "product_id", "left")
               .withColumn("__broken",
                           F.col("item_id").isNull() | F.col("__dup").isNotNull() | F.col("__ko").isNull()
                           | F.col("__kp").isNull() | F.coalesce(F.col("__short"), F.lit(False))
                           | ~F.coalesce(F.col("quantity") > 0, F.lit(False))
                           | ~F.coalesce(F.col("unit_price") > 0, F.lit(False))
                           | ~disc.between(0, 100)))
    return b_orders, b_lines


def open_store(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, store: PublishedTables) -> None:
    """Start a store with the rows at hand, as its first change."""
    change = store.change()
    for name, rows in {"orders": orders, "order_lines": lines, "customers": customers, "products": products}.items():
        change.replace(name, rows)
    change.commit()


def append_order_batch(orders: DataFrame, lines: DataFrame, batch_no: int, store: PublishedTables) -> DataFrame:
    """Add the orders and lines of batch ``batch_no`` to a store, if every row passes.

    Returns one row ``batch_no, accepted, orders_added, lines_added, violations``. An accepted batch writes
    only its own rows and the lowered stock. All three tables show it at once; until then, and after a stop
    halfway, readers see the state before. A rejected batch writes nothing.
    """
    new_orders, new_lines = (rows.filter(F.col("batch_no") == batch_no) for rows in (orders, lines))
    products = store.read("products")
    # What the store holds came before the batch, even if it bears the same number.
    held = [store.read(name).withColumn("batch_no", F.least("batch_no", F.lit(batch_no - 1))) for name in ("orders", "order_lines")]
    b_orders, b_lines = batch_breaks(held[0].unionByName(new_orders), held[1].unionByName(new_lines), store.read("customers"), products, batch_no)
    l_stats = b_lines.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.count_if("__broken").alias("bad"))).scalar()
    stats = b_orders.agg(F.count(F.lit(1)).alias("o_rows"), F.count_if("__broken").alias("o_bad")).select(
        "o_rows", "o_bad", l_stats["rows"].alias("l_rows"), l_stats["bad"].alias("l_bad"))
    accepted = (F.col("o_bad") + F.col("l_bad")) == 0
    result = stats.select(F.lit(batch_no).cast("int").alias("batch_no"), accepted.alias("accepted"),
                          F.when(accepted, F.col("o_rows")).otherwise(0).cast("bigint").alias("orders_added"),
                          F.when(accepted, F.col("l_rows")).otherwise(0).cast("bigint").alias("lines_added"),
                          (F.col("o_bad") + F.col("l_bad")).cast("bigint").alias("violations"))
    row = result.first()
    if row["accepted"]:
        change = store.change()
        change.append("orders", new_orders)
        change.append("order_lines", new_lines)
        stocked = products.drop("stock_qty").join(decrement_stock(products, new_lines, batch_no), "product_id")
        change.replace("products", stocked.select(*products.columns))
        change.commit()
    return result.sparkSession.createDataFrame([row], result.schema)


def append_order_batch_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open a store with the rows of earlier batches, then add the next batch."""
    t = Tables(spark, base_dir)
    store = PublishedTables(spark, new_work_dir(spark, "store_append_order_batch"))
    earlier = F.col("batch_no") < DEFAULT_BATCH
    open_store(t.store_orders.filter(earlier), t.store_order_lines.filter(earlier), t.store_customers, t.store_products, store)
    return append_order_batch(t.store_orders, t.store_order_lines, DEFAULT_BATCH, store)


APPEND_ORDER_BATCH_SQL = """
WITH o_all AS (SELECT * FROM store_orders WHERE batch_no <= 1),
l_all AS (SELECT * FROM store_order_lines WHERE batch_no <= 1),
bought AS (SELECT product_id, sum(quantity) AS q FROM l_all WHERE batch_no = 1 GROUP BY 1),
short AS (SELECT p.product_id FROM store_products p LEFT JOIN bought b ON p.product_id = b.product_id
          WHERE p.stock_qty - coalesce(b.q, 0) < 0),
bo AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL
           OR order_id IN (SELECT order_id FROM o_all GROUP BY 1 HAVING count(*) > 1)
           OR customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM store_customers WHERE customer_id IS NOT NULL)
           OR NOT coalesce(total_amount >= 0, false)
           OR coalesce(status, 'Pending') NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')) AS bad
  FROM store_orders WHERE batch_no = 1),
bl AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE item_id IS NULL
           OR item_id IN (SELECT item_id FROM l_all GROUP BY 1 HAVING count(*) > 1)
           OR order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o_all WHERE order_id IS NOT NULL)
           OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM store_products WHERE product_id IS NOT NULL)
           OR product_id IN (SELECT product_id FROM short)
           OR NOT coalesce(quantity > 0, false) OR NOT coalesce(unit_price > 0, false)
           OR NOT (coalesce(discount_pct, 0) BETWEEN 0 AND 100)) AS bad
  FROM store_order_lines WHERE batch_no = 1)
SELECT CAST(1 AS INT) AS batch_no, bo.bad + bl.bad = 0 AS accepted,
       CAST(CASE WHEN bo.bad + bl.bad = 0 THEN bo.n ELSE 0 END AS BIGINT) AS orders_added,
       CAST(CASE WHEN bo.bad + bl.bad = 0 THEN bl.n ELSE 0 END AS BIGINT) AS lines_added,
       CAST(bo.bad + bl.bad AS BIGINT) AS violations
FROM bo CROSS JOIN bl
"""
