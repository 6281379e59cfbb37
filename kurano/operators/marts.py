"""Customer, product, order and daily marts.

Pattern throughout: aggregate the large child table by the join key first
(partial aggregation on the map side, so a hot customer or product costs one
row per task), then join the small aggregate to its parent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurano.functions import band
from kurano.operators import ranking
from kurano.session import cut_lineage

CLOSED_STATUSES = ["cancelled", "refunded"]
FOOD_PREFIX = "FOD-"
DRINK_PREFIX = "BEV-"


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def order_category_counts(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """All lines of each order, and those whose product SKU is food or drink."""
    sku = products.select("product_id", "sku")
    per_order = (
        lines.select("order_id", "product_id")
        .join(sku, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("sku").startswith(FOOD_PREFIX)).alias("food_line_count"),
            F.count_if(F.col("sku").startswith(DRINK_PREFIX)).alias("drink_line_count"),
        )
    )
    return orders.select("order_id", "customer_id", "order_date").join(per_order, "order_id", "left").select(
        "order_id", "customer_id", "order_date", _zero("line_count", "bigint"), _zero("food_line_count", "bigint"),
        _zero("drink_line_count", "bigint"),
    )


def customer_order_totals(shoppers: DataFrame, orders: DataFrame, category_counts: DataFrame) -> DataFrame:
    per_customer = (
        orders.select("order_id", "customer_id", "order_date", "total_amount")
        .join(category_counts.select("order_id", "food_line_count", "drink_line_count"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spend"),
            F.sum("food_line_count").alias("food_line_count"),
            F.sum("drink_line_count").alias("drink_line_count"),
        )
    )
    return shoppers.select("customer_id", "customer_name").join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_name", "first_order_date", "last_order_date", _zero("order_count", "bigint"),
        _zero("total_spend", "decimal(22,2)"), _zero("food_line_count", "bigint"),
        _zero("drink_line_count", "bigint"),
    )


def order_basket_summary(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """List-price basket value and food/drink composition per order, and each
    customer's order sequence number (skew-safe numbering)."""
    p = products.select("product_id", "sku", "unit_price")
    per_order = (
        lines.select("order_id", "product_id")
        .join(p, "product_id", "inner")
        .groupBy("order_id")
        .agg(
            F.sum("unit_price").alias("order_cost"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("sku").startswith(FOOD_PREFIX)).alias("food_count"),
            F.count_if(F.col("sku").startswith(DRINK_PREFIX)).alias("drink_count"),
        )
    )
    numbered = ranking.sequence_number(
        orders.select("order_id", "customer_id", "created_at"),
        [F.col("created_at").asc_nulls_first(), F.col("order_id").asc()],
        ["customer_id"],
        "customer_order_number",
    )
    j = numbered.join(per_order, "order_id", "left")
    return j.select(
        "order_id", "customer_id", "created_at", F.col("order_cost").cast("decimal(20,2)").alias("order_cost"),
        "line_count", "food_count", "drink_count", (F.col("food_count") > 0).alias("is_food_order"),
        (F.col("drink_count") > 0).alias("is_drink_order"),
        F.col("customer_order_number").cast("int").alias("customer_order_number"),
    )


def products_bought_together(baskets: DataFrame, part: int = 100) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance.

    ``baskets`` has order_id and product_id; a product counts once per order. Every pair counts,
    however rare. An order's pairs are made in tasks of ``part`` products each, so
    an order of thousands of products does not fall to one task. Pairs are summed in every task
    before they are shuffled."""
    held = cut_lineage(baskets.select("order_id", "product_id").where("product_id IS NOT NULL").distinct())
    parts = F.ceil(F.count("*") / part).cast("int").alias("parts")
    sized = held.join(held.groupBy("order_id").agg(parts), "order_id")
    own = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part")
    a = sized.select("order_id", F.col("product_id").alias("product_a"), own)
    b = sized.select("order_id", F.col("product_id").alias("product_b"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, ["order_id", "part"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count("*").alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("_total"))
    of = {side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
          for side in "ab"}
    together = F.col("orders_together").cast("double")
    return pairs.join(of["a"], "product_a").join(of["b"], "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_a_to_b"),
        (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def customer_lifetime(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min("created_at").alias("first_ordered_at"),
        F.max("created_at").alias("last_ordered_at"),
        F.sum("subtotal").alias("lifetime_subtotal"),
        F.sum("tax_amount").alias("lifetime_tax"),
        F.sum("total_amount").alias("lifetime_spend"),
    )
    j = shoppers.select("customer_id", "customer_name").join(per_customer, "customer_id", "left")
    return j.select(
        "customer_id", "customer_name", "order_count", "first_ordered_at", "last_ordered_at", "lifetime_subtotal",
        "lifetime_tax", "lifetime_spend",
        F.when(F.col("order_count") > 1, "returning").otherwise("new").alias("customer_type"),
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly cancelled or refunded; unknown counts as open."""
    status = F.col("order_status")
    return orders.filter(status.isNull() | ~status.isin(CLOSED_STATUSES))


def customer_net_value(shoppers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order totals without cancelled or refunded orders, and lifetime value from
    completed payments; the two are aggregated separately so payments never
    multiply orders."""
    kept = open_orders(orders).select("order_id", "customer_id", "order_date", "total_amount")
    per_customer = kept.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("_total"),
    )
    paid = (
        payments.filter(F.col("payment_status") == "completed")
        .groupBy("order_id")
        .agg(F.sum("payment_amount").alias("_paid"))
        .join(kept.select("order_id", "customer_id"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("_paid").alias("_ltv"))
    )
    j = shoppers.select("customer_id").join(per_customer, "customer_id", "left").join(paid, "customer_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    return j.select(
        "customer_id", "first_order_date", "last_order_date", _zero("total_orders", "bigint"),
        total.cast("decimal(15,2)").alias("total_amount"),
        F.coalesce(F.round(F.col("_total") / F.col("total_orders"), 2), F.lit(0)).cast("decimal(15,2)").alias(
            "avg_order_value"),
        F.coalesce(F.col("_ltv"), F.lit(0)).cast("decimal(15,2)").alias("lifetime_value"),
    )


def product_profit(products: DataFrame, categories: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue, distinct orders and profit at current cost per product.

    Profit is sum((price - cost) * qty) = sum(price * qty) - cost * sum(qty),
    so lines are aggregated per product before the (small) product table is
    joined; the large line table is never joined to products.
    """
    kept_ids = open_orders(orders).select("order_id")
    sold = lines.join(kept_ids, "order_id", "left_semi")
    per_product = sold.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("unit_price") * F.col("quantity").cast("decimal(10,0)")).alias("_gross"),
    )
    cats = categories.select("category_id", "category_name")
    j = products.select("product_id", "product_name", "category_id", "cost").join(
        per_product, "product_id", "left").join(cats, "category_id", "left")
    profit = F.when(F.col("cost").isNull(), F.lit(0)).otherwise(
        F.col("_gross") - F.col("cost") * F.col("units_sold").cast("decimal(20,0)"))
    return j.select(
        "product_id", "product_name", "category_name", _zero("units_sold", "bigint"),
        _zero("revenue", "decimal(22,2)"), _zero("order_count", "bigint"),
        F.coalesce(profit, F.lit(0)).cast("decimal(22,2)").alias("profit"),
    )


def order_payment_state(orders: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    latest_key = F.struct(
        F.col("payment_date").isNotNull(), F.coalesce("payment_date", F.lit("0001-01-01").cast("date")),
        F.col("payment_id"),
    )
    pay = payments.groupBy("order_id").agg(
        F.bool_or(status == "completed").alias("_c"),
        F.bool_or(status == "failed").alias("_f"),
        F.bool_or(status == "refunded").alias("_r"),
        F.bool_or(status == "pending").alias("_p"),
        F.max_by("payment_method", latest_key).alias("latest_payment_method"),
        F.max("payment_date").alias("latest_payment_date"),
        F.count("*").alias("payment_count"),
    )
    ln = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))
    j = orders.select("order_id").join(pay, "order_id", "left").join(ln, "order_id", "left")
    state = (
        F.when(F.col("_c"), "completed").when(F.col("_f"), "failed").when(F.col("_r"), "refunded")
        .when(F.col("_p"), "pending")
    )
    return j.select(
        "order_id", state.alias("payment_status"), "latest_payment_method", "latest_payment_date",
        _zero("payment_count", "bigint"), _zero("line_count", "bigint"), _zero("total_quantity", "bigint"),
    )


def daily_sales(facts: DataFrame, item_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per day with fact orders: order, customer and product counts, amount
    totals and calendar attributes. Each grain is aggregated on its own, then
    joined on the date. ``facts`` has one row per order."""
    per_day = facts.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("total_amount").alias("total_sales"),
        F.sum("subtotal").alias("subtotal_sum"),
        F.sum("tax_amount").alias("tax_sum"),
        F.sum("shipping_fee").alias("shipping_sum"),
    )
    per_day_items = item_facts.groupBy("order_date").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum("line_total").alias("line_sales"),
    )
    cal = calendar.select(F.col("date_day").alias("order_date"), "day_of_week", "is_weekend")
    j = per_day.join(per_day_items, "order_date", "left").join(cal, "order_date", "left")
    return j.select(
        "order_date", "order_count", "customer_count", _zero("product_count", "bigint"), "total_sales",
        F.round(F.col("total_sales") / F.col("order_count"), 2).cast("decimal(22,2)").alias("avg_order_value"),
        "subtotal_sum", "tax_sum", "shipping_sum", _zero("units_sold", "bigint"),
        _zero("line_sales", "decimal(22,2)"), "day_of_week", "is_weekend",
    )


def sales_trend(daily: DataFrame) -> DataFrame:
    """Previous observed day's sales, change and 7- and 30-row means.

    The window has no partition, but it runs over one row per day, which is
    bounded by the calendar rather than by the data.
    """
    w = Window.orderBy("order_date")
    return daily.select(
        "order_date", "total_sales",
        F.lag("total_sales").over(w).alias("prev_sales"),
        (F.col("total_sales") - F.lag("total_sales").over(w)).alias("sales_change"),
        F.avg(F.col("total_sales").cast("double")).over(w.rowsBetween(-6, 0)).alias("ma7"),
        F.avg(F.col("total_sales").cast("double")).over(w.rowsBetween(-29, 0)).alias("ma30"),
    )


def sales_trend_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day, zero-filled, with 7- and 30-calendar-day means."""
    d = calendar.select(F.col("date_day").alias("date")).join(
        daily.select(F.col("order_date").alias("date"), "total_sales"), "date", "left")
    sales = F.coalesce(F.col("total_sales"), F.lit(0).cast("decimal(22,2)"))
    w = Window.orderBy(F.unix_date("date"))
    return d.select(
        "date", sales.alias("total_sales"),
        F.avg(sales.cast("double")).over(w.rangeBetween(-6, 0)).alias("ma7_calendar"),
        F.avg(sales.cast("double")).over(w.rangeBetween(-29, 0)).alias("ma30_calendar"),
    )


def product_sales_lifecycle(valid_products: DataFrame, item_facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per valid product: sales measures, lifecycle stage, ranks and ABC class.
    Ranks are computed without a single-task window."""
    # by order first: orders are then counted as rows, and only customers are counted distinct
    per_order = item_facts.groupBy("product_id", "order_id").agg(
        F.max("customer_id").alias("customer_id"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("line_total").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units_sold"),
        F.sum("sales").alias("sales"),
        F.min("first").alias("first_sale_date"),
        F.max("last").alias("last_sale_date"),
    )
    base = valid_products.select("product_id").join(per_product, "product_id", "left").select(
        "product_id", _zero("order_count", "bigint"), _zero("customer_count", "bigint"),
        _zero("units_sold", "bigint"), _zero("sales", "decimal(22,2)"), "first_sale_date", "last_sale_date",
        F.datediff(_date(as_of), F.col("last_sale_date")).cast("int").alias("days_since_last_sale"),
    )
    days = F.col("days_since_last_sale")
    base = base.withColumn(
        "lifecycle",
        F.when(days <= 30, "Active").when(days <= 90, "Declining").when(days <= 180, "At Risk").otherwise("Inactive"),
    )
    key = F.col("product_id").asc()
    # One ascending numbering by (sales, id) gives the sales rank, both
    # percent ranks and the ABC class: with r the first row number of a sales
    # value, c its number of rows and n all rows, (r - 1) products sell less
    # and (n - r - c + 1) sell more.
    ranked = ranking.sequence_number(base, [F.col("sales").asc(), key], name="_rn")
    ties = ranked.groupBy(F.col("sales").alias("_s")).agg(F.min("_rn").alias("_r"), F.count("*").alias("_c"))
    ranked = ranked.join(ties, F.col("sales") == F.col("_s"), "inner").drop("_s")
    total = ranked.agg(F.count("*").alias("_n"))
    ranked = ranked.crossJoin(F.broadcast(total))
    more = F.col("_n") - F.col("_r") - F.col("_c") + 1
    denom = (F.col("_n") - 1).cast("double")
    ranked = ranked.withColumns({
        "sales_rank": (more + (F.col("_rn") - F.col("_r")) + 1).cast("int"),
        "sales_percent_rank": F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_r") - 1) / denom),
        "_desc_rank": F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(more / denom),
    })
    ranked = ranking.sequence_number(ranked, [F.col("units_sold").desc(), key], name="units_rank")
    ranked = ranking.sequence_number(ranked, [F.col("customer_count").desc(), key], name="customer_rank")
    abc = band(F.col("_desc_rank"), [("<=", 0.2, "A"), ("<=", 0.5, "B")], "C")
    return ranked.select(
        "product_id", "order_count", "customer_count", "units_sold", "sales", "first_sale_date", "last_sale_date",
        "days_since_last_sale", "lifecycle", "sales_rank",
        F.col("units_rank").cast("int").alias("units_rank"), F.col("customer_rank").cast("int").alias("customer_rank"),
        "sales_percent_rank",
        abc.alias("abc_class"),
    )


def _score(value: Column, op: str, bounds: list[float]) -> Column:
    expr = band(value, [(op, b, str(5 - i)) for i, b in enumerate(bounds)], "1")
    return expr.cast("int")


def rfm_segments(current_customers: DataFrame, facts: DataFrame, as_of: dt.date,
                 high_value: float = 100000) -> DataFrame:
    per_customer = facts.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_spend"),
        F.max("order_date").alias("last_order_date"),
    )
    j = current_customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", _zero("order_count", "bigint"), _zero("total_spend", "decimal(22,2)"), "last_order_date",
        F.datediff(_date(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
    )
    r = _score(F.col("recency_days"), "<=", [30, 60, 90, 180])
    f = _score(F.col("order_count"), ">=", [10, 5, 3, 2])
    m = _score(F.col("total_spend"), ">=", [100000, 50000, 20000, 10000])
    j = j.withColumns({"r_score": r, "f_score": f, "m_score": m})
    R, Fq, M = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((R >= 4) & (Fq >= 4) & (M >= 4), "Champions")
        .when((R >= 3) & (Fq >= 3) & (M >= 3), "Loyal Customers")
        .when((R >= 4) & (Fq <= 2), "New Customers")
        .when((R <= 2) & (Fq >= 3), "At Risk")
        .when((R <= 2) & (Fq <= 2), "Lost Customers")
        .otherwise("Potential Loyalists")
    )
    value = band(F.col("total_spend"), [(">=", high_value, "High Value"), (">=", high_value / 2, "Medium Value")],
                 "Low Value")
    return j.select(
        "customer_id", "order_count", "total_spend", "last_order_date", "recency_days", "r_score", "f_score",
        "m_score", F.concat_ws("", R.cast("string"), Fq.cast("string"), M.cast("string")).alias("rfm_code"),
        segment.alias("segment"), value.alias("value_segment"),
    )


def dedupe_latest(df: DataFrame, keys: list[str], updated_at: str, id_col: str, keep: list[str]) -> DataFrame:
    """One row per business key: newest ``updated_at``, then lowest id.

    An aggregate (``max_by``) rather than a window, so even a key holding a
    large share of rows is combined partially before the shuffle.
    """
    pick = F.struct(F.col(updated_at), -F.col(id_col))
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), pick).alias("_row"), F.count("*").alias("group_size")
    ).select("_row.*", "group_size")


def rfm_quintiles(orders: DataFrame, customer: str = "customer_id", ts: str = "ordered_at",
                  amount: str = "order_total") -> DataFrame:
    """Recency, frequency and monetary quintiles over all customers, with
    tiles of sizes differing by at most one and ties broken by the key."""
    latest_all = orders.agg(F.to_date(F.max(ts)).alias("_latest"))
    per_customer = orders.groupBy(customer).agg(
        F.to_date(F.max(ts)).alias("_last"), F.count("*").alias("frequency"), F.sum(amount).alias("monetary"))
    base = per_customer.crossJoin(F.broadcast(latest_all)).select(
        customer, F.datediff("_latest", "_last").cast("int").alias("recency"), "frequency", "monetary")
    key = F.col(customer).asc()
    scored = ranking.ntile(base, [F.col("recency").desc(), key], 5, "r_score")
    scored = ranking.ntile(scored, [F.col("frequency").asc(), key], 5, "f_score")
    scored = ranking.ntile(scored, [F.col("monetary").asc(), key], 5, "m_score")
    return scored.select(customer, "recency", "frequency", "monetary", "r_score", "f_score", "m_score")


def category_monthly_sales(star_lines: DataFrame) -> DataFrame:
    """Per product category and month: line revenue, units and distinct
    orders, from the line-grain current-state star."""
    month = F.trunc("order_date", "month")
    return star_lines.groupBy("category_name", month.alias("month")).agg(
        F.sum("line_total").alias("item_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("items_sold"),
        F.count_distinct("order_id").alias("order_count"),
    )


def supplier_performance(flat_products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier: catalog size, units, revenue and distinct orders over
    open orders. Lines are aggregated per product first, so the large line
    table never meets the supplier table."""
    kept = lines.join(open_orders(orders).select("order_id"), "order_id", "left_semi")
    per_product = kept.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("_u"), F.sum("line_total").alias("_r"))
    per_supplier_orders = kept.join(flat_products.select("product_id", "supplier_id"), "product_id", "inner").groupBy(
        "supplier_id").agg(F.count_distinct("order_id").alias("order_count"))
    p = flat_products.select("product_id", "supplier_id", "supplier_name").join(per_product, "product_id", "left")
    agg = p.groupBy("supplier_id", "supplier_name").agg(
        F.count("*").alias("product_count"),
        F.coalesce(F.sum("_u"), F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce(F.sum("_r"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"))
    return agg.join(per_supplier_orders, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "product_count", "units_sold", "revenue",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"))


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: days between consecutive order
    dates (ordered by order time, then id) as mean, shortest and longest.

    Consecutive orders are paired by a skew-safe sequence number and an
    equi-join on (customer, number), so a customer holding a large share of
    orders is spread over many tasks; the statistics combine partially.
    """
    numbered = ranking.sequence_number(
        orders.select("order_id", "customer_id", "order_date", "created_at"),
        [F.col("created_at").asc_nulls_first(), F.col("order_id").asc()], ["customer_id"], "n")
    prev = numbered.select("customer_id", (F.col("n") + 1).alias("n"), F.col("order_date").alias("_prev_date"))
    gaps = numbered.join(prev, ["customer_id", "n"], "inner").select(
        "customer_id", F.datediff("order_date", "_prev_date").alias("gap"), "order_date")
    return gaps.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("order_count"),
        F.avg("gap").alias("mean_interval_days"),
        F.min("gap").cast("int").alias("min_interval_days"),
        F.max("gap").cast("int").alias("max_interval_days"),
        F.max("order_date").alias("last_order_date"),
    )
