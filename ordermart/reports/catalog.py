"""Category, product and seller performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import period_start
from ordermart.functions.money import coalesce_zero, safe_divide, sum_or_zero
from ordermart.functions.orders import SHIPPED_AT, PURCHASED_AT, is_delivered
from ordermart.models.intermediate import CATEGORY, ENGLISH_CATEGORY
from ordermart.operators.frames import sum_by_key, skew_safe_join
from ordermart.scratch import materialize


def category_comparison(categories: DataFrame, top: int | None = None) -> DataFrame:
    """Rank categories by revenue, volume and price, optionally keeping only the `top` N by revenue.

    An unpartitioned window is safe because the mart has at most two more rows than the translation table.
    """

    def rank_by(measure: str) -> Column:
        return F.row_number().over(
            Window.orderBy(
                F.desc_nulls_last(measure), F.asc_nulls_last(ENGLISH_CATEGORY)
            )
        )

    revenue = F.col("total_product_revenue")
    ranked = categories.select(
        ENGLISH_CATEGORY,
        revenue,
        "item_count",
        "average_item_price",
        "total_freight_value",
        rank_by("total_product_revenue").alias("revenue_rank"),
        rank_by("item_count").alias("volume_rank"),
        rank_by("average_item_price").alias("price_rank"),
        safe_divide(revenue, F.sum(revenue).over(Window.partitionBy())).alias(
            "revenue_share"
        ),
        safe_divide(F.col("total_freight_value"), F.col("item_count")).alias(
            "freight_per_item"
        ),
    )
    return ranked if top is None else ranked.filter(F.col("revenue_rank") <= top)


def top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, per_category: int = 10
) -> DataFrame:
    """Return each category's top products by delivered revenue, with their share of category revenue."""
    product_sales = materialize(
        items.join(orders.filter(is_delivered()), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            sum_or_zero("price").alias("product_revenue"),
        )
        .join(products.select("product_id", CATEGORY), "product_id")
    )
    # Filtering on the rank immediately lets each task shuffle only its local top N per category.
    rank_window = Window.partitionBy(CATEGORY).orderBy(
        F.desc("product_revenue"), "product_id"
    )
    top_ranked = product_sales.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    ).filter(F.col("revenue_rank") <= per_category)
    category_totals = product_sales.groupBy(F.col(CATEGORY).alias("category")).agg(
        F.sum("product_revenue").alias("category_revenue")
    )
    return top_ranked.join(
        category_totals, F.col(CATEGORY).eqNullSafe(F.col("category"))
    ).select(
        "product_id",
        CATEGORY,
        "revenue_rank",
        "item_count",
        "product_revenue",
        safe_divide(F.col("product_revenue"), F.col("category_revenue")).alias(
            "category_share"
        ),
    )


def seller_performance(
    sellers: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build a scorecard for every seller from its delivered items. `orders` must include review columns.

    A multi-seller order counts once toward each seller's late order count and review score.
    """
    delivered_items = skew_safe_join(
        items, orders.filter(is_delivered()), "order_id", "inner"
    )
    item_aggs = {
        "item_count": F.count("*"),
        "product_revenue": F.sum("price"),
        "late_handover_count": F.count_if(
            F.col(SHIPPED_AT) > F.col("shipping_limit_date")
        ),
        "is_late": F.max("is_late_delivery"),
        "score": F.max("average_review_score"),
    }
    # Grouping sets aggregate by (seller, order) and (seller, product) in a single pass.
    grouped = delivered_items.groupingSets(
        [("seller_id", "order_id"), ("seller_id", "product_id")],
        "seller_id",
        "order_id",
        "product_id",
    ).agg(*[agg_expr.alias(name) for name, agg_expr in item_aggs.items()])

    def order_level_col(column: str) -> Column:
        return F.when(F.col("order_id").isNotNull(), F.col(column))

    seller_metrics = grouped.groupBy("seller_id").agg(
        F.sum(order_level_col("item_count")).alias("item_count"),
        F.count("order_id").alias("order_count"),
        F.count("product_id").alias("product_count"),
        sum_or_zero(order_level_col("product_revenue")).alias("product_revenue"),
        F.sum(order_level_col("late_handover_count")).alias("late_handover_count"),
        F.count_if(order_level_col("is_late")).alias("late_order_count"),
        F.avg(order_level_col("score")).alias("average_review_score"),
    )
    zero_fill_cols = [
        name
        for name in seller_metrics.columns
        if name not in ("seller_id", "average_review_score")
    ]
    scorecards = sellers.select("seller_id", "seller_state").join(
        seller_metrics, "seller_id", "left"
    )
    return scorecards.withColumns(
        {name: coalesce_zero(name) for name in zero_fill_cols}
    )


def revenue_bridge(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's month-over-month change in delivered revenue.

    Products sold in only one of the two months count as gained or lost revenue. For the others, the volume
    effect is the change in units at the previous month's average price, and the residual is the price effect.
    """
    order_months = (
        orders.filter(is_delivered())
        .select("order_id", period_start("month", PURCHASED_AT).alias("month"))
        .dropna()
    )
    monthly_sales = materialize(
        skew_safe_join(
            items.filter("price IS NOT NULL"), order_months, "order_id", "inner"
        )
        .groupBy("product_id", "month")
        .agg(F.count("*").alias("units"), sum_or_zero("price").alias("revenue"))
    )
    previous_sales = monthly_sales.filter(
        F.col("month") < monthly_sales.agg(F.max("month")).scalar()
    ).selectExpr(
        "product_id",
        "add_months(month, 1) AS month",
        "units AS previous_units",
        "revenue AS previous_revenue",
    )
    month_over_month = sum_by_key(
        [
            monthly_sales.filter(
                F.col("month") > monthly_sales.agg(F.min("month")).scalar()
            ),
            previous_sales,
        ],
        "product_id",
        "month",
    )
    # Round with integer division, since decimal division would round twice.
    numerator_sql = "(CAST(units - previous_units AS decimal(13,0)) * CAST(previous_revenue * 100 AS decimal(22,0)))"
    volume_effect_sql = f"((2 * {numerator_sql} + int(sign({numerator_sql})) * previous_units) div (2 * previous_units)) * 0.01"
    effects = month_over_month.join(products, "product_id", "left").selectExpr(
        CATEGORY,
        "month AS month_start",
        "previous_revenue",
        f"IF(units > 0 AND previous_units > 0, {volume_effect_sql}, 0) AS volume_effect",
        "IF(units > 0 AND previous_units > 0, revenue - previous_revenue - volume_effect, 0) AS price_effect",
        "IF(previous_units = 0, revenue, 0) AS gained_revenue",
        "IF(units = 0, previous_revenue, 0) AS lost_revenue",
        "revenue",
    )
    return sum_by_key([effects], CATEGORY, "month_start")
