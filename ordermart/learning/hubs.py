"""Place delivery hubs near order destinations, using k-means on postal areas weighted by order count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.reports.places import ZIP_PREFIX
from ordermart.scratch import materialize

Point = list[float]


def build_demand_points(
    orders: DataFrame, customers: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Count `orders` per geocoded postal area. All orders in an area share the same coordinates."""
    orders_by_area = orders.join(customers, "customer_id").groupBy(
        F.col(f"customer_{ZIP_PREFIX}").alias(ZIP_PREFIX)
    )
    return orders_by_area.agg(F.count("*").alias("orders")).join(
        coordinates, ZIP_PREFIX
    )


def _squared_distances(hubs: list[Point]) -> Column:
    distance = "(latitude - hub[0]) * (latitude - hub[0]) + (longitude - hub[1]) * (longitude - hub[1])"
    return F.expr(f"transform({_to_sql_array(hubs)}, hub -> {distance})")


def _to_sql_array(hubs: list[Point]) -> str:
    pairs = ", ".join(
        f"array({latitude!r}D, {longitude!r}D)" for latitude, longitude in hubs
    )
    return f"CAST(array({pairs}) AS array<array<double>>)"


def _initialize_hubs(points: DataFrame, num_hubs: int) -> list[Point]:
    """Choose up to `num_hubs` initial centroids by weighted farthest-first traversal.

    Start with the area with the most orders, then repeatedly add the area with the largest order-weighted
    squared distance to its nearest hub. Stop early once every area has its own hub.
    """
    hubs: list[Point] = []
    while len(hubs) < num_hubs:
        cost = F.col("orders") * (F.array_min(_squared_distances(hubs)) if hubs else 1)
        candidate = (
            points.withColumn("need", cost).orderBy(F.desc("need"), ZIP_PREFIX).first()
        )
        if candidate is None or candidate.need == 0:
            break
        hubs.append([candidate.latitude, candidate.longitude])
    return hubs


def _update_hub_centroids(points: DataFrame, hubs: list[Point]) -> DataFrame:
    """Assign orders to their nearest hub and move each hub to the centroid of its orders.

    Ties go to the lower hub number. A hub with no orders keeps its position.
    """
    assignments = points.withColumn("distances", _squared_distances(hubs)).selectExpr(
        "int(array_position(distances, array_min(distances))) AS hub_number",
        "orders",
        "latitude",
        "longitude",
    )
    placeholders = points.sparkSession.range(
        1, len(hubs) + 1, numPartitions=1
    ).selectExpr("int(id)", "0L", "0D", "0D")
    means = [
        F.expr(
            f"coalesce(try_divide(sum(orders * {axis}), sum(orders)), {_to_sql_array(hubs)}[hub_number - 1][{index}])"
        ).alias(axis)
        for index, axis in enumerate(("latitude", "longitude"))
    ]
    return (
        assignments.union(placeholders)
        .groupBy("hub_number")
        .agg(*means, F.sum("orders").alias("order_count"))
    )


def place_hubs(
    points: DataFrame, num_hubs: int = 8, max_iterations: int = 10
) -> DataFrame:
    """Return up to `num_hubs` hubs with their coordinates and the order count assigned in the last iteration.

    Only the hubs' coordinates are collected between iterations; the points stay distributed.
    """
    points = materialize(points)
    hubs = _initialize_hubs(points, num_hubs)
    for _ in range(max_iterations - 1):
        updated_hubs = [
            [hub.latitude, hub.longitude]
            for hub in sorted(_update_hub_centroids(points, hubs).collect())
        ]
        if updated_hubs == hubs:
            break
        hubs = updated_hubs
    return _update_hub_centroids(points, hubs)
