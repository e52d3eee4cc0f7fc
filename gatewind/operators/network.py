"""Graph searches over the route network.

Both searches advance one leg per iteration until they converge. Each iteration is checkpointed to shared storage,
which truncates the query plan and lets the search recover from executor loss.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_micros

from gatewind.functions.times import MICROS_PER_SECOND, timestamp_literal
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.schemas import ROUTE_KEY
from gatewind.session import checkpoint


def find_fewest_legs(flights: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the fewest ``legs`` from each ``airport`` in ``origins`` to every reachable destination.

    Ties are broken by the smallest ``first_stop``. The breadth-first search runs over distinct routes, so the number
    of flights only affects the initial scan.
    """
    origin = col("origin")
    via = col("via")
    destination = col("destination")
    routes = flights.select(
        col("departure_airport").alias("via"),
        col("arrival_airport").alias("destination"),
    )
    routes = checkpoint(routes.filter(via != destination).distinct())
    direct_routes = routes.join(origins, via == col("airport"), "left_semi")
    paths = direct_routes.select(
        via.alias("origin"),
        destination,
        lit(1).alias("legs"),
        destination.alias("first_stop"),
    )
    depth = 1
    while not (frontier := paths.filter(col("legs") == depth)).isEmpty():
        depth += 1
        extended = (
            frontier.withColumnRenamed("destination", "via")
            .join(routes, "via")
            .filter(origin != destination)
        )
        paths = checkpoint(
            paths.unionByName(extended.drop("via").withColumn("legs", lit(depth)))
            .groupBy(origin, destination)
            .agg(F.min(struct("legs", "first_stop")).alias("shortest"))
            .select(origin, destination, "shortest.*")
        )
    return paths


def find_earliest_arrivals(
    flights: DataFrame, origin: str, start: datetime, min_connection_time: timedelta
) -> DataFrame:
    """Find the earliest UTC arrival at each reachable airport when leaving ``origin`` at or after ``start``.

    Each iteration only follows flights from airports whose earliest arrival has just improved.
    """
    airport = col("airport")
    earliest_arrival = col("earliest_arrival_utc")
    departure_time = col("departure_time_utc")
    eligible_flights = flights.dropna(subset=list(ROUTE_KEY)).filter(
        (departure_time >= timestamp_literal(start))
        & (col("arrival_time_utc") > departure_time)
        & (col("arrival_airport") != origin)
    )
    legs = checkpoint(
        eligible_flights.groupBy(*ROUTE_KEY, departure_time).agg(
            F.min("arrival_time_utc").alias("arrival_time_utc")
        )
    )

    def select_arrivals(df: DataFrame) -> DataFrame:
        return df.select(col("arrival_airport").alias("airport"), "arrival_time_utc")

    first_legs = legs.filter(col("departure_airport") == origin)
    candidates = select_arrivals(first_legs).withColumn(
        "known", lit(None).cast("timestamp")
    )
    while True:
        min_arrival = least(F.min("known"), F.min("arrival_time_utc"))
        best_arrivals = checkpoint(
            candidates.groupBy("airport").agg(
                min_arrival.alias("earliest_arrival_utc"),
                (~min_arrival.eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        frontier = best_arrivals.filter("improved")
        size_bytes = frontier.agg(estimated_size_bytes("airport")).first()[0]
        if size_bytes == 0:
            break
        can_connect = (col("departure_airport") == airport) & (
            unix_micros(departure_time) - unix_micros(earliest_arrival)
            >= min_connection_time // timedelta(microseconds=1)
        )
        next_legs = legs.join(
            broadcast_if_small(frontier, size_bytes), can_connect, "left_semi"
        )
        candidates = select_arrivals(next_legs).unionByName(
            best_arrivals.select(airport, earliest_arrival.alias("known")),
            allowMissingColumns=True,
        )
    elapsed_min = (
        unix_micros(earliest_arrival) - unix_micros(timestamp_literal(start))
    ) / (60 * MICROS_PER_SECOND)
    return best_arrivals.select(
        airport, earliest_arrival, elapsed_min.alias("elapsed_min")
    )
