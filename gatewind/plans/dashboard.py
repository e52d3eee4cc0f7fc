"""Jobs that build the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from gatewind.operators import delay_summaries, drilldown, overview, scatter
from gatewind.operators.airports import resolve_codes, get_served_airports
from gatewind.operators.flights import filter_history, filter_recent, build_timetable
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.sources.committed import TransactionalTable
from gatewind.sources.store import with_lateness


def refresh_dashboard(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: datetime,
    output_dir: str,
    delay_column: str = STORED_DELAY_COLUMN,
) -> dict[str, DataFrame]:
    """Overwrite the dashboard tables in ``output_dir`` and return them by name.

    All tables are staged before the first commit, so an interrupted run leaves the previous versions readable.
    """
    history_df = filter_history(with_lateness(flights), cutoff)
    served_airports = get_served_airports(airports, flights, cutoff)
    dfs_by_name = {
        "overview": overview.describe(history_df, delay_column),
        "bar_charts": delay_summaries.build_bar_charts(
            history_df, airports, delay_column
        ),
        "scatter_points": scatter.build_points(history_df, delay_column),
        "served_airports": served_airports,
        "origin_codes": resolve_codes(served_airports),
        "destination_codes": drilldown.destination_codes(flights, airports, cutoff),
        "route_timetable": build_timetable(filter_recent(flights, cutoff)),
    }
    tables = {
        name: TransactionalTable(flights.sparkSession, f"{output_dir}/{name}")
        for name in dfs_by_name
    }
    staged = {name: tables[name].stage(df) for name, df in dfs_by_name.items()}
    for name, table in tables.items():
        table.commit(rewritten=staged[name], replacing=table.folders())
    return {name: table.read() for name, table in tables.items()}


def write_destination_codes(
    flights: DataFrame,
    airports: DataFrame,
    cutoff: datetime,
    output_path: str,
    origin: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the destination codes for one origin or all origins, and return it."""
    table = TransactionalTable(flights.sparkSession, output_path)
    table.replace(drilldown.destination_codes(flights, airports, cutoff, origin))
    return table.read()


def build_true_lateness_charts(
    flights: DataFrame, airports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build the four historical bar charts by actual arrival delay. Null delays are counted but not averaged."""
    charts = delay_summaries.build_bar_charts(
        filter_history(with_lateness(flights), cutoff), airports, "arrival_lateness_s"
    )
    return charts.withColumnRenamed("mean_delay_min", "mean_lateness_min")
