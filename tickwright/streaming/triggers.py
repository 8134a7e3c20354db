"""Start streaming queries with a trigger and a checkpoint location."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter,
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as `10 seconds`. Without one, process the available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_folder)
        .trigger(**trigger)
        .start()
    )
