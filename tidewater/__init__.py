"""tidewater: keyed sensor-stream analytics as composable Spark DataFrame operators.

Every operator takes and returns a DataFrame, so jobs compose with
``DataFrame.transform``. Batch operators give exact, order-aware answers over
stored feeds; the ``streaming`` package runs the same logic incrementally with
Structured Streaming.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
