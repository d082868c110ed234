"""wattline: Spark-native telemetry cleaning, link energy windows and energy forecasting.

The package is a library of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``), composed jobs over a folder of raw
tables (``plans``), Structured Streaming jobs (``streaming``) and per-series model
fitting that runs inside Spark tasks (``models``).
"""

__version__ = "0.1.0"
