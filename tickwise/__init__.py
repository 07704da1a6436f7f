"""tickwise: market price series analytics on Spark.

Turns raw quote payloads and bar messages into clean open/high/low/close/volume
bars, adds rolling indicators (moving average, EMA, RSI) per symbol, labels each
bar buy, sell or hold, and moves the results through topics, history tables and
live feeds -- in batch and in Structured Streaming with the same answers.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped pandas functions defined here then run on executors that do not
    have the package installed, with no archive to stage or distribute.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
