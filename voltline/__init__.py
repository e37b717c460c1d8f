"""voltline: hourly load forecasting and analysis for many series at once, on Spark.

Every operator is a function from DataFrame(s) to a DataFrame with explicit key columns
(``series_id``) and UTC instants (``ts``); calendar attributes use a civil time zone
(Europe/Berlin by default).  Whole jobs that read tables from a data folder live in
:mod:`voltline.plans`.
"""

from voltline.session import configure_session

__all__ = ["configure_session"]
