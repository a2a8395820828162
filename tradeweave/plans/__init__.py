"""Jobs over the stored tables.

Each job takes a Spark session and the folder holding the tables
(``trade_events``, ``trade_messages``, ``landing_lines``, ``trade_snapshot``,
``trade_book``, ``trade_staging``, one Parquet dataset each) and returns a
DataFrame. Run parameters default to the run the stored tables describe:
process date 2026-03-09 and run time 2026-03-09 12:00:00 UTC.
"""

PROCESS_DATE = "2026-03-09"
RUN_TIMESTAMP = "2026-03-09 12:00:00"
