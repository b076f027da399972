"""Published results: one function per table or report, taking (spark, source_dir).

``source_dir`` holds the input tables as ``<name>.parquet``. Each job pins the
session to UTC, reads only the columns it needs and returns a lazy DataFrame.
Jobs that maintain warehouse tables write them under a fresh folder of the
shared storage (see ``eventmart.session.shared_dir``) and return the table as
read back from storage.

The published tables describe the 2023-2024 event history and are reported as
of the start of 2025: ``REPORT_DATE`` is the reference date for ages and open
orders, ``REPORT_RUN_TS`` the run time stamped on audited rows.
"""

import datetime as dt

REPORT_DATE = dt.date(2025, 1, 1)
REPORT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
REPORT_USER = "etl"
