"""Column expressions shared by the warehouse tables.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation. The one exception is the optional
Murmur3 key, a vectorized pandas UDF.
"""

from eventmart.functions.audit import with_audit
from eventmart.functions.dates import age_breakdown, age_years, valid_date
from eventmart.functions.keys import customer_key_text, md5_key, murmur3_key
from eventmart.functions.text import normalized_kind, parse_int32
from eventmart.functions.times import elapsed_time, epoch_seconds, parse_event_time, utc_date, week_start

__all__ = [
    "age_breakdown",
    "age_years",
    "customer_key_text",
    "elapsed_time",
    "epoch_seconds",
    "md5_key",
    "murmur3_key",
    "normalized_kind",
    "parse_event_time",
    "parse_int32",
    "utc_date",
    "valid_date",
    "week_start",
    "with_audit",
]
