"""Shared pieces of the reference SQL (DuckDB dialect) that state each job's result.

Each job module keeps, beside its functions, a ``<JOB>_SQL`` constant: a query
over the input tables registered as views under their names, computing the
same rows by the plainest route. Tests run both and compare the results.
"""

# Event time text to a UTC timestamp; NULL unless it is a real ISO-8601 time.
EVENT_TIME = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'\\d{4}-\\d{2}-\\d{2}[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN timezone('UTC', try_cast(CASE WHEN regexp_full_match(\"timestamp\", '.*(Z|[+-]\\d{2}:\\d{2})') "
    "THEN \"timestamp\" ELSE \"timestamp\" || 'Z' END AS TIMESTAMPTZ)) END"
)

# The flat event log as a CTE named ``flat``.
FLAT_CTE = f"""flat AS (
  SELECT id, aggregate_id, type, {EVENT_TIME} AS event_timestamp, received_at,
         data.birthdate AS birthdate, data.customer_id AS customer_id, data.name AS name
  FROM event_log)"""

# The first delivery per event id, as a CTE named ``dedup`` (needs ``flat``).
DEDUP_CTE = """dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM flat) WHERE rn = 1)"""


def valid_date(text: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({text}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(trim({text}) AS DATE) END)"


def months(birth: str, as_of: str) -> str:
    """Calendar months from birth to as_of, as Spark's months_between of dates."""
    return (
        f"((year({as_of}) - year({birth})) * 12 + month({as_of}) - month({birth}) + "
        f"CASE WHEN day({as_of}) = day({birth}) OR ({as_of} = last_day({as_of}) AND {birth} = last_day({birth})) "
        f"THEN 0 ELSE (day({as_of}) - day({birth})) / 31.0 END)"
    )


def age_years(birth: str, as_of: str) -> str:
    return f"CAST(floor({months(birth, as_of)} / 12) AS BIGINT)"


def epoch_s(ts: str) -> str:
    return f"CAST(floor(epoch({ts})) AS BIGINT)"


def md5_key(text: str) -> str:
    """First 8 bytes of the MD5 of the text as a signed 64-bit integer."""
    u = f"('0x' || substr(md5({text}), 1, 16))::UBIGINT::HUGEINT"
    return f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN {u} - 18446744073709551616 ELSE {u} END AS BIGINT)"


def key_text(cid: str = "customer_id", birth: str = "birthdate", name: str = "name") -> str:
    return f"(coalesce({cid}, '1') || coalesce({birth}, '1900-12-31') || coalesce({name}, ''))"


def kind(col: str = "response_type") -> str:
    return f"lower(trim({col}))"


def week_start(day: str) -> str:
    return f"CAST(date_trunc('week', {day}) AS DATE)"
