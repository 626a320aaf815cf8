"""Shared SQL fragments for the jobs' DuckDB reference queries."""

BY_EVENT_TIME = "PARTITION BY device_id ORDER BY event_time, seq"
NEWEST_FIRST = "PARTITION BY device_id ORDER BY event_time DESC, seq DESC"
MEASURED_READINGS = "(FROM silver_readings WHERE temperature IS NOT NULL)"
HEALTH = "CASE WHEN temperature > 80 THEN 'OVERHEAT ALERT' WHEN temperature > 30 THEN 'WARM' ELSE 'OK' END"
ALERT_STATUS = (
    "CASE WHEN max_temperature > 80 THEN 'CRITICAL' ELSE 'NORMAL' END AS alert_status"
)

PARSED_EVENT_TIME = r"""
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}[Zz]')
         THEN try_cast(upper(event_time) AS TIMESTAMPTZ) END"""
IS_CLEAN = f"(device_id IS NOT NULL AND humidity IS NOT NULL AND {PARSED_EVENT_TIME} IS NOT NULL)"


def round_sql(column: str) -> str:
    """Return an expression that rounds a column to one decimal place using decimal arithmetic."""
    return f"round({column}::DECIMAL(24, 6), 1)::DOUBLE"


def mean(column: str, scale: int = 1, over: str = "") -> str:
    """Return an expression for the exact mean, rounded half away from zero using integer arithmetic."""
    scaled_sum = f"sum(({column}::DECIMAL(24, 4) * 10000)::HUGEINT) {over}"
    divisor = f"(count({column}) {over} * {10 ** (4 - scale)})"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**scale}"


def silver(bronze: str = "bronze_readings") -> str:
    """Return a subquery that cleanses a Bronze relation into Silver rows."""
    return f"""(
        SELECT * REPLACE ({PARSED_EVENT_TIME} AS event_time, {round_sql("temperature")} AS temperature)
        FROM (FROM {bronze} WHERE {IS_CLEAN}))"""


def sliding_windows_sql(readings: str = "silver_readings") -> str:
    """Return a subquery that explodes each reading into its five sliding windows."""
    return f"""(
        SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
        FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
              FROM {readings}))"""


def gold(windowed_readings: str = sliding_windows_sql()) -> str:
    """Return a subquery that aggregates windowed readings into Gold rows."""
    return f"""(
        SELECT device_id, window_start, window_end,
               {mean("temperature")} AS avg_temperature, {mean("humidity")} AS avg_humidity,
               max(temperature) AS max_temperature, {ALERT_STATUS}
        FROM {windowed_readings} GROUP BY device_id, window_start, window_end)"""


def final_watermark_sql(readings: str = "silver_readings") -> str:
    """Return a subquery for the watermark after all readings have arrived."""
    return f"(SELECT max(event_time) - INTERVAL 10 MINUTE FROM {readings})"


def daily_replay_sql(
    readings: str = "silver_readings", arrival_column: str = "_ingested_time"
) -> str:
    """Return a subquery of windowed readings, flagged ``missed`` if an earlier day's delivery closed the window."""
    return f"""(
        SELECT *, coalesce(window_end <= watermark, false) AS missed
        FROM (SELECT *, {arrival_column}::DATE AS delivery_date FROM {sliding_windows_sql(readings)})
        JOIN (SELECT delivery_date,
                     max(newest) OVER (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         - INTERVAL 10 MINUTE AS watermark
              FROM (SELECT {arrival_column}::DATE AS delivery_date, max(event_time) AS newest FROM {readings} GROUP BY 1))
        USING (delivery_date))"""


def rolling_alerts(order_by: str) -> str:
    """Return a query for rolling statistics over each device's last 15 readings, ordered by ``order_by``."""
    return f"""
        SELECT seq, device_id, event_time - INTERVAL 5 MINUTE AS window_start, event_time AS window_end,
               {mean("temperature", over="OVER frame")} AS avg_temperature,
               max(temperature) OVER frame AS max_temperature, {ALERT_STATUS}
        FROM silver_readings
        WINDOW frame AS (PARTITION BY device_id ORDER BY {order_by} ROWS 14 PRECEDING)"""


CRITICAL_WINDOWS = f"(FROM {gold()} WHERE alert_status = 'CRITICAL')"

# Extract the five reading columns from the JSON object ``item``.
JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
READING_FIELDS = f"""
    item ->> 'device_id' AS device_id, item ->> 'timestamp' AS event_time,
    CASE WHEN json_type(item, '$.temperature') IN {JSON_NUMBER} THEN (item ->> 'temperature')::DOUBLE END
        AS temperature,
    CASE WHEN json_type(item, '$.humidity') IN {JSON_NUMBER} THEN (item ->> 'humidity')::DOUBLE END AS humidity,
    item ->> 'status' AS status"""

# Parse each landing file into an ``items`` list, which is null for a malformed file.
FILE_ITEMS = r"""(
    SELECT *, CASE WHEN len(list_filter(elements, lambda item: json_type(item) <> 'OBJECT' OR item IS NULL)) = 0
                   THEN elements END AS items
    FROM (SELECT *, CASE WHEN NOT regexp_matches(body, '\S') THEN []::JSON[]
                         WHEN NOT json_valid(body) THEN NULL
                         WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
                         WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
          FROM landing_files))"""

FILE_READINGS = f"""(
    SELECT {READING_FIELDS}, file_name, landed_time, place
    FROM (SELECT file_name, landed_time, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM (SELECT file_name, landed_time, coalesce(items, [NULL]) AS items FROM {FILE_ITEMS})))"""

LINE_READINGS = rf"""(
    SELECT {READING_FIELDS}, file_name, item IS NULL AS is_malformed
    FROM (SELECT file_name, CASE WHEN NOT json_valid(line_text) THEN NULL
                                 WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END AS item
          FROM landing_lines WHERE regexp_matches(line_text, '\S')))"""
