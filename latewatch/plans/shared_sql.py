"""Shared DuckDB SQL fragments for the reference queries used in tests."""

EVENT_COUNTS = "count(*) AS events, count(*) FILTER (is_anomaly) AS anomalies"

CONFUSION_COUNTS = """
    count(*) FILTER (is_anomaly AND injected) AS tp,
    count(*) FILTER (is_anomaly AND NOT injected) AS fp,
    count(*) FILTER (NOT is_anomaly AND injected) AS fn"""

PRECISION_RECALL = (
    'tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall'
)

IS_RUSH = "hour(ts) IN (7, 8, 9, 16, 17, 18)"

IS_SCORABLE = "ts IS NOT NULL AND route IS NOT NULL AND station IS NOT NULL AND isfinite(delay_min)"

VALID_EVENTS = f"(FROM delay_events WHERE {IS_SCORABLE})"

WEATHER_HOURS = """(
    SELECT response_id, pos::INT AS pos,
        hourly.time[pos + 1] AS time_text,
        hourly.snowfall[pos + 1] AS snowfall,
        hourly.precipitation[pos + 1] AS precipitation,
        hourly.weather_code[pos + 1] AS weather_code,
        CASE
            WHEN snowfall > 0 AND NOT isnan(snowfall)
                OR weather_code IN (71, 73, 75, 77, 85, 86) THEN 'snow'
            WHEN precipitation > 0 AND NOT isnan(precipitation)
                OR weather_code IN (51, 53, 55, 61, 63, 65, 80, 81, 82, 95) THEN 'rain'
            ELSE 'clear'
        END AS weather
    FROM (SELECT *, unnest(range(len(hourly.time))) AS pos FROM weather_responses)
    WHERE pos < len(hourly.snowfall) AND pos < len(hourly.precipitation)
        AND pos < len(hourly.weather_code)
)"""

WEATHER_LOOKUP = f"""(
    SELECT left(time_text, 13) AS hour_key, weather FROM {WEATHER_HOURS}
    WHERE time_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour_key ORDER BY response_id DESC, pos DESC) = 1
)"""

CONTEXT_JOINS = f"""
    LEFT JOIN {WEATHER_LOOKUP} AS hours ON hours.hour_key = strftime(ts, '%Y-%m-%dT%H')
    LEFT JOIN calendar_days AS days ON days.date_key = strftime(ts, '%Y-%m-%d')"""

DECODED_MESSAGES = r"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS sent FROM feed_messages
    )
    SELECT seq, payload, received_at_ms,
        CASE WHEN regexp_full_match(
            sent ->> 'ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        ) THEN try_cast(sent ->> 'ts' AS TIMESTAMP) END AS ts,
        sent ->> 'route' AS route,
        sent ->> 'station' AS station,
        try_cast((sent -> 'delay_min')::VARCHAR AS DOUBLE) AS delay_min,
        sent ->> 'weather' AS weather,
        sent ->> 'event' AS event,
        CASE (sent -> 'injected')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false
        END AS injected,
        try_cast((sent -> 'produced_at_ms')::VARCHAR AS DOUBLE) AS produced_at_ms,
        received_at_ms - produced_at_ms AS latency_ms,
        CASE
            WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_count(json_extract_string(sent, [
                'ts', 'route', 'station', 'delay_min', 'weather', 'injected', 'produced_at_ms'
            ])) < 7 THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN isfinite(delay_min) IS NOT TRUE THEN 'bad_delay'
            WHEN injected IS NULL OR isfinite(produced_at_ms) IS NOT TRUE THEN 'bad_type'
        END AS reason
    FROM parsed
)"""

VALID_MESSAGES = f"(FROM {DECODED_MESSAGES} WHERE reason IS NULL)"

HISTORY_RECORDS = r"""(
    WITH files AS (
        SELECT file_id,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS lines
        FROM history_files
    ), lines AS (
        SELECT file_id, unnest(range(greatest(len(lines), 1))) AS record_no, unnest(lines) AS line
        FROM files
    ), records AS (
        SELECT file_id, record_no, [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(concat(line, ','), '((?:[^",]|"[^"]*")*),', 1)
        ] AS fields
        FROM lines
    ), headers AS (
        SELECT file_id, ['Date', 'Time', 'Line', 'Station', 'Min Delay'] AS needed,
            [name FOR name IN needed IF NOT list_contains(fields, name)] AS missing,
            [len(fields) + 1 - list_position(list_reverse(fields), name) FOR name IN needed]
                AS places
        FROM records WHERE record_no = 0
    ), picked AS (
        SELECT file_id, record_no, missing[1] AS missing,
            [coalesce(fields[place], '') FOR place IN places] AS texts
        FROM records JOIN headers USING (file_id)
        WHERE (len(missing) > 0) = (record_no = 0)
    )
    SELECT file_id, record_no,
        CASE WHEN regexp_full_match(left(texts[1], 10), '\d{4}-\d\d?-\d\d?')
            THEN try_cast(left(texts[1], 10) AS DATE) END AS on_day,
        CASE WHEN regexp_full_match(texts[2], '([01]?\d|2[0-3]):[0-5]?\d')
            THEN on_day + try_strptime(texts[2], '%H:%M')::TIME END AS ts,
        texts[3] AS route,
        texts[4] AS station,
        try_cast(texts[5] AS DOUBLE) AS delay_min,
        CASE
            WHEN missing IS NOT NULL THEN 'missing_column'
            WHEN on_day IS NULL THEN 'bad_date'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN isfinite(delay_min) IS NOT TRUE THEN 'bad_delay'
        END AS reason,
        CASE reason
            WHEN 'missing_column' THEN missing
            WHEN 'bad_date' THEN texts[1]
            WHEN 'bad_time' THEN texts[2]
            WHEN 'bad_delay' THEN texts[5]
        END AS detail
    FROM picked
)"""

VALID_RECORDS = f"(FROM {HISTORY_RECORDS} WHERE reason IS NULL)"


def percent_sql(part: str, total: str) -> str:
    """Return SQL for ``100 * part / total``, rounded half away from zero to one decimal place."""
    return f"((2000 * {part} + {total}) // (2 * {total})) / 10"


def rounded_mean_sql(value: str, scale: int) -> str:
    """Return SQL for the fixed-point mean of the finite values, rounded half away from zero."""
    total = f"sum(try_cast({value} * 1e9 AS HUGEINT))"
    count = f"count(*) FILTER (isfinite({value}))::HUGEINT * {10 ** (9 - scale)}"
    return (
        f"sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})) / {10**scale}"
    )


def hotspots(scored: str) -> str:
    """Return the hotspot report query for a table or subquery of scored events."""
    return f"""
    SELECT station, {EVENT_COUNTS}, {percent_sql("anomalies", "events")} AS rate,
        {rounded_mean_sql("delay_min", 1)} AS avg_delay, lat, lon
    FROM {scored} JOIN stations USING (station)
    GROUP BY station, lat, lon
    ORDER BY anomalies DESC, station"""


def group_scores_sql(events: str, keys: str) -> str:
    """Return a subquery adding ``zscore`` and ``is_anomaly`` based on full-group statistics."""
    return f"""(
    SELECT *,
        CASE WHEN min(delay_min) OVER peers < max(delay_min) OVER peers
            THEN (delay_min - avg(delay_min) OVER peers) / stddev_samp(delay_min) OVER peers
            ELSE 0
        END AS zscore,
        zscore > 2.5 AS is_anomaly
    FROM {events}
    WINDOW peers AS (PARTITION BY {keys})
)"""


def rolling_scores_sql(
    events: str,
    keys: str = "route",
    order_by: str = "seq",
    rules: str = "(3.0, 500, 30)",
) -> str:
    """Return a recursive subquery adding rolling scores to ``events``, row by row for each key.

    ``rules`` is a VALUES list of (threshold, window size, minimum samples) rows.
    """
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series,
            row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS step
        FROM {events}
    ), walk AS (
        SELECT series, 0::BIGINT AS step, threshold::DOUBLE AS threshold, window_size, min_samples,
            0 AS baseline_n, 0::DOUBLE AS baseline_mean, 0::DOUBLE AS zscore,
            false AS is_anomaly, []::DOUBLE[] AS baseline
        FROM (SELECT DISTINCT series FROM numbered),
            (VALUES {rules}) AS rules(threshold, window_size, min_samples)
        UNION ALL
        SELECT series, step, threshold, window_size, min_samples, len(baseline)::INT, mean, score,
            score > threshold + 1e-10 AS flagged,
            CASE WHEN flagged THEN baseline ELSE list_append(baseline, delay_min)[-window_size:] END
        FROM (
            SELECT walk.series, numbered.step, threshold, window_size, min_samples, baseline,
                delay_min, list_avg(baseline) AS mean,
                CASE WHEN len(baseline) >= min_samples AND list_min(baseline) < list_max(baseline)
                    THEN (delay_min - mean) / list_stddev_pop(baseline)
                    ELSE 0
                END AS score
            FROM walk
            JOIN numbered ON numbered.series = walk.series AND numbered.step = walk.step + 1
        )
    )
    SELECT * EXCLUDE (baseline) FROM numbered JOIN walk USING (series, step)
)"""
