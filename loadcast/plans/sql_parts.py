"""SQL fragments shared by the plain-SQL statements of the queries.

They restate the parsing, cleaning and series rules in DuckDB's dialect over
views named after the tables.
"""

NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
DOTTED_RE = r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4} [0-9]{2}:[0-9]{2}$"


def minutes(col: str) -> str:
    v = f"(CASE WHEN regexp_matches(trim({col}), '{NUMBER_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    return f"(CASE WHEN abs({v}) < 'inf'::DOUBLE THEN {v} END)"


def time(col: str) -> str:
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_matches({t}, '{ISO_RE}') "
            f"THEN try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) "
            f"WHEN regexp_matches({t}, '{DOTTED_RE}') THEN try_strptime({t}, '%d.%m.%Y %H:%M') END)")


def missing_text(col: str) -> str:
    return (f"({col} IS NULL OR trim({col}) = '' OR "
            f"lower(trim({col})) IN ('na', 'null', 'nan', 'n/a', '-'))")


def holiday(ts: str) -> str:
    return (f"(CASE WHEN CAST({ts} AS DATE) IN (SELECT holiday_date FROM holiday_calendar "
            f"WHERE lower(trim(scope)) = 'national') THEN 1 ELSE 0 END)")


def weekend(ts: str) -> str:
    return f"(CASE WHEN dayofweek({ts}) IN (0, 6) THEN 1 ELSE 0 END)"


def season(ts: str) -> str:
    return f"CAST((month({ts}) % 12) // 3 AS INTEGER)"


def calendar(ts: str) -> str:
    return f"{holiday(ts)} AS is_holiday, {weekend(ts)} AS is_weekend, {season(ts)} AS season"


PARSED_CTE = f"""
parsed AS (
  SELECT task_id, source_file, region_id, region_name,
         {time('task_creation_time')} AS created_at,
         incident_type, primary_fault, vehicle_type, vehicle_brand, vehicle_model,
         {minutes('measured_travel_time')} AS travel_min,
         {minutes('measured_work_time')} AS work_raw,
         {minutes('measured_home_travel_time')} AS home_travel_min,
         {time('measured_start_work_time')} AS work_start,
         {time('measured_end_work_time')} AS work_end,
         NOT coalesce(trim(forwarded_time) = '', true) AS is_forwarded
  FROM incident_tasks),
checked AS (
  SELECT *, work_raw IS NULL AS work_imputed,
         coalesce(work_raw, date_diff('microsecond', work_start, work_end) / 60000000.0::DOUBLE) AS work_min
  FROM parsed
  WHERE NOT is_forwarded AND NOT (work_raw IS NULL AND work_start IS NULL AND work_end IS NULL)),
ranged AS (
  SELECT * FROM checked WHERE work_min > 0 AND work_min <= 10000),
threshold AS (
  SELECT count(work_min) AS n_values, quantile_cont(work_min, 0.995) AS threshold FROM ranged)"""

CLEAN_CTE = PARSED_CTE + f""",
clean AS (
  SELECT task_id, source_file, region_id, region_name, created_at, incident_type, primary_fault,
         vehicle_type, vehicle_brand, vehicle_model, travel_min, work_min, home_travel_min,
         {calendar('created_at')}
  FROM ranged
  WHERE work_min <= (SELECT threshold FROM threshold) AND created_at IS NOT NULL)"""

HOURLY_CTE = CLEAN_CTE + f""",
hourly_sparse AS (
  SELECT CASE WHEN grouping(region_id) = 1 THEN 'all_regions'
              ELSE 'region_' || CAST(region_id AS VARCHAR) END AS series_id,
         date_trunc('hour', created_at) AS ts,
         CAST(count(incident_type) AS DOUBLE) AS incidents,
         coalesce(sum(work_min), 0.0) AS work_min,
         coalesce(sum(travel_min), 0.0) AS travel_min,
         coalesce(sum(home_travel_min), 0.0) AS home_travel_min
  FROM clean
  GROUP BY GROUPING SETS ((region_id, date_trunc('hour', created_at)), (date_trunc('hour', created_at)))
  HAVING grouping(region_id) = 1 OR region_id IS NOT NULL)"""


def interpolated(source: str, measures: list[str], key: str = "series_id") -> str:
    """Rows of ``source`` with each measure linearly interpolated in time."""
    h = "CAST(epoch(ts) / 3600 AS DOUBLE)"
    win_f = f"PARTITION BY {key} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    win_b = f"PARTITION BY {key} ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    parts = []
    for m in measures:
        parts.append(f"last({m} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{m}")
        parts.append(f"last(CASE WHEN {m} IS NOT NULL THEN {h} END IGNORE NULLS) OVER ({win_f}) AS ph_{m}")
        parts.append(f"last({m} IGNORE NULLS) OVER ({win_b}) AS nv_{m}")
        parts.append(f"last(CASE WHEN {m} IS NOT NULL THEN {h} END IGNORE NULLS) OVER ({win_b}) AS nh_{m}")
    inner = f"SELECT *, {h} AS h_, {', '.join(parts)} FROM {source}"
    outs = [f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN pv_{m} IS NULL THEN 0.0 "
            f"WHEN nv_{m} IS NULL THEN pv_{m} "
            f"ELSE pv_{m} + (nv_{m} - pv_{m}) * (h_ - ph_{m}) / (nh_{m} - ph_{m}) END AS {m}"
            for m in measures]
    return f"SELECT {key}, ts, {', '.join(outs)} FROM ({inner})"


def dense_grid(source: str, key: str = "series_id") -> str:
    """Every hour from each key's first to last ts, left-joined to ``source``."""
    return (f"SELECT g.{key}, g.ts, s.* EXCLUDE ({key}, ts), CASE WHEN s.ts IS NULL THEN 0 ELSE 1 END AS present "
            f"FROM (SELECT {key}, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts "
            f"FROM {source} GROUP BY {key}) g LEFT JOIN {source} s ON g.{key} = s.{key} AND g.ts = s.ts")


def gaps_filled(source: str, measures: list[str], key: str = "series_id") -> str:
    """Hours between consecutive present rows of ``source``, on the line joining them."""
    nexts = ", ".join(f"lead({m}) OVER w AS n_{m}" for m in measures)
    width = "date_diff('hour', ts, nxt)"
    vals = ", ".join(f"CASE WHEN k = 0 THEN {m} ELSE {m} + (n_{m} - {m}) * CAST(k AS DOUBLE) / "
                     f"CAST({width} AS DOUBLE) END AS {m}" for m in measures)
    return (f"SELECT {key}, ts + k * INTERVAL 1 HOUR AS ts, {vals} FROM ("
            f"SELECT *, unnest(range(0, coalesce({width}, 1))) AS k FROM ("
            f"SELECT {key}, ts, {', '.join(measures)}, lead(ts) OVER w AS nxt, {nexts} "
            f"FROM {source} WINDOW w AS (PARTITION BY {key} ORDER BY ts)))")


BUILD_SERIES_CTE = HOURLY_CTE + f""",
hourly_filled AS ({gaps_filled('hourly_sparse', ['incidents', 'work_min', 'travel_min', 'home_travel_min'])}),
built AS (
  SELECT series_id, ts, incidents, work_min, travel_min, home_travel_min,
         work_min + travel_min + home_travel_min AS total_min, {calendar('ts')}
  FROM hourly_filled)"""

PREPARED_CTE = f"""
collapsed AS (
  SELECT series_id, ts, max(incidents) AS incidents, max(work_min) AS work_min,
         max(travel_min) AS travel_min, max(home_travel_min) AS home_travel_min
  FROM hourly_series GROUP BY series_id, ts),
dense AS ({dense_grid('collapsed')}),
filled AS ({interpolated('dense', ['incidents', 'work_min', 'travel_min', 'home_travel_min'])}),
prepared AS (
  SELECT series_id, ts, incidents, work_min, travel_min, home_travel_min,
         work_min + travel_min + home_travel_min AS total_min, {calendar('ts')}
  FROM filled),
long AS (
  SELECT series_id, metric, ts, y, is_holiday, is_weekend, season FROM prepared
  UNPIVOT INCLUDE NULLS (y FOR metric IN (work_min, travel_min, home_travel_min, total_min)))"""
