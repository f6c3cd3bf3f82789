"""Reference SQL (DuckDB dialect) stating what the questions return.

Each constant computes one question over views named after the raw tables
(``alert_features``, ``zone_features``, ``alert_payloads``). They are an
independent statement of the results, used by the tests to check the Spark
jobs; they are not executed by the library.
"""

from __future__ import annotations

# Fact rows of every raw feature and zone element (the alert transform).
FACTS_CTE = r"""
fan AS (
  SELECT batch_date, landed_at, geometry, properties AS p, UNNEST(properties.affectedZones) AS affectedZone
  FROM alert_features
),
facts AS (
  SELECT
    md5(coalesce(p.id, '') || coalesce(affectedZone, '')) AS id,
    CASE WHEN geometry.type = 'Polygon' AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) > 0
          AND coalesce(list_bool_and(list_transform(geometry.coordinates, lambda r: r IS NOT NULL AND
                coalesce(list_bool_and(list_transform(r, lambda q: q IS NOT NULL AND len(q) >= 2
                  AND q[1] IS NOT NULL AND q[2] IS NOT NULL)), true))), true)
         THEN 'POLYGON(' || array_to_string(list_transform(geometry.coordinates, lambda r: '(' ||
                array_to_string(list_transform(r, lambda q: CAST(q[1] AS VARCHAR) || ' ' || CAST(q[2] AS VARCHAR)), ', ')
                || ')'), ', ') || ')'
    END AS geometry_wkt,
    affectedZone, p.areaDesc, p.category, p.certainty, p.description,
    timezone('UTC', TRY_CAST(p.effective AS TIMESTAMPTZ)) AS effective,
    timezone('UTC', TRY_CAST(p.ends AS TIMESTAMPTZ)) AS ends,
    p.event,
    timezone('UTC', TRY_CAST(p.expires AS TIMESTAMPTZ)) AS expires,
    p.headline, p.id AS alert_id, p.instruction, p.messageType, p.onset,
    timezone('UTC', TRY_CAST(p.replacedAt AS TIMESTAMPTZ)) AS replacedAt,
    p.replacedBy, p.response, p.sender, p.senderName,
    timezone('UTC', TRY_CAST(p.sent AS TIMESTAMPTZ)) AS sent,
    p.severity, p.status, p.urgency,
    batch_date, landed_at
  FROM fan
)"""

FACT_COLUMNS_SQL = (
    "id, geometry_wkt, affectedZone, areaDesc, category, certainty, description, effective, ends, event, "
    "expires, headline, alert_id, instruction, messageType, onset, replacedAt, replacedBy, response, sender, "
    "senderName, sent, severity, status, urgency"
)

# Production after loading every landing day in order: rows of each id's
# earliest landing day.
PRODUCTION_CTE = FACTS_CTE + r""",
prod AS (
  SELECT """ + FACT_COLUMNS_SQL + r""", CAST(effective AS DATE) AS effective_date
  FROM (SELECT *, min(batch_date) OVER (PARTITION BY id) AS first_day FROM facts)
  WHERE batch_date = first_day
),
alerts AS (
  SELECT * FROM prod WHERE alert_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY sent DESC NULLS LAST, id) = 1
),
lookup AS (SELECT id, properties.name AS name, properties.state AS state FROM zone_features)"""


def _with(body: str) -> str:
    return "WITH " + PRODUCTION_CTE + "\n" + body


TRANSFORM_ALERTS_SQL = "WITH " + FACTS_CTE + "\nSELECT " + FACT_COLUMNS_SQL + " FROM facts"

PRODUCTION_SQL = _with("SELECT * FROM prod")

EXISTING_IDS_SQL = _with("SELECT id FROM prod")

RECENT_ALERTS_SQL = _with("SELECT * FROM prod WHERE effective > TIMESTAMP '2026-05-02 00:00:00'")

ALERTS_FOR_ZONES_SQL = _with(
    "SELECT * FROM prod WHERE affectedZone IN ('zones/marine/WJZ100', 'zones/forecast/AVZ100', 'zones/county/QQC999')"
)

WITH_ZONE_DETAILS_SQL = _with(
    "SELECT prod.*, lookup.name, lookup.state FROM prod LEFT JOIN lookup ON prod.affectedZone = lookup.id"
)

ZONE_ALERT_COUNTS_SQL = _with(
    "SELECT affectedZone, count(DISTINCT alert_id) AS alert_count FROM prod WHERE affectedZone IS NOT NULL GROUP BY 1"
)

DAILY_ZONE_ALERT_COUNTS_SQL = _with(
    "SELECT effective_date, affectedZone, count(DISTINCT alert_id) AS alert_count FROM prod "
    "WHERE affectedZone IS NOT NULL GROUP BY 1, 2"
)

SEVERITY_DISTRIBUTION_SQL = _with(
    "SELECT severity, count(*) AS alert_count, count(*) / sum(count(*)) OVER () AS share FROM alerts GROUP BY 1"
)

SEVERITY_BY_EVENT_SQL = _with(
    "SELECT event, severity, count(*) AS alert_count, count(*) / sum(count(*)) OVER (PARTITION BY event) AS share "
    "FROM alerts GROUP BY 1, 2"
)

_DURATIONS = "(SELECT event, epoch(coalesce(ends, expires)) - epoch(effective) AS d FROM alerts) WHERE d >= 0"

ALERT_DURATIONS_SQL = _with(
    "SELECT count(d) AS n, min(d) AS min_s, avg(d) AS mean_s, quantile_cont(d, 0.5) AS median_s, "
    "quantile_cont(d, 0.9) AS p90_s, max(d) AS max_s FROM " + _DURATIONS
)

ALERT_DURATIONS_BY_EVENT_SQL = _with(
    "SELECT event, count(d) AS n, min(d) AS min_s, avg(d) AS mean_s, quantile_cont(d, 0.5) AS median_s, "
    "quantile_cont(d, 0.9) AS p90_s, max(d) AS max_s FROM " + _DURATIONS + " GROUP BY event"
)

_RECENT_COUNTS = (
    "recent_counts AS (SELECT affectedZone, count(DISTINCT alert_id) AS alert_count FROM prod "
    "WHERE effective > TIMESTAMP '2026-05-02 00:00:00' AND affectedZone IS NOT NULL GROUP BY 1)"
)

TOP_ZONES_SQL = "WITH " + PRODUCTION_CTE + ",\n" + _RECENT_COUNTS + r"""
SELECT t.affectedZone, l.name, l.state, t.alert_count
FROM (SELECT * FROM recent_counts ORDER BY alert_count DESC, affectedZone LIMIT 10) t
LEFT JOIN lookup l ON t.affectedZone = l.id"""

RECENT_ZONE_ALERT_COUNTS_SQL = "WITH " + PRODUCTION_CTE + ",\n" + _RECENT_COUNTS + r"""
SELECT c.affectedZone, l.name, l.state, c.alert_count, CAST(rank() OVER (ORDER BY c.alert_count DESC) AS INTEGER) AS rank
FROM recent_counts c LEFT JOIN lookup l ON c.affectedZone = l.id"""

STATE_ALERT_COUNTS_SQL = _with(
    "SELECT l.state, count(DISTINCT p.alert_id) AS alert_count FROM prod p LEFT JOIN lookup l ON p.affectedZone = l.id "
    "WHERE p.effective > TIMESTAMP '2026-05-02 00:00:00' AND p.affectedZone IS NOT NULL GROUP BY 1"
)

UNKNOWN_ZONE_REPORT_SQL = _with(
    "SELECT affectedZone, count(*) AS rows, count(DISTINCT alert_id) AS alert_count, min(effective) AS first_effective, "
    "max(effective) AS last_effective FROM prod WHERE affectedZone IS NOT NULL "
    "AND affectedZone NOT IN (SELECT id FROM lookup) GROUP BY 1"
)

ACTIVE_ALERTS_AT_SQL = _with(r"""
SELECT a.alert_id, a.event, a.severity, a.effective, coalesce(a.ends, a.expires) AS until,
       (SELECT count(DISTINCT affectedZone) FROM prod z WHERE z.alert_id = a.alert_id) AS zones
FROM alerts a
WHERE a.effective <= TIMESTAMP '2026-04-15 12:00:00' AND TIMESTAMP '2026-04-15 12:00:00' < coalesce(a.ends, a.expires)""")

ZONE_LOOKUP_LOAD_SQL = "SELECT id, properties.name AS name, properties.state AS state FROM zone_features"

ZONE_SNAPSHOT_CHECK_SQL = r"""
SELECT * FROM (
  SELECT id, count(*) OVER (PARTITION BY id) > 1 AS dup_id,
         properties.name IS NULL OR regexp_replace(properties.name, '^\s+|\s+$', '', 'g') = '' AS no_name,
         properties.name IS NOT NULL
           AND properties.name <> regexp_replace(properties.name, '^\s+|\s+$', '', 'g') AS untidy_name,
         properties.state IS NULL AS no_state
  FROM zone_features)
WHERE dup_id OR no_name OR untidy_name OR no_state"""

WITH_ROW_ID_SQL = "WITH " + FACTS_CTE + "\nSELECT alert_id, affectedZone, id FROM facts"

ZONE_FANOUT_SQL = "WITH " + FACTS_CTE + "\nSELECT alert_id, batch_date, affectedZone FROM facts"

WITH_GEOMETRY_WKT_SQL = r"""
SELECT id AS feature_id, properties.id AS alert_id, batch_date,
  CASE WHEN geometry.type = 'Polygon' AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) > 0
        AND coalesce(list_bool_and(list_transform(geometry.coordinates, lambda r: r IS NOT NULL AND
              coalesce(list_bool_and(list_transform(r, lambda q: q IS NOT NULL AND len(q) >= 2
                AND q[1] IS NOT NULL AND q[2] IS NOT NULL)), true))), true)
       THEN 'POLYGON(' || array_to_string(list_transform(geometry.coordinates, lambda r: '(' ||
              array_to_string(list_transform(r, lambda q: CAST(q[1] AS VARCHAR) || ' ' || CAST(q[2] AS VARCHAR)), ', ')
              || ')'), ', ') || ')'
  END AS geometry_wkt
FROM alert_features"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT properties.id AS alert_id, batch_date,
  timezone('UTC', TRY_CAST(properties.effective AS TIMESTAMPTZ)) AS effective,
  timezone('UTC', TRY_CAST(properties.ends AS TIMESTAMPTZ)) AS ends,
  timezone('UTC', TRY_CAST(properties.expires AS TIMESTAMPTZ)) AS expires,
  timezone('UTC', TRY_CAST(properties.replacedAt AS TIMESTAMPTZ)) AS replacedAt,
  timezone('UTC', TRY_CAST(properties.sent AS TIMESTAMPTZ)) AS sent,
  properties.onset AS onset
FROM alert_features"""

FLATTEN_ALERTS_SQL = r"""
SELECT properties.id AS alert_id, properties.affectedZones AS affectedZones, properties.areaDesc AS areaDesc,
  properties.category AS category, properties.certainty AS certainty, properties.description AS description,
  properties.effective AS effective, properties.ends AS ends, properties.event AS event,
  properties.expires AS expires, properties.headline AS headline, properties.instruction AS instruction,
  properties.messageType AS messageType, properties.onset AS onset, properties.replacedAt AS replacedAt,
  properties.replacedBy AS replacedBy, properties.response AS response, properties.sender AS sender,
  properties.senderName AS senderName, properties.sent AS sent, properties.severity AS severity,
  properties.status AS status, properties.urgency AS urgency, batch_date
FROM alert_features"""

SLICE_DAYS_SQL = r"""
SELECT feature_id, alert_id, sent, CAST(sent AS DATE) AS sent_date FROM (
  SELECT id AS feature_id, properties.id AS alert_id,
         timezone('UTC', TRY_CAST(properties.sent AS TIMESTAMPTZ)) AS sent
  FROM alert_features)
WHERE sent >= TIMESTAMP '2026-03-01 00:00:00' AND sent < TIMESTAMP '2026-03-08 00:00:00'"""

DEDUP_BY_ID_SQL = "WITH " + FACTS_CTE + "\nSELECT " + FACT_COLUMNS_SQL + r""" FROM facts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent DESC NULLS LAST, geometry_wkt NULLS FIRST,
  affectedZone NULLS FIRST, areaDesc NULLS FIRST, category NULLS FIRST, certainty NULLS FIRST,
  description NULLS FIRST, effective NULLS FIRST, ends NULLS FIRST, event NULLS FIRST, expires NULLS FIRST,
  headline NULLS FIRST, alert_id NULLS FIRST, instruction NULLS FIRST, messageType NULLS FIRST,
  onset NULLS FIRST, replacedAt NULLS FIRST, replacedBy NULLS FIRST, response NULLS FIRST, sender NULLS FIRST,
  senderName NULLS FIRST, severity NULLS FIRST, status NULLS FIRST, urgency NULLS FIRST) = 1"""

COMPACT_PRODUCTION_SQL = _with(r"""SELECT * FROM prod
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent DESC NULLS LAST, geometry_wkt NULLS FIRST,
  affectedZone NULLS FIRST, areaDesc NULLS FIRST, category NULLS FIRST, certainty NULLS FIRST,
  description NULLS FIRST, effective NULLS FIRST, ends NULLS FIRST, event NULLS FIRST, expires NULLS FIRST,
  headline NULLS FIRST, alert_id NULLS FIRST, instruction NULLS FIRST, messageType NULLS FIRST,
  onset NULLS FIRST, replacedAt NULLS FIRST, replacedBy NULLS FIRST, response NULLS FIRST, sender NULLS FIRST,
  senderName NULLS FIRST, severity NULLS FIRST, status NULLS FIRST, urgency NULLS FIRST) = 1""")

NEW_ROWS_SQL = "WITH " + FACTS_CTE + "\nSELECT " + FACT_COLUMNS_SQL + r""" FROM facts
WHERE batch_date = DATE '2026-03-15'
  AND id NOT IN (SELECT id FROM facts WHERE batch_date < DATE '2026-03-15')"""

PARTITION_BY_DAY_SQL = "WITH " + FACTS_CTE + "\nSELECT " + FACT_COLUMNS_SQL + ", CAST(effective AS DATE) AS effective_date FROM facts"

DAILY_LOAD_REPORT_SQL = "WITH " + FACTS_CTE + r""",
firsts AS (SELECT batch_date, batch_date = min(batch_date) OVER (PARTITION BY id) AS is_new FROM facts),
staged AS (SELECT batch_date, count(*) AS staged_rows, count(*) FILTER (WHERE is_new) AS appended_rows
           FROM firsts GROUP BY 1),
features AS (SELECT batch_date, count(*) AS features FROM alert_features GROUP BY 1)
SELECT f.batch_date, f.features, coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.appended_rows, 0) AS appended_rows
FROM features f LEFT JOIN staged s USING (batch_date)"""

ALERT_QUALITY_REPORT_SQL = r"""
SELECT batch_date, count(*) AS rows,
  count(*) FILTER (WHERE properties.id IS NULL) AS null_alert_id,
  count(*) FILTER (WHERE properties.effective IS NOT NULL AND TRY_CAST(properties.effective AS TIMESTAMPTZ) IS NULL) AS bad_effective,
  count(*) FILTER (WHERE properties.sent IS NOT NULL AND TRY_CAST(properties.sent AS TIMESTAMPTZ) IS NULL) AS bad_sent,
  count(*) FILTER (WHERE geometry.type = 'Polygon' AND NOT (geometry.coordinates IS NOT NULL AND len(geometry.coordinates) > 0
        AND coalesce(list_bool_and(list_transform(geometry.coordinates, lambda r: r IS NOT NULL AND
              coalesce(list_bool_and(list_transform(r, lambda q: q IS NOT NULL AND len(q) >= 2
                AND q[1] IS NOT NULL AND q[2] IS NOT NULL)), true))), true))) AS bad_polygon,
  count(*) FILTER (WHERE properties.severity IS NOT NULL
        AND properties.severity NOT IN ('Extreme', 'Severe', 'Moderate', 'Minor', 'Unknown')) AS odd_severity
FROM alert_features GROUP BY 1"""

DROPPED_ALERT_REPORT_SQL = r"""
SELECT batch_date, reason, count(*) AS rows, count(DISTINCT alert_id) AS alert_count FROM (
  SELECT batch_date, properties.id AS alert_id,
    CASE WHEN properties IS NULL THEN 'no_properties'
         WHEN properties.affectedZones IS NULL THEN 'null_zones'
         WHEN len(properties.affectedZones) = 0 THEN 'empty_zones' END AS reason
  FROM alert_features)
WHERE reason IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_DELIVERY_REPORT_SQL = r"""
SELECT batch_date, id AS feature_id, properties.id AS alert_id, count(*) AS copies
FROM alert_features GROUP BY batch_date, landed_at, id, type, geometry, properties HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT batch_date, count(*) AS rows,
  count(*) FILTER (WHERE sent_day < batch_date) AS late_rows,
  CAST(coalesce(max(batch_date - sent_day) FILTER (WHERE sent_day < batch_date), 0) AS INTEGER) AS max_late_days,
  max(landed_at) AS landed_at,
  (epoch(max(landed_at)) - epoch(CAST(batch_date + 1 AS TIMESTAMP))) / 3600.0 AS landing_delay_hours
FROM (SELECT batch_date, timezone('UTC', landed_at) AS landed_at,
             CAST(timezone('UTC', TRY_CAST(properties.sent AS TIMESTAMPTZ)) AS DATE) AS sent_day
      FROM alert_features)
GROUP BY 1"""

ALERT_VERSION_HISTORY_SQL = r"""
SELECT properties.id AS alert_id, count(*) AS deliveries, count(DISTINCT batch_date) AS days,
  min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date, min(properties.replacedBy) AS replaced_by
FROM alert_features WHERE properties.id IS NOT NULL GROUP BY 1"""

SUPERSESSION_CHAINS_SQL = r"""
WITH RECURSIVE links AS (
  SELECT properties.id AS alert_id, min(properties.replacedBy) AS successor
  FROM alert_features WHERE properties.id IS NOT NULL AND properties.replacedBy IS NOT NULL GROUP BY 1
),
walk(origin, node, hops, seen, cyclic) AS (
  SELECT alert_id, successor, 1, [alert_id], false FROM links
  UNION ALL
  SELECT w.origin, l.successor, w.hops + 1, list_append(w.seen, w.node), list_contains(w.seen, w.node)
  FROM walk w JOIN links l ON l.alert_id = w.node
  WHERE NOT w.cyclic
)
SELECT origin AS alert_id,
  CASE WHEN bool_or(cyclic) THEN NULL ELSE arg_max(node, hops) END AS final_alert_id,
  CASE WHEN bool_or(cyclic) THEN NULL ELSE CAST(max(hops) AS INTEGER) END AS hops
FROM walk GROUP BY origin"""

CURRENT_ALERTS_SQL = r"""
WITH RECURSIVE links AS (
  SELECT properties.id AS alert_id, min(properties.replacedBy) AS successor
  FROM alert_features WHERE properties.id IS NOT NULL AND properties.replacedBy IS NOT NULL GROUP BY 1
),
walk(origin, node, hops, seen, cyclic) AS (
  SELECT alert_id, successor, 1, [alert_id], false FROM links
  UNION ALL
  SELECT w.origin, l.successor, w.hops + 1, list_append(w.seen, w.node), list_contains(w.seen, w.node)
  FROM walk w JOIN links l ON l.alert_id = w.node
  WHERE NOT w.cyclic
),
chains AS (
  SELECT origin AS alert_id, CASE WHEN bool_or(cyclic) THEN NULL ELSE arg_max(node, hops) END AS final_alert_id
  FROM walk GROUP BY origin
),
alerts AS (
  SELECT properties.id AS alert_id, id AS feature_id, batch_date,
         timezone('UTC', TRY_CAST(properties.sent AS TIMESTAMPTZ)) AS sent,
         properties.messageType AS message_type, properties.event AS event, properties.severity AS severity
  FROM alert_features WHERE properties.id IS NOT NULL
),
membership AS (
  SELECT i.alert_id, coalesce(c.final_alert_id, i.alert_id) AS thread
  FROM (SELECT DISTINCT alert_id FROM alerts) i LEFT JOIN chains c USING (alert_id)
  WHERE c.alert_id IS NULL OR c.final_alert_id IS NOT NULL
),
finals AS (
  SELECT * FROM alerts WHERE alert_id NOT IN (SELECT alert_id FROM chains)
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY batch_date DESC, sent DESC NULLS LAST, feature_id NULLS LAST) = 1
),
sizes AS (SELECT thread, count(DISTINCT alert_id) AS thread_size FROM membership GROUP BY 1),
firsts AS (SELECT m.thread, min(a.sent) AS first_sent FROM membership m JOIN alerts a USING (alert_id) GROUP BY 1)
SELECT f.alert_id AS final_alert_id, s.thread_size, fs.first_sent, f.message_type, f.event, f.severity
FROM finals f JOIN sizes s ON s.thread = f.alert_id LEFT JOIN firsts fs ON fs.thread = f.alert_id"""

STREAM_HOURLY_EVENT_COUNTS_SQL = r"""
SELECT window_start, event, count(DISTINCT alert_id) AS alert_count FROM (
  SELECT date_trunc('hour', timezone('UTC', TRY_CAST(properties.sent AS TIMESTAMPTZ))) AS window_start,
         properties.event AS event, properties.id AS alert_id
  FROM alert_features)
WHERE window_start IS NOT NULL AND alert_id IS NOT NULL GROUP BY 1, 2"""

BAD_PAYLOAD_REPORT_SQL = r"""
WITH c AS (
  SELECT fetch_id, window_start, fetched_at, status_code,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.features') END END AS ftype
  FROM alert_payloads
), r AS (
  SELECT *, CASE WHEN status_code <> 200 THEN 'http_error' WHEN NOT is_object THEN 'invalid_json'
                 WHEN ftype IS NULL OR ftype <> 'ARRAY' THEN 'no_features' END AS reason,
         status_code = 200 AND is_object AS usable
  FROM c
)
SELECT fetch_id, window_start, timezone('UTC', fetched_at) AS fetched_at, status_code, reason,
  coalesce((SELECT bool_or(u.fetched_at > r.fetched_at) FROM r u WHERE u.usable AND u.window_start = r.window_start), false) AS superseded
FROM r WHERE reason IS NOT NULL"""

_INTERVALS = r""",
zone_intervals AS (
  SELECT z.affectedZone, a.alert_id, a.effective AS s, coalesce(a.ends, a.expires) AS e
  FROM alerts a JOIN (SELECT DISTINCT alert_id, affectedZone FROM prod WHERE affectedZone IS NOT NULL) z
    ON a.alert_id = z.alert_id
  WHERE a.effective IS NOT NULL AND coalesce(a.ends, a.expires) > a.effective
),
ev AS (
  SELECT affectedZone, t, sum(d) AS d FROM (
    SELECT affectedZone, s AS t, 1 AS d FROM zone_intervals
    UNION ALL SELECT affectedZone, e AS t, -1 AS d FROM zone_intervals) GROUP BY 1, 2
),
swept AS (
  SELECT affectedZone, t, d, sum(d) OVER (PARTITION BY affectedZone ORDER BY t) AS c,
         lead(t) OVER (PARTITION BY affectedZone ORDER BY t) AS t_next
  FROM ev
)"""

PEAK_CONCURRENT_ALERTS_SQL = "WITH " + PRODUCTION_CTE + _INTERVALS + r"""
SELECT affectedZone, peak, min(t) FILTER (WHERE c = peak) AS peak_start
FROM (SELECT *, max(c) OVER (PARTITION BY affectedZone) AS peak FROM swept) GROUP BY 1, 2"""

ZONE_ALERT_HOURS_SQL = "WITH " + PRODUCTION_CTE + _INTERVALS + r""",
islands AS (
  SELECT affectedZone, t, t_next, c,
         max(CASE WHEN c = 0 THEN t END) OVER (PARTITION BY affectedZone ORDER BY t) AS z
  FROM swept
),
stretch AS (
  SELECT affectedZone, z, sum(epoch(t_next) - epoch(t)) AS len FROM islands WHERE c > 0 GROUP BY 1, 2
)
SELECT s.affectedZone, n.alert_count, sum(len) / 3600.0 AS covered_hours, max(len) / 3600.0 AS longest_hours
FROM stretch s JOIN (SELECT affectedZone, count(DISTINCT alert_id) AS alert_count FROM zone_intervals GROUP BY 1) n
  USING (affectedZone)
GROUP BY 1, 2"""

# Production fed by the landing stream: rows of the first file to arrive
# (landing time, then landing day) among the files holding each id.
STREAM_PRODUCTION_SQL = "WITH " + FACTS_CTE + r""",
ranked AS (
  SELECT *, first_value(landed_at) OVER w AS first_landed, first_value(batch_date) OVER w AS first_day
  FROM facts WINDOW w AS (PARTITION BY id ORDER BY landed_at, batch_date)
)
SELECT """ + FACT_COLUMNS_SQL + r""", CAST(effective AS DATE) AS effective_date
FROM ranked WHERE landed_at = first_landed AND batch_date = first_day"""

SENDER_ALERT_COUNTS_SQL = _with(
    "SELECT sender, count(DISTINCT alert_id) AS alert_count, count(*) AS rows, "
    "count(DISTINCT affectedZone) AS zones FROM prod GROUP BY 1"
)

WEEKLY_SEVERITY_TREND_SQL = _with(
    "SELECT CAST(date_trunc('week', effective) AS DATE) AS week_start, severity, count(*) AS alert_count, "
    "count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('week', effective) AS DATE)) AS share "
    "FROM alerts WHERE effective IS NOT NULL GROUP BY 1, 2"
)

ZONE_TYPE_ALERT_COUNTS_SQL = _with(
    "SELECT z.properties.type AS zone_type, count(DISTINCT p.alert_id) AS alert_count, "
    "count(DISTINCT p.affectedZone) AS zones FROM prod p LEFT JOIN zone_features z ON p.affectedZone = z.id "
    "WHERE p.affectedZone IS NOT NULL GROUP BY 1"
)

CERTAINTY_URGENCY_MATRIX_SQL = _with(r"""
SELECT certainty, urgency, count(*) AS alert_count, count(*) / sum(count(*)) OVER () AS share
FROM (
  SELECT * FROM prod WHERE alert_id IS NOT NULL AND effective > TIMESTAMP '2026-05-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY sent DESC NULLS LAST, id) = 1
)
GROUP BY 1, 2""")

# Queries whose result the SQL above states, by query name.
# Alerts that are ever in force, and the zones they name.
IN_FORCE_CTE = r"""
delivered AS (
  SELECT properties.id AS alert_id, batch_date, properties AS p,
    timezone('UTC', TRY_CAST(properties.effective AS TIMESTAMPTZ)) AS effective,
    coalesce(timezone('UTC', TRY_CAST(properties.ends AS TIMESTAMPTZ)), timezone('UTC', TRY_CAST(properties.expires AS TIMESTAMPTZ))) AS own_end,
    timezone('UTC', TRY_CAST(properties.replacedAt AS TIMESTAMPTZ)) AS replaced
  FROM alert_features WHERE properties.id IS NOT NULL
),
latest AS (SELECT * FROM delivered QUALIFY batch_date = max(batch_date) OVER (PARTITION BY alert_id)),
said AS (
  SELECT alert_id, min(p.event) AS event, min(effective) AS starts, max(own_end) AS own_end, bool_or(coalesce(p.messageType = 'Cancel', false)) AS cancelled
  FROM latest GROUP BY alert_id
),
links AS (SELECT alert_id, min(p.replacedBy) AS successor, max(replaced) AS replaced FROM delivered GROUP BY alert_id),
in_force AS (
  SELECT said.alert_id, said.event, said.starts, least(said.own_end, coalesce(following.starts, links.replaced)) AS ends
  FROM said JOIN links USING (alert_id) LEFT JOIN said AS following ON following.alert_id = links.successor
  WHERE NOT said.cancelled AND said.starts < least(said.own_end, coalesce(following.starts, links.replaced))
),
named AS (SELECT DISTINCT alert_id, zone FROM (SELECT alert_id, UNNEST(p.affectedZones) AS zone FROM latest) WHERE zone IS NOT NULL),
zoned AS (SELECT * FROM in_force JOIN named USING (alert_id))"""

ZONE_WARNING_PERIODS_SQL = "WITH " + IN_FORCE_CTE + r""",
marked AS (
  SELECT *, coalesce(starts > max(ends) OVER (PARTITION BY zone, event ORDER BY starts, ends, alert_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM zoned
),
numbered AS (
  SELECT *, count_if(begins) OVER (PARTITION BY zone, event ORDER BY starts, ends, alert_id ROWS UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT zone AS affectedZone, event, min(starts) AS started_at, max(ends) AS ended_at, count(*) AS alerts
FROM numbered GROUP BY zone, event, period"""

WEATHER_EPISODES_SQL = "WITH RECURSIVE " + IN_FORCE_CTE + r""",
pairs AS (
  SELECT DISTINCT a.alert_id, b.alert_id AS other FROM zoned a JOIN zoned b
  ON a.zone = b.zone AND a.event IS NOT DISTINCT FROM b.event AND a.starts <= b.ends AND b.starts <= a.ends
),
reached AS (SELECT * FROM pairs UNION SELECT reached.alert_id, pairs.other FROM reached JOIN pairs ON reached.other = pairs.alert_id),
episodes AS (SELECT alert_id, min(other) AS episode_id FROM reached GROUP BY alert_id)
SELECT episode_id, min(event) AS event, min(starts) AS started_at, max(ends) AS ended_at, count(DISTINCT alert_id) AS alerts, count(DISTINCT zone) AS zones
FROM zoned JOIN episodes USING (alert_id) GROUP BY episode_id"""

ZONE_DETAILS_AT_EFFECTIVE_SQL = "WITH " + PRODUCTION_CTE + r""",
usable AS (
  SELECT fetch_id, timezone('UTC', CAST(fetched_at AS TIMESTAMPTZ)) AS fetched_at, body FROM zone_payloads
  WHERE status_code = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_array_length(body, '$.features') > 0 END
  QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY fetched_at)
),
lookups AS (
  SELECT body, CASE WHEN fetched_at = min(fetched_at) OVER () THEN '-infinity'::TIMESTAMP ELSE fetched_at END AS since,
    coalesce(lead(fetched_at) OVER (ORDER BY fetched_at), 'infinity'::TIMESTAMP) AS until
  FROM usable
),
entries AS (SELECT since, until, UNNEST(json_extract(body, '$.features[*]')) AS zone FROM lookups),
texts AS (SELECT since, until, zone ->> '$.id' AS zone_id, zone ->> '$.properties.name' AS name, zone ->> '$.properties.state' AS state FROM entries),
held AS (SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY since, zone_id ORDER BY name NULLS FIRST, state NULLS FIRST) = 1)
SELECT prod.*, held.name, held.state
FROM prod LEFT JOIN held ON zone_id = affectedZone AND effective >= since AND effective < until"""

REFERENCE_SQL = {
    "transform_alerts": TRANSFORM_ALERTS_SQL,
    "daily_alert_load": PRODUCTION_SQL,
    "alert_backfill": PRODUCTION_SQL,
    "alert_stream_catchup": STREAM_PRODUCTION_SQL,
    "cluster_by_zone": PRODUCTION_SQL,
    "existing_ids": EXISTING_IDS_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "alerts_for_zones": ALERTS_FOR_ZONES_SQL,
    "with_zone_details": WITH_ZONE_DETAILS_SQL,
    "zone_alert_counts": ZONE_ALERT_COUNTS_SQL,
    "stream_zone_alert_counts": ZONE_ALERT_COUNTS_SQL,
    "daily_zone_alert_counts": DAILY_ZONE_ALERT_COUNTS_SQL,
    "severity_distribution": SEVERITY_DISTRIBUTION_SQL,
    "severity_by_event": SEVERITY_BY_EVENT_SQL,
    "alert_durations": ALERT_DURATIONS_SQL,
    "alert_durations_by_event": ALERT_DURATIONS_BY_EVENT_SQL,
    "top_zones": TOP_ZONES_SQL,
    "recent_zone_alert_counts": RECENT_ZONE_ALERT_COUNTS_SQL,
    "state_alert_counts": STATE_ALERT_COUNTS_SQL,
    "unknown_zone_report": UNKNOWN_ZONE_REPORT_SQL,
    "active_alerts_at": ACTIVE_ALERTS_AT_SQL,
    "zone_lookup_load": ZONE_LOOKUP_LOAD_SQL,
    "zone_snapshot_check": ZONE_SNAPSHOT_CHECK_SQL,
    "with_row_id": WITH_ROW_ID_SQL,
    "zone_fanout": ZONE_FANOUT_SQL,
    "with_geometry_wkt": WITH_GEOMETRY_WKT_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "flatten_alerts": FLATTEN_ALERTS_SQL,
    "slice_days": SLICE_DAYS_SQL,
    "dedup_by_id": DEDUP_BY_ID_SQL,
    "zone_warning_periods": ZONE_WARNING_PERIODS_SQL,
    "weather_episodes": WEATHER_EPISODES_SQL,
    "zone_details_at_effective": ZONE_DETAILS_AT_EFFECTIVE_SQL,
    "compact_production": COMPACT_PRODUCTION_SQL,
    "new_rows": NEW_ROWS_SQL,
    "partition_by_day": PARTITION_BY_DAY_SQL,
    "daily_load_report": DAILY_LOAD_REPORT_SQL,
    "alert_quality_report": ALERT_QUALITY_REPORT_SQL,
    "dropped_alert_report": DROPPED_ALERT_REPORT_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "alert_version_history": ALERT_VERSION_HISTORY_SQL,
    "supersession_chains": SUPERSESSION_CHAINS_SQL,
    "current_alerts": CURRENT_ALERTS_SQL,
    "stream_hourly_event_counts": STREAM_HOURLY_EVENT_COUNTS_SQL,
    "bad_payload_report": BAD_PAYLOAD_REPORT_SQL,
    "peak_concurrent_alerts": PEAK_CONCURRENT_ALERTS_SQL,
    "zone_alert_hours": ZONE_ALERT_HOURS_SQL,
    "sender_alert_counts": SENDER_ALERT_COUNTS_SQL,
    "weekly_severity_trend": WEEKLY_SEVERITY_TREND_SQL,
    "zone_type_alert_counts": ZONE_TYPE_ALERT_COUNTS_SQL,
    "certainty_urgency_matrix": CERTAINTY_URGENCY_MATRIX_SQL,
}
