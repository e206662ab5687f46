"""The jobs' results stated as DuckDB SQL, used to test them.

Each constant computes what the job of the same purpose in :mod:`widelog.plans.batch` (or
:mod:`widelog.streaming`) returns with its default parameters, over views named after the
tables (``log_rows``, ``log_cells``, ``login_feed``, ``scan_windows``).

DuckDB has no UTF-8 repair, so ``_text(x)`` decodes valid bytes and otherwise replaces each
escaped non-ASCII byte of the value's escaped form with U+FFFD.  That equals Spark's repair
for values that are ASCII apart from their invalid bytes, which is the form bad values take
in these tables.  User counts compare raw text after that repair, as the jobs do.
"""

from __future__ import annotations

START, STOP = "250310000000", "250317000000"


def _text(x: str) -> str:
    return (f"coalesce(try(decode({x})), "
            f"regexp_replace(CAST({x} AS VARCHAR), '\\\\x[0-9A-F]{{2}}', '�', 'g'))")


_VALID = "regexp_matches(rowkey, '^[0-9a-f]{2}[|]')"

#: Every wide row decoded into a log record, key first (as text).
DECODED_LOG = f"""decoded AS (
  SELECT {_text('rowkey')} AS rowkey,
         {_text("cells['ext:appKey']")} AS appKey,
         {_text("cells['ext:channelCode']")} AS ccode,
         {_text("cells['ext:scene']")} AS scene,
         {_text("cells['ext:type']")} AS "type",
         {_text("cells['ext:userId']")} AS userId,
         {_text("cells['ext:time']")} AS "time"
  FROM log_rows)"""

#: Decoded records of rows whose key is valid and whose rest lies in the default range.
IN_RANGE = f"""{DECODED_LOG},
kept AS (SELECT * FROM decoded
         WHERE {_VALID} AND substr(rowkey, 4) >= '{START}' AND substr(rowkey, 4) < '{STOP}')"""

DISTINCT_USERS_ALL_ROWS = f"""WITH {DECODED_LOG}
SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM decoded GROUP BY ALL"""

DISTINCT_USERS_IN_KEY_RANGE = f"""WITH {IN_RANGE}
SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL"""

REPORT_LINES_IN_KEY_RANGE = f"""WITH {IN_RANGE},
report AS (SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL)
SELECT coalesce(appKey, 'null') || ',' || coalesce(ccode, 'null') || ',' || coalesce(scene, 'null')
       || ',' || CAST(uv AS VARCHAR) AS line FROM report"""

DISTINCT_USERS_BY_TYPE = f"""WITH {IN_RANGE}
SELECT appKey, ccode, scene, "type", COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL"""

DISTINCT_USERS_BY_KEY_HOUR = f"""WITH {IN_RANGE}
SELECT try_strptime('20' || substr(rowkey, 4, 8), '%Y%m%d%H') AS key_hour, appKey, ccode, scene,
       COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL"""

DISTINCT_USERS_ROLLUP = f"""WITH {IN_RANGE}
SELECT CAST(3 - bit_count(GROUPING(appKey, ccode, scene)) AS INTEGER) AS level,
       appKey, ccode, scene, COUNT(DISTINCT userId) AS uv
FROM kept GROUP BY ROLLUP (appKey, ccode, scene)"""

TOP_THREE_SCENES_PER_APP = f"""WITH {IN_RANGE},
per_scene AS (SELECT appKey, scene, COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY appKey ORDER BY uv DESC, scene ASC NULLS LAST) AS r
           FROM per_scene)
SELECT appKey, CAST(r AS INTEGER) AS rank, scene, uv FROM ranked WHERE r <= 3"""

_DAYS = f"""{DECODED_LOG},
days AS (SELECT *, CAST(try_strptime('20' || substr(rowkey, 4, 6), '%Y%m%d') AS DATE) AS key_day
         FROM decoded WHERE {_VALID})"""

DAILY_USERS_BY_APP = f"""WITH {_DAYS}
SELECT key_day, appKey, COUNT(*) AS events, COUNT(DISTINCT userId) AS uv FROM days GROUP BY ALL"""

NEW_USERS_PER_DAY = f"""WITH {_DAYS},
seen AS (SELECT DISTINCT appKey, userId, key_day FROM days WHERE userId IS NOT NULL),
firsts AS (SELECT *, key_day = min(key_day) OVER (PARTITION BY appKey, userId) AS is_new FROM seen)
SELECT appKey, key_day, COUNT(*) AS active, count_if(is_new) AS new FROM firsts GROUP BY ALL"""

DISTINCT_USERS_PER_WINDOW = f"""WITH {DECODED_LOG}
SELECT w.window_id, d.appKey, d.ccode, d.scene, COUNT(DISTINCT d.userId) AS uv
FROM decoded d JOIN scan_windows w
  ON regexp_matches(d.rowkey, '^[0-9a-f]{{2}}[|]') AND w.start_row < w.stop_row
 AND substr(d.rowkey, 4) >= w.start_row AND substr(d.rowkey, 4) < w.stop_row
GROUP BY ALL"""

MALFORMED_KEYS = f"""SELECT {_text('rowkey')} AS rowkey,
  CASE WHEN octet_length(rowkey) < 3 OR substr({_text('rowkey')}, 3, 1) <> '|' THEN 'bad_separator'
       ELSE 'bad_salt' END AS reason
FROM log_rows WHERE NOT regexp_matches({_text('rowkey')}, '^[0-9a-f]{{2}}[|]')"""

_SALTS = "salts AS (SELECT printf('%02x', range) AS salt, CAST(range AS INTEGER) AS bucket FROM range(256))"

ROWS_PER_SALT_IN_KEY_RANGE = f"""WITH {IN_RANGE}, {_SALTS},
counts AS (SELECT substr(rowkey, 1, 2) AS salt, COUNT(*) AS n FROM kept GROUP BY 1)
SELECT s.salt, coalesce(c.n, 0) AS rows FROM salts s LEFT JOIN counts c USING (salt)"""

SPLIT_BOUNDS_PER_WINDOW = f"""WITH {_SALTS}
SELECT w.window_id, s.bucket, s.salt || '|' || w.start_row AS start_key,
       s.salt || '|' || w.stop_row AS stop_key
FROM scan_windows w CROSS JOIN salts s"""

KEYS_IN_SALTED_RANGE = f"""WITH {IN_RANGE}
SELECT rowkey, substr(rowkey, 1, 2) AS salt, substr(rowkey, 4) AS rest FROM kept"""

KEYS_IN_BYTE_RANGE = f"""SELECT {_text('rowkey')} AS rowkey FROM log_rows
WHERE rowkey >= CAST('0a|250310' AS BLOB) AND rowkey < CAST('0a|250311' AS BLOB)"""

ALL_CELLS = f"""SELECT {_text('rowkey')} AS rowkey, e.key AS cell, {_text('e.value')} AS value
FROM (SELECT rowkey, unnest(map_entries(cells)) AS e FROM log_rows)"""

NEWEST_CELL_VERSIONS = f"""SELECT {_text('rowkey')} AS rowkey, family, qualifier, version, {_text('value')} AS value
FROM (SELECT rowkey, family, qualifier, max(version) AS version, arg_max(value, version) AS value
      FROM log_cells GROUP BY rowkey, family, qualifier)"""

USER_ID_CELL = f"""SELECT {_text('rowkey')} AS rowkey, {_text("cells['ext:userId']")} AS value FROM log_rows"""

DECODED_RECORDS = f"""WITH {DECODED_LOG} SELECT * FROM decoded"""

CELL_NAME_PROFILE = """SELECT e.key AS cell, COUNT(*) AS cells, count_if(octet_length(e.value) = 0) AS empty,
       count_if(try(decode(e.value)) IS NULL) AS invalid_utf8,
       CAST(max(octet_length(e.value)) AS INTEGER) AS max_bytes
FROM (SELECT unnest(map_entries(cells)) AS e FROM log_rows) GROUP BY 1"""

FIRST_ARRIVAL_PER_RECORD = """SELECT appKey, ccode, scene, "type", userId, "time", min(received_at) AS received_at
FROM login_feed GROUP BY ALL"""

FEED_RECORDS = """SELECT appKey, ccode, scene, "type", userId, "time" FROM login_feed"""

FEED_LINES = """SELECT coalesce(appKey, 'null') || ',' || coalesce(ccode, 'null') || ',' || coalesce(scene, 'null')
  || ',' || coalesce("type", 'null') || ',' || coalesce(userId, 'null') || ',' || coalesce("time", 'null') AS line
FROM login_feed"""

FEED_LOG_TEXT = """SELECT 'Log(' || coalesce("time", 'null') || ', ' || coalesce(appKey, 'null') || ', '
  || coalesce(ccode, 'null') || ', ' || coalesce(scene, 'null') || ', ' || coalesce("type", 'null') || ', '
  || coalesce(userId, 'null') || ')' AS text FROM login_feed"""

ARRIVAL_TIME_TEXT = """SELECT received_at,
  regexp_replace(strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%g'), '(:00)?[.]000$', '') AS text
FROM login_feed"""


def _parse(t: str) -> str:
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
    return f"""(CASE
  WHEN regexp_matches({t}, '{iso}$') THEN try_strptime({t}, '%Y-%m-%dT%H:%M')
  WHEN regexp_matches({t}, '{iso}:\\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_matches({t}, '{iso}:\\d{{2}}[.]\\d{{3}}$') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%g')
  WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches({t}, '^\\d{{13}}$') THEN make_timestamp(CAST({t} AS BIGINT) * 1000)
END)"""


_TIMES = f"""{DECODED_LOG},
times AS (SELECT rowkey, "time" AS time_text, {_parse('"time"')} AS event_time,
                 CASE WHEN {_VALID} THEN try_strptime('20' || substr(rowkey, 4, 12), '%Y%m%d%H%M%S') END AS key_time
          FROM decoded)"""

EVENT_AND_KEY_TIMES = f"""WITH {_TIMES} SELECT * FROM times"""

LATE_WRITTEN_RECORDS = f"""WITH {_TIMES}
SELECT rowkey, event_time, key_time,
       CAST(floor((epoch_us(key_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM times WHERE epoch_us(key_time) - epoch_us(event_time) > 3600000000"""

RECORD_PROBLEMS = f"""WITH {_TIMES}
SELECT {_text('r.rowkey')} AS rowkey, p.problem FROM log_rows r JOIN times t ON {_text('r.rowkey')} = t.rowkey,
LATERAL (VALUES
  ('missing_app', r.cells['ext:appKey'] IS NULL),
  ('missing_user', r.cells['ext:userId'] IS NULL),
  ('empty_user', octet_length(r.cells['ext:userId']) = 0),
  ('invalid_utf8', (r.cells['ext:appKey'] IS NOT NULL AND try(decode(r.cells['ext:appKey'])) IS NULL)
                OR (r.cells['ext:channelCode'] IS NOT NULL AND try(decode(r.cells['ext:channelCode'])) IS NULL)
                OR (r.cells['ext:scene'] IS NOT NULL AND try(decode(r.cells['ext:scene'])) IS NULL)
                OR (r.cells['ext:type'] IS NOT NULL AND try(decode(r.cells['ext:type'])) IS NULL)
                OR (r.cells['ext:userId'] IS NOT NULL AND try(decode(r.cells['ext:userId'])) IS NULL)
                OR (r.cells['ext:time'] IS NOT NULL AND try(decode(r.cells['ext:time'])) IS NULL)),
  ('bad_time', r.cells['ext:time'] IS NOT NULL AND t.event_time IS NULL),
  ('missing_time', r.cells['ext:time'] IS NULL)
) AS p(problem, hit) WHERE p.hit"""

DISTINCT_USERS_IN_EVENT_TIME = f"""WITH {_TIMES}, recs AS (
  SELECT d.*, t.event_time FROM decoded d JOIN times t USING (rowkey))
SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM recs
WHERE event_time >= TIMESTAMP '2025-03-10 00:00:00' AND event_time < TIMESTAMP '2025-03-17 00:00:00'
GROUP BY ALL"""

DISTINCT_USERS_AFTER_PUTS = f"""WITH latest AS (
  SELECT rowkey, family || ':' || qualifier AS cell, arg_max(value, version) AS value
  FROM log_cells GROUP BY rowkey, family, qualifier),
puts AS (SELECT rowkey, map_from_entries(list(struct_pack(k := cell, v := value))) AS p FROM latest GROUP BY rowkey),
merged AS (
  SELECT coalesce(r.rowkey, p.rowkey) AS rowkey,
         coalesce(p.p['ext:appKey'], r.cells['ext:appKey']) AS a,
         coalesce(p.p['ext:channelCode'], r.cells['ext:channelCode']) AS c,
         coalesce(p.p['ext:scene'], r.cells['ext:scene']) AS s,
         coalesce(p.p['ext:userId'], r.cells['ext:userId']) AS u
  FROM log_rows r FULL OUTER JOIN puts p ON r.rowkey = p.rowkey),
kept AS (SELECT {_text('a')} AS appKey, {_text('c')} AS ccode, {_text('s')} AS scene, {_text('u')} AS userId
         FROM merged WHERE regexp_matches({_text('rowkey')}, '^[0-9a-f]{{2}}[|]')
           AND substr({_text('rowkey')}, 4) >= '{START}' AND substr({_text('rowkey')}, 4) < '{STOP}')
SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM kept GROUP BY ALL"""

HOURLY_USERS_BY_ARRIVAL = """SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour, appKey,
       COUNT(*) AS events, COUNT(DISTINCT userId) AS uv FROM login_feed GROUP BY ALL"""

LATE_ARRIVALS = f"""SELECT appKey, userId, "time", received_at, {_parse('"time"')} AS event_time,
  coalesce(timezone('UTC', received_at) > {_parse('"time"')} + INTERVAL 1 HOUR, false) AS late
FROM login_feed"""

FEED_DISTINCT_USERS = """SELECT appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM login_feed GROUP BY ALL"""

IN_RANGE_RECORDS = f"""WITH {IN_RANGE} SELECT appKey, ccode, scene, "type", userId, "time" FROM kept"""

REBUILT_SALTED_KEYS = f"""WITH keys AS (SELECT {_text('rowkey')} AS rowkey FROM log_rows)
SELECT rowkey, CAST(('0x' || substr(rowkey, 1, 2))::INTEGER AS INTEGER) AS bucket,
       printf('%02x', ('0x' || substr(rowkey, 1, 2))::INTEGER) || '|' || substr(rowkey, 4) AS rebuilt
FROM keys WHERE {_VALID}"""

_CURRENT = f"""latest AS (
  SELECT rowkey, family || ':' || qualifier AS cell, arg_max(value, version) AS value
  FROM log_cells GROUP BY rowkey, family, qualifier),
puts AS (SELECT rowkey, map_from_entries(list(struct_pack(k := cell, v := value))) AS p FROM latest GROUP BY rowkey),
merged AS (
  SELECT coalesce(r.rowkey, p.rowkey) AS rowkey, {_text('coalesce(r.rowkey, p.rowkey)')} AS k,
         {', '.join(f"coalesce(p.p['ext:{cell}'], r.cells['ext:{cell}']) AS c{i}" for i, cell in enumerate(('appKey', 'channelCode', 'scene', 'type', 'userId', 'time')))}
  FROM log_rows r FULL OUTER JOIN puts p ON r.rowkey = p.rowkey),
records AS (SELECT rowkey, k, {_text('c0')} AS appKey, {_text('c1')} AS ccode, {_text('c2')} AS scene, {_text('c3')} AS "type",
                   {_text('c4')} AS userId, {_text('c5')} AS "time" FROM merged WHERE regexp_matches(k, '^[0-9a-f]{{2}}[|]'))"""

CURRENT_RECORDS = f"""WITH {_CURRENT}
SELECT rowkey, appKey, ccode, scene, "type", userId, "time" FROM records"""

DAILY_DISTINCT_USERS_OF_ALL_SOURCES = f"""WITH {_CURRENT},
dated AS (
  SELECT CAST(try_strptime('20' || substr(k, 4, 6), '%Y%m%d') AS DATE) AS key_day, appKey, ccode, scene, userId
  FROM records WHERE regexp_matches(substr(k, 4, 6), '^[0-9]{{6}}$')
  UNION ALL SELECT CAST(timezone('UTC', received_at) AS DATE), appKey, ccode, scene, userId FROM login_feed)
SELECT key_day, appKey, ccode, scene, COUNT(DISTINCT userId) AS uv FROM dated WHERE key_day IS NOT NULL GROUP BY ALL"""

USERS_OF_CHANNEL_PAIRS = f"""WITH {DECODED_LOG},
came AS (SELECT DISTINCT appKey, userId, ccode FROM decoded WHERE userId IS NOT NULL AND ccode IS NOT NULL),
each AS (SELECT appKey, ccode, COUNT(*) AS n FROM came GROUP BY ALL),
pairs AS (
  SELECT a.appKey, a.ccode AS ccode_a, b.ccode AS ccode_b, COUNT(*) AS users
  FROM came a JOIN came b ON a.appKey IS NOT DISTINCT FROM b.appKey AND a.userId = b.userId AND encode(a.ccode) < encode(b.ccode) GROUP BY ALL)
SELECT p.appKey, ccode_a, ccode_b, users, x.n AS users_a, y.n AS users_b FROM pairs p
JOIN each x ON x.appKey IS NOT DISTINCT FROM p.appKey AND x.ccode = ccode_a
JOIN each y ON y.appKey IS NOT DISTINCT FROM p.appKey AND y.ccode = ccode_b"""

USERS_PER_FUNNEL_STEP = f"""WITH {DECODED_LOG},
timed AS (SELECT appKey, userId, "type" AS kind, {_parse('"time"')} AS t FROM decoded WHERE userId IS NOT NULL),
events AS (SELECT * FROM timed WHERE t IS NOT NULL),
one AS (SELECT appKey, userId, min(t) AS t FROM events WHERE kind = 'register' GROUP BY ALL),
two AS (SELECT e.appKey, e.userId, min(e.t) AS t FROM events e JOIN one o ON e.appKey IS NOT DISTINCT FROM o.appKey AND e.userId = o.userId
        WHERE kind = 'login_in' AND e.t > o.t GROUP BY ALL),
three AS (SELECT e.appKey, e.userId, min(e.t) AS t FROM events e JOIN two o ON e.appKey IS NOT DISTINCT FROM o.appKey AND e.userId = o.userId
          WHERE kind = 'pay' AND e.t > o.t GROUP BY ALL),
reached AS (SELECT appKey, 1 AS step FROM one UNION ALL SELECT appKey, 2 FROM two UNION ALL SELECT appKey, 3 FROM three)
SELECT a.appKey, s.step, s.kind AS "type", (SELECT COUNT(*) FROM reached r WHERE r.appKey IS NOT DISTINCT FROM a.appKey AND r.step = s.step) AS users
FROM (SELECT DISTINCT appKey FROM events) a, (VALUES (1, 'register'), (2, 'login_in'), (3, 'pay')) s(step, kind)"""

FIRST_ARRIVALS_OF_UNKNOWN_USERS = f"""WITH {DECODED_LOG},
ranked AS (SELECT appKey, userId, ccode, received_at,
             row_number() OVER (PARTITION BY appKey, userId ORDER BY received_at, ccode NULLS FIRST) AS n
           FROM login_feed WHERE userId IS NOT NULL)
SELECT appKey, userId, ccode, received_at FROM ranked r WHERE n = 1
  AND NOT EXISTS (SELECT 1 FROM decoded d WHERE d.appKey IS NOT DISTINCT FROM r.appKey AND d.userId = r.userId)"""

PEAK_USERS_PER_DAY = f"""WITH {DECODED_LOG},
timed AS (SELECT DISTINCT appKey, userId, {_parse('"time"')} AS t FROM decoded WHERE userId IS NOT NULL),
events AS (SELECT *, t + INTERVAL 30 MINUTE AS stop FROM timed WHERE t IS NOT NULL),
instants AS (SELECT appKey, t AS i FROM events UNION SELECT appKey, date_trunc('day', stop) FROM events WHERE date_trunc('day', stop) > t),
counts AS (
  SELECT i.appKey, i, COUNT(DISTINCT userId) AS n FROM instants i
  JOIN events e ON i.appKey IS NOT DISTINCT FROM e.appKey AND e.t <= i AND i < e.stop GROUP BY ALL)
SELECT appKey, CAST(i AS DATE) AS day, n AS peak, i AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY appKey, CAST(i AS DATE) ORDER BY n DESC, i) = 1"""

KEYS_WITHOUT_REGISTERED_USERS = f"""WITH {DECODED_LOG}
SELECT rowkey FROM decoded WHERE coalesce(userId, '') = ''
   OR userId NOT IN (SELECT userId FROM login_feed WHERE "type" = 'register' AND userId IS NOT NULL)"""
