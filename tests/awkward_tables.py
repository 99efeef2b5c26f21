"""Copy the input tables and add schema-valid edge cases: boundary values, malformed text, duplicates and a hot key."""

from pathlib import Path

import duckdb

from attrition.sources.tables import LOG_SCHEMAS, SCHEMAS

# All rows below, including the malformed dates, numbers, phone numbers and notes, are synthetic test data.
_WAREHOUSE_INSERT_SQL = r"""
INSERT INTO accounts (user_id, project_id, reg_country_name, login_first_ts, login_last_ts) VALUES
    (0, 1234, 'a;"b"', '2019-08-01 23:59:59.999999', '2019-10-31 00:00:00.000001'),
    (-1, 1234, '', NULL, '2019-09-01'), (2, 1234, NULL, '2019-01-01', '2019-10-01'),
    (3, 1234, ' x ', '2019-08-02', '2019-11-30'), (4, 1234, 'y', '2019-01-01', '2019-10-31'),
    (9223372036854775807, 1234, E'two\nlines', '2019-10-02', '2019-09-30 23:59:59.999999');
INSERT INTO level_snapshots
    SELECT unnest(range(DATE '2019-08-31', DATE '2019-10-02', INTERVAL 1 DAY)), user_id, 100
    FROM accounts WHERE user_id < 5 OR user_id > 1e18;
INSERT INTO payment_log VALUES (0, 10, '2019-09-01', NULL), (-1, 20, '2019-09-01', -5), (-1, 20, '2019-09-01', -5),
    (-1, 30, '2019-09-02', 7), (-1, NULL, '2019-01-01', 1), (9223372036854775807, 30, '1969-12-31', 0.25);
INSERT INTO personal_data VALUES (0, '20190229', 'M', ' ', NULL), (0, '20200229', NULL, '', NULL),
    (0, '19900101', 'F', '1', '2030-01-01'), (-1, E'19900101\n', '', NULL, '2019-01-01'),
    (-1, E'19900101\n', '', NULL, '2019-01-01'), (-1, '1990011', 'm', '', '2019-01-01');
INSERT INTO game_events BY NAME
    SELECT -row_number() OVER () AS event_id, TIMESTAMP '2019-03-10 02:30:00.000001' AS event_ts,
        TIMESTAMP '2019-10-01' AS received_ts, *
    FROM (
        SELECT 'report' AS event_type, 0 AS user_id, 0 AS target_user_id,
            unnest(['', ' ', '\N', '"', '\', E'a\r\nb\rc\n', '#;', 'None', '""', '😀\"']) AS note
        UNION ALL BY NAME SELECT 'report' AS event_type, NULL AS user_id, -1 AS target_user_id
        UNION ALL BY NAME SELECT 'ping' AS event_type, 0 AS user_id, unnest([[], [NULL], [-1], NULL]) AS server_pings
        UNION ALL BY NAME SELECT 'ping' AS event_type, -1 AS user_id, [NULL, -1, 0, 5] AS server_pings
        UNION ALL BY NAME SELECT 'match' AS event_type, unnest([0, 0, -1]) AS user_id, 1 AS match_id,
            2147483647 AS kills, 2147483647 AS duration_s, unnest([1, NULL, 0]) AS deaths
        UNION ALL BY NAME SELECT unnest(['login', 'Login', 'purchase', 'match']) AS event_type, -1 AS user_id
    );
INSERT INTO game_events SELECT * FROM game_events WHERE event_id % 7 = 0;
INSERT INTO game_events SELECT * REPLACE (event_id + 5000000000000 AS event_id, 0 AS user_id)
    FROM game_events WHERE event_id % 2 = 0;
"""

_EXTRACT_INSERT_SQL = r"""
INSERT INTO raw_sample VALUES ('0000000000000001', 1, '2019-9-5', -3, -1.5), ('1e5', 0, '2019-09-31', 0, 0),
    ('Ä b;"c"', NULL, '2019-09-30', 2147483647, 1e12), ('hot', 0, '2019-09-15', 7, 0.25);
INSERT INTO raw_profiles VALUES (-2, '1e5', NULL, '', -7, -7, 0, 0, ' Core'), (-1, '1e5', 30, 'M', 1, 1, 1, 1, 'Core'),
    (-3, 'hot', 500, '${env:HOME}''\', 0, 0, 0, 1, 'Other'), (-4, 'Ä b;"c"', -1, 'Ж', 0, 0, 1, 1, 'unseen');
INSERT INTO raw_shop SELECT '2019-9-1', '0000000000000001', unnest(
    ['1e3', '-.5', '+5.', '1e999', 'Infinity', '0x10', '1d', ' 7', E'7\n', '', 'n/a', '٣', '1_0']), NULL;
INSERT INTO raw_logins SELECT unnest(['2019-02-29', ' 2019-09-01', E'2019-09-01\n', '2019-09-01T00', '+2019-09-01',
    '02019-09-01', '2019-009-01', '9999-12-31', '1582-10-10', '0001-1-1']), '0000000000000001', 1, 2147483647;
INSERT INTO raw_sessions VALUES ('2019-09-30', 'Ä b;"c"', 'NaN', -0.0, NULL, 1e9), ('2019-09-01', '1e5', 1, 1, 1, 1);
"""


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        connection.execute(_WAREHOUSE_INSERT_SQL + _EXTRACT_INSERT_SQL)
        for name in LOG_SCHEMAS:
            hot_key_query = (
                f"SELECT * REPLACE ('hot' AS user_id) FROM {name} WHERE user_id < '8'"
            )
            connection.execute(f"INSERT INTO {name} {hot_key_query}")
        for name in SCHEMAS:
            connection.execute(f"COPY {name} TO '{output_dir}/{name}.parquet'")
    return str(output_dir)
