-- Every usable value of the five logs, one per row.
SELECT user_id, day, measure, value
FROM (
    UNPIVOT (SELECT user_id, day, COLUMNS(* EXCLUDE (source, log_dt, user_id, day))::DOUBLE FROM {{log_rows}})
    ON COLUMNS(* EXCLUDE (user_id, day)) INTO NAME measure VALUE value
)
WHERE isfinite(value)
