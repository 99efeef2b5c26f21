SELECT * EXCLUDE (server_pings) REPLACE (
    nullif(event_type, '\N') AS event_type, nullif(end_reason, '\N') AS end_reason, nullif(outcome, '\N') AS outcome,
    nullif(note, '\N') AS note, nullif(currency, '\N') AS currency
)
FROM game_events
