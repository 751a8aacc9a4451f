-- paced_telemetry_replay: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT * FROM telemetry WHERE msg_type = 'GLOBAL_POSITION_INT'
