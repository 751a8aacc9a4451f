-- land_devices: the expected rows, stated in DuckDB SQL over the landed tables.
SELECT DISTINCT * FROM devices
