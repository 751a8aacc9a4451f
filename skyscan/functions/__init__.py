"""Column expressions: radio bands and labels, device names, time text, NMEA text, geodesy."""
