"""Readers: landed tables, topic records, delimited files, JDBC, generators and calendars."""
