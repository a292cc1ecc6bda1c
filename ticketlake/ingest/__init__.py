"""Transform emailed spreadsheets and JSON messages into clean ticket rows. The streaming jobs use these steps."""
