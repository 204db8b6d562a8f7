SELECT * FROM hourly_summary
