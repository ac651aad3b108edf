SELECT * EXCLUDE (origin) FROM daily_stats WHERE origin = 'after responses'
