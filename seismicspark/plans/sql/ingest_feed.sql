SELECT * EXCLUDE (origin) FROM positioned WHERE origin = 'after responses'
