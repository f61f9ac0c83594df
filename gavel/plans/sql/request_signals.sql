SELECT * FROM requests_with_signals
