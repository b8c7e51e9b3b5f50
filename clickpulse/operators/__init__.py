"""Analytics operators over DataFrames: windows, ranking, scans, joins, sequences, lateness."""
