"""Reports and dashboard views. Each takes input DataFrames and returns a single DataFrame.

Fact rows are aggregated before they are ranked or compared. An unpartitioned window therefore only
processes one row per route, airport, airline, aircraft model, class or month: its input scales with
the network size and date range, not with the number of flights or bookings.
"""
