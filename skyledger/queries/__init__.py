"""Every job and report as a function of a session and a data folder, returning a DataFrame.

The data folder holds the input tables (see ``skyledger.sources.datasets``) and is only read. A
query that writes does so in a new scratch folder, and returns what it finds there afterwards.
"""
