"""Complete jobs over the feed's tables.

Every job takes the session and the folder holding the tables (plus its own
parameters) and returns a DataFrame; jobs that write, register or publish do
so in a fresh folder under the cluster's shared folder and return what they
read back.
"""
