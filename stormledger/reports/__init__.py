"""Reports on outage location, timing, cause and duration, and their relationship to weather.

Every report takes ``(spark, folder)``, where the folder contains a warehouse or raw deliveries,
and returns a DataFrame. Occurrence rankings and shares exclude the study's partial year. The same
filter also drops surrogate occurrences, which have no start time.
"""
