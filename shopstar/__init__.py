"""shopstar: a Spark-native daily batch pipeline for online-shop order exports.

Raw daily exports (posts dump, staff assignments, order lines and line metadata) are
ingested into dated Bronze tables, cleaned into Silver tables, modelled into a star schema
(Gold: order, hour and staff dimensions plus three facts) and audited for uniqueness,
valid ranges, completeness and referential integrity.  Every step is a DataFrame
transformation; a "per run date" table is computed for all dates at once with
``run_date`` as part of every key, so one Spark job scales with the number of days.
"""

__version__ = "0.1.0"
