"""adfunnel: a Spark warehouse for advertising-delivery funnel logs.

One day-partitioned raw log, whose rows are funnel stages of delivery
sessions (target customer, bid, exposure, click, arrival, registration),
is split into per-stage detail tables and aggregated into daily marts of
reach, exposures, clicks and new accounts. Everything is expressed with
DataFrame operations so that Catalyst and adaptive execution plan the work.

Layout:
    schema       column lists, Spark schemas and fixed code lists
    functions/   column expressions (payload parsing, identity-card rules, codes)
    sources/     readers and day-partitioned writers
    operators/   DataFrame -> DataFrame transformations
    plans/       runnable jobs over a folder of input tables
    streaming/   Structured Streaming versions of the loads and counters
"""

__version__ = "0.1.0"
