"""cardwatch: a Spark-native daily card-transaction warehouse and fraud report.

The package ingests three dated feeds (transactions, terminal snapshots and a
passport blacklist), keeps a transaction fact, a last-write-wins blacklist and a
type-2 terminal history, and flags four kinds of suspicious operation in a dated,
cumulative report.  Everything is expressed as DataFrame transformations so that
Catalyst and AQE plan the work; Python runs on executors only to decode workbooks.

Layout:
    functions  column expressions shared by every job (feed dates, amounts, names)
    sources    raw tables, file deliveries, delimited and workbook readers
    operators  reusable relational building blocks (SCD2, upserts, sequences, bands)
    plans      the jobs: fact build, checks, owners, fraud rules, reports, warehouse
    streaming  continuous versions of the loads and alerts
"""

__version__ = "0.1.0"
