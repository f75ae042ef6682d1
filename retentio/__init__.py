"""retentio: subscription retention analytics on Apache Spark.

The library turns a raw subscription payments export (payment lines, their
later re-deliveries and a coupon lookup) into cohort retention tables,
customer journeys, monthly ledgers, churn and loyalty profiles, win-back
figures, revenue upgrades and data-quality reports.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop or on a cluster.
Packages:

* ``retentio.functions``  column expressions (dates, amounts, rounding, labels)
* ``retentio.sources``    table schemas, readers and writers
* ``retentio.operators``  reusable building blocks (cleaning, collapsing,
  date repair, skew-safe ordered scans, journeys, month expansion, profiles)
* ``retentio.plans``      the analyses users call (cohorts, dashboards,
  journeys, churn, win-back, upgrades, data quality, whole reports)
* ``retentio.streaming``  incremental maintenance from streamed exports
* ``retentio.jobs``       one entry point per analysis, taking a data folder
"""

__version__ = "0.1.0"
