"""crmflow: load CRM JSON exports into raw, bronze and current tables with Spark.

The package turns a landing area of exported CRM records (contacts, companies,
deals, users, communications and engagements) into stored tables and reports,
using only built-in DataFrame operations so that Catalyst plans every job.

Layout:
    sources    scanning landed JSON trees and landed-record tables
    functions  column expressions (ISO instants, paths, lenient JSON, amounts)
    operators  reusable DataFrame transformations (flatten, latest, graphs, ...)
    plans      the jobs: raw/bronze models, refresh, history, reports, analytics
    streaming  incremental loads of newly landed files
"""

__version__ = "0.1.0"
