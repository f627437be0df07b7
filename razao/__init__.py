"""razao: a Spark-native ledger for Brazilian bank statements.

The package turns raw statement files (CSV, spreadsheet, PDF and OFX content
held in tables) into one exact-decimal ledger, categorises transactions with
an MLlib text classifier, applies category edits as table operations and
produces category and monthly reports. Every operation is a function from
DataFrames to DataFrames so that Catalyst plans, prunes and distributes it.

Layout:

- ``functions``: column expressions that clean dates, amounts and text.
- ``sources``: readers that turn statement content tables into parsed rows.
- ``operators``: reports, listings, audits and ledger changes.
- ``plans``: jobs that load the stored tables from a folder and run one
  operation end to end.
- ``streaming``: Structured Streaming versions of import, corrections and
  the monthly report.
"""

from razao.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
