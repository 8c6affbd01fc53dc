"""Jobs that write data: extracts, loads, the daily refresh, audits and materialized reports.

Every job is idempotent: rerunning it after an interruption neither loses nor duplicates rows.
"""
