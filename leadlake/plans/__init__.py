"""Views and reports that take a :class:`~leadlake.warehouse.Warehouse` and return a DataFrame.

Foreign keys are not enforced, so each report documents how it handles orphaned rows.
Joins to warehouse tables use no hints; Spark decides whether to broadcast based on table size.
"""
