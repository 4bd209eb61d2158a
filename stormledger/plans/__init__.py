"""Jobs that write to a warehouse: loads, rebuilds, merges and publishing.

Functions that take ``(spark, folder, warehouse_folder)`` read the raw deliveries in ``folder``.
Without a ``warehouse_folder``, they perform a dry run into scratch storage that lasts for the
lifetime of the application. Every job can be safely interrupted and rerun.
"""
