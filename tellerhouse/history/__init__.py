"""SCD2 history utilities: change views, source reconciliation, audit and repair."""
