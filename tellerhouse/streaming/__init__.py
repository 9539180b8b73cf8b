"""Structured Streaming jobs for warehouse loads and alerts.

Rows can arrive weeks late and IDs can recur after any length of time, yet no row may be dropped or
duplicated. A watermark cannot bound this state, so it is stored in warehouse tables, and each
micro-batch is committed as one load.
"""
