"""Loads and checks over an order-entry schema (customer, orders, lineitem, events).

The same incremental machinery as the survey jobs, applied to other tables:
a composite-key load of line items versioned by ship date, a daily backfill
of an event stream keyed by user and event type, and a pass of checks over
orders.
"""
