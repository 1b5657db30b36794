"""Operators: sequence navigation, patterns, after-match skipping, lateness and sinks.

- ``navigate``: exact next/previous/first-later/last-earlier neighbours,
  positions and running sums per key, spread over time buckets for big keys.
- ``patterns``: strict and relaxed steps, time bounds, timeouts, ``loop+ close`` runs.
- ``skipping``: after-match skip strategies in closed form.
- ``lateness``: event-time high marks over arrival order.
- ``outputs``: typed tables, labelled outputs and text sinks.
"""
