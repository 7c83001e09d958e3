"""Streaming jobs that incrementally update tables from incoming deliveries and the scorers' live feeds.

Corrections can arrive days late and must still be applied, so there is no watermark for evicting
state. State is therefore kept in partitioned tables rather than in executor state stores.
Each micro-batch appends its messages and writes output only for the affected innings, matches or hours.
"""
