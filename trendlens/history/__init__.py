"""Current state and change history derived from the log of detailed records.

A *write* is one record as it was collected. Writes may arrive late or be duplicated, so they are
always ordered by their own columns and never by arrival order.
"""
