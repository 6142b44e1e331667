"""Analytics operators, implemented as DataFrame-to-DataFrame transformations.

Fact tables can be heavily skewed towards one account, so no operator groups an account's raw
rows in a single task. Facts are first pre-aggregated to one row per account and day, so group
size is bounded by the date range. Where every row must be preserved, ``joins.salted_join`` and
``ranking.add_row_position`` distribute the account across tasks.

Monetary values remain exact decimals here; the plans cast them to doubles as the final step.
"""
