"""Reports for the risk dashboards. Each accepts a derived or stored warehouse.

Customer metrics are aggregated by ``customer_hk`` before joining to the customer dimension,
so high-volume customers do not skew the join.
"""
