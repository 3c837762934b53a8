"""Business reports over the star schema.

Dimensions are expected to have one row per id. Reports that require one row per order take a
``headers`` argument; see :func:`tillhouse.plans.marts.order_headers`. No order status is excluded.
"""
