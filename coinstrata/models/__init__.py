"""Models trained on historical data.

Spark fits each model on the full dataset. The few fitted parameters are then rounded and applied as
plain column expressions, so results do not depend on task completion order.
"""
