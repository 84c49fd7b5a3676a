"""Models trained on the circulation data.

Each predictive model is trained on history up to a *cutoff*, saved, and evaluated on data after the cutoff.
"""
