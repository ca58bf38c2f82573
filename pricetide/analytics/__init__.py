"""Analyses of the stored histories, beyond what the scheduled jobs publish.

Plain window functions are only applied after aggregating to hours or days, so the time range bounds the size of
each window partition. Windows over raw rows go through `pricetide.scaling`.
"""
