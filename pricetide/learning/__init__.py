"""Models trained on the price history.

Every model is persisted as a table and read back for inference. Models that grow with the catalog are
trained and applied using joins, so they never have to fit on one machine.
"""
