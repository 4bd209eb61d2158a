"""Models trained on earlier years and evaluated on the last complete year.

Training rows are pre-aggregated into counts per feature combination, so models are fit on weighted
rows rather than on individual calls or occurrences.
"""
