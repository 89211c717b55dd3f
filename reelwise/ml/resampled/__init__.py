"""Batched fitting of the same classifiers on hundreds of weighted resamples, with scoring of each one's held-out rows.

Fitting resamples one at a time is dominated by Spark job startup overhead. Here all resamples share every pass and
shuffle, and rows are stored in blocks of bounded size, so the job count is independent of the row and resample counts.
"""
