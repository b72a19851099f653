"""Streaming jobs that update tables as invoices, statements, time entries and files arrive.

Books are corrected months after the fact, so no stream uses a watermark and late data is never dropped. Each result
matches the batch job's output for the same input, regardless of arrival order, batch boundaries or restarts.
"""
