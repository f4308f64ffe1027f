"""Structured Streaming jobs: the star schema load, the file-watching publisher, the archiver, and live topic views.

None of them sets a watermark: messages may arrive weeks late or be redelivered, and this must not affect results.
"""
