"""Streaming jobs, each a step that ``runner.run_stream`` applies to micro-batches.

Polls can land days late and still have to count, which no watermark allows. So the market jobs keep
their state in store tables rather than in the stream, and every step can be replayed safely.
"""
