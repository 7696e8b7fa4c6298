"""Structured Streaming jobs that keep warehouse tables consistent with their batch counterparts.

None of them uses a watermark: price lists, pages and requests can arrive weeks late and must still
be processed. Each job stores its checkpoint in its warehouse and resumes from it on restart.
Use a separate warehouse for each stream.
"""
