"""Tables maintained incrementally by Structured Streaming.

Input may be late or duplicated, and every row must still be attributed correctly, so no job sets a
watermark. Each job stores its checkpoint next to its tables. Restarting on the same folder resumes
from unprocessed input, and replaying a batch after a failure is idempotent.
"""
