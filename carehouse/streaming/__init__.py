"""Jobs that keep stored tables up to date as files land.

Rows may arrive any time late, so no watermark could ever release them from executor state. What a
job must remember therefore lives in stored tables, and each micro-batch is an ordinary batch job
over them. Handling a micro-batch again changes nothing, which makes every job exactly-once.
"""
