"""Structured Streaming jobs that update tables as files land, instead of on a schedule.

The jobs use no watermarks, because late-arriving payments must always be counted. Batch writes are idempotent, so
a job resumes from its checkpoint without losing or duplicating rows. A checkpoint is tied to its target table: to
reprocess from scratch, use both a new checkpoint and a new table.

Backups and dimensions are skipped by name, and invalid rows are quarantined. A file whose headers differ from the
declared ones fails the job before any of its batch is written. As in every Spark file stream, a file or folder whose
name starts with ``_`` or ``.`` is treated as an in-progress write and is picked up once it is renamed.
"""
