"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each job takes a stream and a warehouse and returns a ``DataStreamWriter``. Start it with any
trigger, or pass it to :func:`loadlens.streaming.runner.catch_up`. Checkpoints are stored in the warehouse,
so a restarted job resumes where it stopped.

Revisions can arrive years late and must not be dropped, so a watermark could never evict hourly state.
That state is therefore kept in tables on shared storage, and each micro-batch writes only the days it changes.
"""
