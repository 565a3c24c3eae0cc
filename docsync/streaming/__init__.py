"""Structured Streaming versions of the sync, index, search and delete jobs.

Each stream writes through ``foreachBatch`` into tables whose per-epoch
output is written in overwrite mode, so a micro-batch replayed after a
restart replaces its own output. Progress is kept in a checkpoint folder;
``trigger(availableNow=True)`` processes what has arrived and stops.
"""
