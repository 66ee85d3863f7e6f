"""Profiles kept current from streams, with restart-safe state."""

#: Most bytes of files in a micro-batch. Every batch opens each part of the state and starts its jobs
#: anew, so the number of batches must follow from the amount of data, not from the number of files.
BATCH_BYTES = 1 << 30
